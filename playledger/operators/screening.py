"""Bloom filter pre-filtering to keep non-matching rows out of a join's shuffle.

A batch that is too large to broadcast still matches few rows of a stored table. A split-block
Bloom filter on its keys rules out most other rows without shuffling them. The filter has no false
negatives, so the result of the subsequent exact join is unchanged.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, shiftright, xxhash64

from playledger.sizing import is_small

# A block is four 64-bit words, and each key sets one bit per word. This many keys per block gives
# a false positive rate of 1-2%.
KEYS_PER_BLOCK = 24
# The filter is broadcast, so its bitset is capped at 32 MB; more keys mean more false positives.
MAX_BLOCKS = 2**20

_BLOOM_BIT_MASKS = {
    f"_word{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
    for n in range(4)
}


def flag_join_candidates(
    rows: DataFrame, right: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for every key in ``right``, plus false positives.

    ``rows`` is not shuffled. ``right`` is evaluated twice, so it should be a scan.
    """
    keys = right.select(
        *(col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    num_blocks = min(math.ceil((keys.count() + 1) / KEYS_PER_BLOCK), MAX_BLOCKS)
    key_hash = xxhash64(*on).alias("_hash")
    block = pmod(shiftright("_hash", 24), lit(num_blocks))
    # Aggregating before the shuffle would make every task send a full-size filter.
    bloom_filter = (
        keys.select(key_hash)
        .withColumn("_block", block)
        .hint("rebalance", "_block")
        .groupBy("_block")
        .agg(
            *(
                expr(f"bit_or({mask}) AS {word}")
                for word, mask in _BLOOM_BIT_MASKS.items()
            )
        )
    )
    might_contain = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in _BLOOM_BIT_MASKS.items()
    )
    return (
        rows.select("*", key_hash)
        .join(broadcast(bloom_filter), block == col("_block"), "left")
        .select(
            *rows.columns, expr(f"coalesce({might_contain}, false)").alias(flag_col)
        )
    )


def split_join_candidates(
    rows: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may exist in ``right`` and those whose key does not.

    If either side is small enough to broadcast, the join needs no shuffle, so all rows are returned
    as candidates.
    """
    if is_small(rows) or is_small(right):
        return rows, rows.limit(0)
    flagged = flag_join_candidates(rows, right, on, "_suspect")
    return tuple(
        flagged.where(cond).drop("_suspect") for cond in ("_suspect", "NOT _suspect")
    )


def filter_join_candidates(
    rows: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all rows whose key exists in ``right``, possibly with false positives."""
    return split_join_candidates(rows, right, on)[0]

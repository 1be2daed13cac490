"""Semi and anti joins that filter wide rows by key while minimizing shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    getbit,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from playledger.sources.scratch import materialize

# Keys are fixed-width (at most three numbers), so a hash table of this many takes about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000
# Key count and size limits for the Bloom filter. Its false positive rate is about 2% for up to
# 50 million keys, and 30% at the key limit.
MAX_FILTERED_KEYS = 200_000_000
MAX_FILTER_BYTES = 64 * 2**20

_BITS_PER_KEY, _HASHES = 10, 3
# The size of one Spark bitmap. All bits for a given key fall in the same page.
_BLOOM_PAGE_BYTES = 4096


def _bloom_page_index(pages: int) -> Column:
    return pmod(xxhash64("key"), lit(pages))


def _bloom_bit_positions() -> list[Column]:
    hashes = (xxhash64("key", lit(seed)) for seed in range(_HASHES))
    return [pmod(key_hash, lit(8 * _BLOOM_PAGE_BYTES)) for key_hash in hashes]


def _is_bit_set(bit: Column) -> Column:
    byte = substring("bitmap", shiftright(bit, 3).cast("int") + 1, 1)
    return getbit(
        conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
    ).eqNullSafe(1)


def flag_bloom_candidates(rows: DataFrame, keys_df: DataFrame, count: int) -> DataFrame:
    """Add a ``suspect`` column flagging rows whose ``key`` passes a Bloom filter of ``keys_df``.

    ``count`` is the number of keys. False positives are possible, but false negatives are not.
    ``rows`` is not shuffled. The filter is built with an aggregation and has a bounded size.
    """
    filter_bytes = min(count * _BITS_PER_KEY / 8, MAX_FILTER_BYTES)
    page = _bloom_page_index(max(math.ceil(filter_bytes / _BLOOM_PAGE_BYTES), 1)).alias(
        "page"
    )
    # Repartition first: map-side aggregation would make every task shuffle a full-size filter.
    bitmaps_df = (
        keys_df.select(page, array(*_bloom_bit_positions()).alias("bits"))
        .repartition("page")
        .select("page", explode("bits").alias("bit"))
        .groupBy("page")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    is_candidate = least(*map(_is_bit_set, _bloom_bit_positions())).alias("suspect")
    joined_df = rows.select("*", page).join(broadcast(bitmaps_df), "page", "left")
    return joined_df.select(*rows.columns, is_candidate)


def filter_by_keys(
    rows: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Filter ``rows`` with a ``left_semi`` or ``left_anti`` join to the single-column ``keys_df``.

    ``key`` is the join key. The keys are counted first to choose a join strategy, which never
    affects the result. Up to ``MAX_BROADCAST_KEYS``, they are broadcast and no rows are shuffled.
    Up to ``MAX_FILTERED_KEYS``, only rows flagged by :func:`flag_bloom_candidates` are shuffled for
    the exact join. Above that, all rows are shuffled.
    """
    lookup_df = materialize(keys_df.toDF("_listed"))
    key_count = lookup_df.count()
    if key_count <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(lookup_df), key == lookup_df["_listed"], how)
    if key_count > MAX_FILTERED_KEYS:
        return rows.join(lookup_df, key == lookup_df["_listed"], how)
    lookup_df = lookup_df.toDF("key")
    keyed_df = rows.select(
        struct("*"), key.cast(lookup_df.schema["key"].dataType)
    ).toDF("row", "key")
    flagged_df = flag_bloom_candidates(keyed_df, lookup_df, key_count)
    joined_df = flagged_df.where("suspect").join(lookup_df, "key", how).select("row.*")
    non_candidates_df = flagged_df.where("NOT suspect").select("row.*")
    return joined_df if how == "left_semi" else joined_df.union(non_candidates_df)

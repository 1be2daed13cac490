"""Data skew detection: find hot keys with too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playledger.sizing import estimated_bytes, is_small, parallelism

# Sampling fraction, reduced if the sample would exceed SAMPLED_BYTES.
SAMPLED_SHARE = 0.01
SAMPLED_BYTES = 64 * 2**20
# Any key beyond this limit has under 0.1% of the rows. If it still causes a skewed partition,
# adaptive query execution splits that partition.
MAX_HOT_KEYS = 1000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the ``columns`` values that are too frequent for one task. Falsy when empty.

    Hot keys only affect partitioning. A missed hot key or a hash collision can hurt performance
    but never changes the result.
    """

    columns: Sequence[str]
    hashes: Sequence[int] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """Boolean column that is true for rows with a hot key."""
        return F.hash(*self.columns).isin(*self.hashes) if self else lit(False)


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Sample ``rows`` to find keys that each account for at least half an average task's rows.

    This evaluates ``rows`` once, so it should be a plain scan. Small inputs are skipped.
    """
    if is_small(rows):
        return HotKeys(columns)
    fraction = min(SAMPLED_SHARE, SAMPLED_BYTES / max(estimated_bytes(rows), 1))
    sample = rows.select(F.hash(*columns).alias("key")).sample(fraction, seed=0)
    sample_size, top_keys = sample.selectExpr(
        "count(*)", f"approx_top_k(key, {MAX_HOT_KEYS})"
    ).first()
    threshold = sample_size / (2 * parallelism(rows))
    return HotKeys(
        columns, [key for key, count in top_keys if count > max(threshold, 1)]
    )

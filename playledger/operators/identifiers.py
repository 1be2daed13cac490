"""Surrogate key generation without a central counter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, expr, lit, pmod, row_number, xxhash64

NUM_ID_BUCKETS = 2**14


def assign_missing_ids(
    rows: DataFrame, id_col: str, key_cols: Sequence[str], above: int
) -> DataFrame:
    """Assign a unique id greater than ``above`` to each row whose ``id_col`` is null or absent.

    ``key_cols`` must form a unique key. Rows are bucketed by its hash, and each bucket uses its own
    remainder modulo ``NUM_ID_BUCKETS``, so buckets assign ids independently. Unlike hashes, the ids
    cannot collide, and unlike ``monotonically_increasing_id``, they are stable across task retries.
    """
    if id_col not in rows.columns:
        rows = rows.withColumn(id_col, lit(None).cast("bigint"))
    bucket_window = Window.partitionBy("_lane").orderBy(
        asc_nulls_first(id_col), *key_cols
    )
    id_expr = expr(
        f"coalesce({id_col}, {above}L + (_place - 1L) * {NUM_ID_BUCKETS} + _lane + 1)"
    )
    return (
        rows.withColumn("_lane", pmod(xxhash64(*key_cols), lit(NUM_ID_BUCKETS)))
        .withColumn("_place", row_number().over(bucket_window))
        .withColumn(id_col, id_expr)
        .drop("_lane", "_place")
    )

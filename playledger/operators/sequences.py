"""Operators over ordered rows: consecutive pairs and snapshot comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, spark_partition_id

from playledger.operators.joins import lookup
from playledger.sources.scratch import materialize


def with_order_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add the partition id as ``block``.

    Range boundaries are sampled, so the result is materialized to give all readers the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("block", spark_partition_id())
    )


def consecutive_pairs(
    df: DataFrame, group_col: str, block_cols: Sequence[str], value: str
) -> DataFrame:
    """Return each group's consecutive values, in ascending order, as ``earlier`` and ``later``.

    ``block_cols`` must be non-decreasing in ``value``. Values are paired within each block, and
    the last value of a block is paired with the first of the next, which avoids sorting a whole
    group. Both steps reuse the same shuffle.
    """
    df = df.select(*dict.fromkeys([*block_cols, group_col, value])).repartition(
        *block_cols, group_col
    )
    block_window = Window.partitionBy(*block_cols, group_col).orderBy(value)
    within_block_pairs = df.select(group_col, lag(value).over(block_window), value)
    cross_block_pairs = (
        df.groupBy(*block_cols, group_col)
        .agg(F.min(value).alias("first"), F.max(value).alias("last"))
        .select(
            group_col,
            lag("last").over(Window.partitionBy(group_col).orderBy(*block_cols)),
            "first",
        )
    )
    return (
        within_block_pairs.union(cross_block_pairs)
        .toDF(group_col, "earlier", "later")
        .where("earlier IS NOT NULL")
    )


def compare_snapshots(
    members: DataFrame,
    editions: DataFrame,
    series: Sequence[str],
    edition: str,
    member: Sequence[str],
    value: str,
) -> DataFrame:
    """Compare each snapshot of a series (e.g. a top list or library) with the previous snapshot.

    ``editions`` has one row per series and snapshot, including empty snapshots; members of other
    snapshots are ignored. For every snapshot after the first, the result has one row per member
    of either side. It includes ``previous_edition`` and the member's minimum ``value`` on each
    side as ``current`` and ``previous``, null where the member is absent.
    """
    series_window = Window.partitionBy(*series).orderBy(edition)
    adjacent_snapshots = editions.select(
        *series,
        edition,
        lag(edition).over(series_window).alias("_before"),
        lead(edition).over(series_window).alias("_after"),
    )
    stack_sql = f"""
        stack(2, {edition}, _before, {value}, NULL, _after, {edition}, NULL, {value})
        AS ({edition}, previous_edition, current, previous)
    """
    return (
        lookup(members, adjacent_snapshots, [*series, edition])
        .selectExpr(*series, *member, stack_sql)
        .dropna(subset=[edition, "previous_edition"])
        .groupBy(*series, edition, "previous_edition", *member)
        .agg(F.min("current").alias("current"), F.min("previous").alias("previous"))
    )

"""Ranks and running totals that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, shiftright

from playledger.sources.scratch import materialize


def id_block(id_col: str) -> Column:
    """Bucket ids into blocks of 65,536. Ids are allocated in runs, so there are few blocks."""
    return shiftright(id_col, 16)


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes the limit (up to 1,000 by default) down to each task before the shuffle, so a
    skewed group shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit}")


def first_per_group(
    rows: DataFrame, group_by: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Unlike ``dropDuplicates``, this is deterministic."""
    return top_n_per_group(rows, group_by, order_by, 1, "_place").drop("_place")


def _id_range_start(id_col: str) -> Column:
    """Return the start of an id's range: 65,536 ids, or above 2^36, all sharing its top 20 bits.

    This keeps the number of ranges small for both sequential and hashed ids.
    """
    shift = (
        f"greatest(length(bin({id_col} ^ shiftright(bigint({id_col}), 63))) - 20, 16)"
    )
    return expr(f"shiftleft(shiftright({id_col}, {shift}), {shift})")


def _sum_preceding(value_col: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))


def rank_by_count(
    counts: DataFrame, group_by: Sequence[str], count_col: str, id_col: str
) -> DataFrame:
    """Rank the items in each group by ``count_col`` descending, then by ``id_col`` ascending.

    Adds ``rank`` (from 1), ``running_count`` (cumulative through this rank) and ``group_count``.

    A rank is the sum of three terms: the number of items with a higher count, the number of ties in
    lower id ranges, and the row number among ties in the item's own range. Only distinct counts are
    sorted per group, and counts that sum to n have at most about sqrt(2 n) distinct values.
    """
    tie_keys = [*group_by, count_col]
    block_keys = [*group_by, count_col, "_ids"]
    items = materialize(counts).withColumn("_ids", _id_range_start(id_col))
    blocks = items.groupBy(*block_keys).agg(count("*").alias("_size"))
    tie_window = Window.partitionBy(*tie_keys).orderBy("_ids")
    tie_offsets = blocks.select(
        *block_keys, _sum_preceding("_size", tie_window).alias("_tied_ahead")
    )

    count_window = Window.partitionBy(*group_by).orderBy(desc(count_col))
    count_offsets = (
        blocks.groupBy(*tie_keys)
        .agg(F.sum("_size").alias("_size"), expr(f"sum(_size) * {count_col} AS _sum"))
        .select(
            *tie_keys,
            _sum_preceding("_size", count_window).alias("_higher"),
            _sum_preceding("_sum", count_window).alias("_higher_sum"),
            F.sum("_sum").over(Window.partitionBy(*group_by)).alias("group_count"),
        )
    )
    row_number = F.row_number().over(Window.partitionBy(*block_keys).orderBy(id_col))
    return (
        items.join(tie_offsets.join(count_offsets, tie_keys), block_keys)
        .withColumn("_among_ties", col("_tied_ahead") + row_number)
        .selectExpr(
            *counts.columns,
            "_higher + _among_ties AS rank",
            f"_higher_sum + _among_ties * {count_col} AS running_count",
            "group_count",
        )
    )

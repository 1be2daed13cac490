"""Change point detection for count series using binary segmentation (Scott and Knott, 1974).

A segment is split where the item distribution differs most between the two sides, provided the
difference is significant relative to step-to-step variation. Both parts are then tested again.
All series are processed together, with one level of splits per iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from playledger.operators.joins import lookup
from playledger.sources.scratch import checkpoint

_SEGMENT_KEY = ["series", "segment"]


def _squared_norm_increments(counts: DataFrame) -> DataFrame:
    """Compute each step's increment to the squared norms of the prefix and suffix count vectors.

    A squared norm is the sum of squared running totals over items. Increments can be aggregated
    over items first, which avoids comparing steps pairwise or zero-filling missing items.
    """
    item_window = Window.partitionBy(*_SEGMENT_KEY, "item")
    return (
        counts.withColumn("so_far", F.sum("count").over(item_window.orderBy("step")))
        .withColumn("to_come", F.sum("count").over(item_window) - col("so_far"))
        .groupBy(*_SEGMENT_KEY, "step")
        .agg(
            expr("sum(count) AS size"),
            expr("sum(double(count) * count) AS own"),
            expr("sum(double(count) * (2 * so_far - count)) AS forward"),
            expr("sum(double(count) * (2 * to_come + count)) AS backward"),
        )
    )


def _find_best_splits(counts: DataFrame, min_steps: int, evidence: float) -> DataFrame:
    """Find each segment's best significant split. ``cut`` is the first step of the second part.

    This is an analysis of variance with steps as observations. ``gain`` is the sum of squares
    explained by the split and ``noise`` is the residual mean square. The threshold is the
    chi-squared tail bound of Laurent and Massart (2000), with the effective number of items as
    degrees of freedom.
    """
    step_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("step")
    preceding_window = step_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    threshold = f"1 + 2 * sqrt({evidence} / freedom) + 2 * {evidence} / freedom"
    return (
        _squared_norm_increments(counts)
        .select(
            *_SEGMENT_KEY,
            "step",
            count("*").over(preceding_window).alias("steps_before"),
            F.sum("size").over(preceding_window).alias("size_before"),
            F.sum("forward").over(preceding_window).alias("square_before"),
            F.sum("backward").over(preceding_window).alias("square_lost"),
            count("*").over(segment_window).alias("steps"),
            F.sum("size").over(segment_window).alias("total"),
            F.sum("forward").over(segment_window).alias("square"),
            F.sum(expr("own / size")).over(segment_window).alias("by_step"),
        )
        .where(f"least(steps_before, steps - steps_before) >= {min_steps}")
        .withColumn(
            "by_part",
            expr(
                "square_before / size_before + (square - square_lost) / (total - size_before)"
            ),
        )
        .selectExpr(
            *_SEGMENT_KEY,
            "step",
            "round(by_part - square / total, 6) AS gain",
            "greatest(by_step - by_part, 0) / greatest(steps - 2, 1) AS noise",
            "greatest(total / square * total - 1, 1) AS freedom",
        )
        .where(f"gain > noise * ({threshold})")
        .groupBy(*_SEGMENT_KEY)
        .agg(expr("min_by(step, struct(-gain, step)) AS cut"))
    )


def detect_change_points(
    counts: DataFrame, min_steps: int, evidence: float
) -> DataFrame:
    """Return the ``series`` and starting ``step`` of every segment, including the first.

    ``counts`` has one row per ``series``, ``step`` and ``item`` with a positive ``count``. Each
    split leaves at least ``min_steps`` steps on both sides and has a false positive probability of
    at most about ``exp(-evidence)``.
    """
    starts = counts.groupBy("series").agg(F.min("step").alias("step"))
    active_rows = lookup(counts, starts.withColumnRenamed("step", "segment"), "series")
    while not (
        splits := checkpoint(_find_best_splits(active_rows, min_steps, evidence))
    ).isEmpty():
        starts = starts.union(splits.select("series", "cut"))
        active_rows = checkpoint(
            lookup(active_rows, splits, _SEGMENT_KEY)
            .withColumn("segment", expr("if(step >= cut, cut, segment)"))
            .drop("cut")
        )
    return starts

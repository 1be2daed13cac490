"""Sessionization: group plays into sessions separated by an inactivity gap.

Plays are first aggregated to one span per time slot of ``gap_seconds``, since a slot cannot contain
a longer gap. Only spans are sorted per group, and their count is bounded by the time range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr


def merged_span_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several spans into one."""
    return [
        F.min("start_uts").alias("start_uts"),
        F.max("end_uts").alias("end_uts"),
        F.sum("plays").alias("plays"),
    ]


def aggregate_slot_spans(
    plays: DataFrame, group_col: str, gap_seconds: int, *extra_cols: str
) -> DataFrame:
    """Aggregate ``start_uts``, ``end_uts`` and ``plays`` per group, slot and ``extra_cols``."""
    return (
        plays.withColumn("slot", expr(f"floor(played_uts / {gap_seconds})"))
        .groupBy(group_col, "slot", *extra_cols)
        .agg(
            F.min("played_uts").alias("start_uts"),
            F.max("played_uts").alias("end_uts"),
            count("*").alias("plays"),
        )
    )


def number_sessions(spans: DataFrame, group_col: str, gap_seconds: int) -> DataFrame:
    """Add a 1-based ``session_no`` to spans, which may be adjacent or overlapping.

    A span starts a new session if it begins more than ``gap_seconds`` after all earlier spans end.
    """
    time_window = Window.partitionBy(group_col).orderBy("start_uts", "end_uts")
    max_previous_end = F.max("end_uts").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start_count = count_if(
        expr(f"_reach IS NULL OR start_uts - _reach > {gap_seconds}")
    )
    return (
        spans.withColumn("_reach", max_previous_end)
        .withColumn(
            "session_no",
            session_start_count.over(
                time_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .drop("_reach")
    )


def merge_spans(spans: DataFrame, group_col: str, gap_seconds: int) -> DataFrame:
    """Merge spans into one span per session. The output can be merged again with later spans."""
    return (
        number_sessions(spans, group_col, gap_seconds)
        .groupBy(group_col, "session_no")
        .agg(*merged_span_aggregates())
        .drop("session_no")
    )

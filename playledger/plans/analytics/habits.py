"""Listening patterns over time: hours, weekdays, calendar periods, sessions and streaks.

Plays are pre-aggregated to hours, half hours or days before any per-listener window function runs,
so window partition size is bounded by the time range rather than the listener's play count.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, expr, lag

from playledger.functions.utc import resolve_report_time, to_uts, utc_date
from playledger.operators.joins import lookup
from playledger.operators.sessions import (
    merged_span_aggregates,
    number_sessions,
    aggregate_slot_spans,
)
from playledger.plans.star import count_plays, join_time_dimension
from playledger.sources.schemas import FACT_PLAY
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables

# Inactivity timeout: a longer gap between plays ends a listening session.
SESSION_GAP_SECONDS = 1800


def _read_plays_with_time(spark: SparkSession, location: str) -> DataFrame:
    tables = Tables(spark, location)
    return join_time_dimension(tables.read(FACT_PLAY), tables)


def peak_listening_hour(spark: SparkSession, location: str) -> DataFrame:
    """Return each listener's peak UTC hour (the earliest if tied) and its share of their plays."""
    return (
        count_plays(_read_plays_with_time(spark, location), "listener_id", "cal_hour")
        .groupBy("listener_id")
        .agg(
            expr("min_by(cal_hour, struct(-plays, cal_hour)) AS peak_hour"),
            expr("max(plays) AS plays"),
            expr("sum(plays) AS total_plays"),
        )
        .selectExpr("*", "plays / total_plays AS share")
    )


def weekday_hour_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return each listener's play count, active days and share of plays by weekday and hour."""
    group_cols = ["listener_id", "cal_weekday", "cal_hour"]
    return (
        count_plays(_read_plays_with_time(spark, location), *group_cols, "cal_date")
        .groupBy(*group_cols)
        .agg(F.sum("plays").alias("plays"), count("*").alias("active_days"))
        .selectExpr("*", "plays / sum(plays) OVER (PARTITION BY listener_id) AS share")
    )


def _count_first_appearances(plays: DataFrame, id_col: str) -> DataFrame:
    """Count, per date, the ids appearing for the first time in the day, month, year and overall.

    Unlike distinct counts, first-appearance counts are additive across days.
    """
    previous_date = lag("cal_date").over(Window.partitionBy(id_col).orderBy("cal_date"))

    def count_first_seen_sql(unit: str) -> str:
        return f"count_if(trunc(previous, '{unit}') IS DISTINCT FROM trunc(cal_date, '{unit}'))"

    return (
        count_plays(plays.dropna(subset=id_col), id_col, "cal_date")
        .withColumn("previous", previous_date)
        .groupBy("cal_date")
        .agg(
            expr("sum(plays) AS plays"),
            expr("count(*) AS day"),
            expr(f"{count_first_seen_sql('month')} AS month"),
            expr(f"{count_first_seen_sql('year')} AS year"),
            expr("count_if(previous IS NULL) AS `all`"),
        )
        .unpivot(
            ["cal_date", "plays"], ["day", "month", "year", "all"], "grain", "members"
        )
    )


def calendar_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Count plays and exact distinct listeners and tracks by day, month, year and overall."""
    plays = _read_plays_with_time(spark, location)
    listener_counts = _count_first_appearances(plays, "listener_id").withColumnRenamed(
        "members", "listeners"
    )
    track_counts = (
        _count_first_appearances(plays, "track_id")
        .withColumnRenamed("members", "tracks")
        .drop("plays")
    )
    period_sql = """
        CASE grain WHEN 'day' THEN string(cal_date) WHEN 'month' THEN left(string(cal_date), 7)
                   WHEN 'year' THEN left(string(cal_date), 4) ELSE 'all' END AS period
    """
    return (
        listener_counts.unionByName(track_counts, allowMissingColumns=True)
        .groupBy("grain", expr(period_sql))
        .agg(*(F.sum(name).alias(name) for name in ("plays", "listeners", "tracks")))
        .fillna({"tracks": 0})
    )


def listening_sessions(
    spark: SparkSession, location: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each listener's history, counting plays and distinct tracks per session."""
    plays = Tables(spark, location).read(FACT_PLAY)
    session_key = ["listener_id", "session_no"]
    slot_key = ["listener_id", "slot"]
    track_spans = materialize(
        aggregate_slot_spans(plays, "listener_id", gap_seconds, "track_id")
    )
    spans = track_spans.groupBy(*slot_key).agg(*merged_span_aggregates())
    slot_sessions = number_sessions(spans, "listener_id", gap_seconds).select(
        *session_key, "slot"
    )
    return (
        lookup(track_spans, slot_sessions, slot_key)
        .groupBy(*session_key)
        .agg(*merged_span_aggregates(), count_distinct("track_id").alias("tracks"))
    )


def listening_streaks_and_gaps(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each listener's longest streak of active days and longest gap (the earliest if tied).

    A long gap may indicate missing history, which the high-water mark cannot detect.
    """
    as_of_uts = to_uts(resolve_report_time(as_of))
    plays = Tables(spark, location).read(FACT_PLAY).where(f"played_uts < {as_of_uts}")
    listener_window = Window.partitionBy("listener_id").orderBy("day")
    streak_start = F.max(expr("if(silence = 0, NULL, day)")).over(listener_window)
    return (
        plays.select("listener_id", utc_date().alias("day"))
        .distinct()
        .withColumn("silence", datediff("day", lag("day").over(listener_window)) - 1)
        .withColumn("streak", datediff("day", streak_start) + 1)
        .groupBy("listener_id")
        .agg(
            expr("count(*) AS active_days"),
            expr("max(streak) AS streak_days"),
            expr("min_by(day - streak + 1, struct(-streak, day)) AS streak_start"),
            expr("coalesce(max(silence), 0) AS gap_days"),
            expr(
                "min_by(day - silence, if(silence > 0, struct(-silence, day), NULL))"
            ).alias("gap_start"),
        )
    )

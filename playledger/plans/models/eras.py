"""Segment each listener's history into eras: periods with a stable artist distribution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr

from playledger.functions.utc import to_uts, utc_month_start, utc_now
from playledger.operators.change_points import detect_change_points
from playledger.operators.joins import flag_matching, lookup
from playledger.operators.ranking import top_n_per_group
from playledger.plans.loading.dimensions import ARTISTS, get_merge_targets
from playledger.plans.star import (
    count_plays,
    read_resolved_plays,
    read_tracks_with_artists,
)
from playledger.sources.schemas import DIM_ARTIST
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables

_MONTH_KEY = ["listener_id", "month"]
_ERA_KEY = ["listener_id", "era_no"]


def _monthly_counts(tables: Tables, as_of: datetime) -> DataFrame:
    """Count plays per listener, month and artist, merging case variants to avoid false changes."""
    artists = get_merge_targets(tables, ARTISTS).select("artist_key", "artist_id")
    tracks = lookup(
        read_tracks_with_artists(tables).select("track_id", "artist_key"),
        artists,
        "artist_key",
    )
    plays = read_resolved_plays(tables, tracks.drop("artist_key")).where(
        f"played_uts < {to_uts(as_of)}"
    )
    return count_plays(
        plays.withColumn("month", utc_month_start()), *_MONTH_KEY, "artist_id"
    )


def _assign_eras(counts: DataFrame, era_starts: DataFrame) -> DataFrame:
    """Label each listener's months with their era number, era boundaries and play totals."""
    months = counts.groupBy(*_MONTH_KEY).agg(F.sum("plays").alias("plays"))
    listener_window = Window.partitionBy("listener_id")
    era_window = Window.partitionBy(*_ERA_KEY)
    return (
        flag_matching(months, era_starts, _MONTH_KEY, "opens")
        .withColumn(
            "era_no",
            count_if("opens").over(listener_window.orderBy("month")).cast("int"),
        )
        .select(
            *_MONTH_KEY,
            "era_no",
            F.min("month").over(era_window).alias("first_month"),
            F.max("month").over(era_window).alias("last_month"),
            F.sum("plays").over(era_window).alias("era_plays"),
            F.sum("plays").over(listener_window).alias("all_plays"),
        )
    )


def taste_eras(
    spark: SparkSession,
    location: str,
    as_of: datetime | None = None,
    min_months: int = 3,
    penalty: float = 4.0,
    artists: int = 3,
) -> DataFrame:
    """Return each listener's eras, with one row per era and defining artist.

    An era ends where the artist distribution shifts by more than its month-to-month variation; a
    higher ``penalty`` gives fewer eras. The defining artists are those whose share of the era most
    exceeds their share of the listener's full history, and ``lift`` is the ratio of the two
    shares. Plays at or after ``as_of`` (default: now) are treated as misdated and excluded.
    """
    tables = Tables(spark, location)
    counts = materialize(_monthly_counts(tables, as_of or utc_now()))
    era_starts = detect_change_points(
        counts.toDF("series", "step", "item", "count"), min_months, penalty
    )
    baseline_share = "sum(plays) OVER (PARTITION BY listener_id, artist_id) / all_plays AS usual_share"
    shares = (
        lookup(counts, _assign_eras(counts, era_starts.toDF(*_MONTH_KEY)), _MONTH_KEY)
        .groupBy(
            *_ERA_KEY,
            "first_month",
            "last_month",
            "era_plays",
            "all_plays",
            "artist_id",
        )
        .agg(F.sum("plays").alias("plays"))
        .selectExpr("*", "plays / era_plays AS share", baseline_share)
    )
    sort_cols = [expr("usual_share - share"), desc("plays"), "artist_id"]
    top_artists = top_n_per_group(shares, _ERA_KEY, sort_cols, artists, "artist_rank")
    return lookup(top_artists, tables.read(DIM_ARTIST), "artist_id").selectExpr(
        *_ERA_KEY,
        "first_month",
        "last_month",
        "era_plays",
        "artist_rank",
        "artist_id",
        "artist_name",
        "plays",
        "share",
        "share / usual_share AS lift",
    )

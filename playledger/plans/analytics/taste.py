"""Metrics for changes in a listener's taste over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct, when

from playledger.functions.utc import utc_month_start, utc_year
from playledger.operators.joins import lookup
from playledger.plans.star import (
    count_plays,
    read_resolved_plays,
    read_tracks_with_artists,
)
from playledger.sources.schemas import DIM_ARTIST
from playledger.sources.store import Tables

_LISTENER_YEAR_KEY = ["listener_id", "play_year"]


def _previous_year_value(value: Column | str, partition_cols: Sequence[str]) -> Column:
    """Return the previous calendar year's value, or null if the partition has no row for it."""
    year_window = Window.partitionBy(*partition_cols).orderBy("play_year")
    is_consecutive = lag("play_year").over(year_window) == expr("play_year - 1")
    return when(is_consecutive, lag(value).over(year_window))


def _yearly_counts(tables: Tables) -> DataFrame:
    plays = read_resolved_plays(tables).withColumn("play_year", utc_year())
    return count_plays(plays, *_LISTENER_YEAR_KEY, "artist_id")


def _with_previous_plays(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "previous_plays", _previous_year_value("plays", ["listener_id", "artist_id"])
    )


def yearly_artist_share(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's share of a listener's yearly plays, with the previous year's share.

    The previous share is 0 if the artist was not played that year, and null if the listener had
    no plays that year.
    """
    tables = Tables(spark, location)
    counts = _yearly_counts(tables)
    totals = (
        counts.groupBy(*_LISTENER_YEAR_KEY)
        .agg(F.sum("plays").alias("total"))
        .withColumn("previous_total", _previous_year_value("total", ["listener_id"]))
    )
    shares = lookup(_with_previous_plays(counts), totals, _LISTENER_YEAR_KEY)
    return lookup(shares, tables.read(DIM_ARTIST), "artist_id").selectExpr(
        *_LISTENER_YEAR_KEY,
        "artist_id",
        "artist_name",
        "plays",
        "plays / total AS share",
        "coalesce(previous_plays, 0) / previous_total AS previous_share",
    )


def taste_drift_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Compare a listener's consecutive years: artists kept, gained and lost, and cosine similarity."""
    return (
        _with_previous_plays(_yearly_counts(Tables(spark, location)))
        .groupBy(*_LISTENER_YEAR_KEY)
        .agg(
            expr("count(*) AS artists"),
            expr("count(previous_plays) AS kept_artists"),
            expr("sum(double(plays) * plays) AS square"),
            expr("sum(double(plays) * coalesce(previous_plays, 0)) AS product"),
        )
        .withColumn(
            "previous",
            _previous_year_value(struct("artists", "square"), ["listener_id"]),
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            *_LISTENER_YEAR_KEY,
            "kept_artists",
            "artists - kept_artists AS gained_artists",
            "previous.artists - kept_artists AS lost_artists",
            "least(product / sqrt(square * previous.square), 1D) AS similarity",
        )
    )


def artist_discovery_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Count newly discovered artists and their plays per listener and month.

    Artists are identified by normalized name, so a new case variant does not count as a discovery.
    """
    listener_month_key = ["listener_id", "month_start"]
    tables = Tables(spark, location)
    tracks = read_tracks_with_artists(tables).select("track_id", "artist_key")
    plays = read_resolved_plays(tables, tracks).withColumn(
        "month_start", utc_month_start()
    )
    discovery_month = F.min("month_start").over(
        Window.partitionBy("listener_id", "artist_key")
    )
    cumulative_window = Window.partitionBy("listener_id").orderBy("month_start")
    return (
        count_plays(plays, *listener_month_key, "artist_key")
        .withColumn("is_new", col("month_start") == discovery_month)
        .groupBy(*listener_month_key)
        .agg(
            expr("sum(plays) AS plays"),
            expr("count_if(is_new) AS new_artists"),
            expr("sum(if(is_new, plays, 0)) AS new_artist_plays"),
        )
        .withColumn("known_artists", F.sum("new_artists").over(cumulative_window))
    )

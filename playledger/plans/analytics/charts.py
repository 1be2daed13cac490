"""Top artists and tracks by play count: per month, time slot, year, week and all time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    when,
)

from playledger.functions.utc import (
    resolve_report_time,
    to_uts,
    utc_week_start,
    utc_year,
)
from playledger.operators.joins import lookup
from playledger.operators.ranking import first_per_group, rank_by_count, top_n_per_group
from playledger.operators.skew import find_hot_keys
from playledger.plans.star import (
    count_plays,
    read_plays,
    read_resolved_plays,
    read_tracks_with_artists,
    join_time_dimension,
)
from playledger.sizing import is_small, tasks_for
from playledger.sources.schemas import DIM_ARTIST
from playledger.sources.store import Tables

# The platform's short-term lists have 50 entries and cover about four weeks.
CHART_LENGTH = 50
CHART_WEEKS = 4
# Target rows per task for counting and ranking, regardless of fact table size.
ROWS_PER_TASK = 1_000_000


def _count_items(
    tables: Tables,
    plays: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    rows_per_play: int = 1,
) -> DataFrame:
    """Count plays per item within each per-listener group, keeping task size bounded.

    There are nearly as many distinct keys as plays, so map-side aggregation would hold a task's
    entire input in memory. Each group stays in one partition, where it can also be ranked; only
    the groups of hot listeners are salted by item.
    """
    fact_scan = read_plays(tables)
    if is_small(fact_scan):
        return count_plays(plays, *group_cols, item_col)
    if hot_keys := find_hot_keys(fact_scan, ["listener_id"]):
        plays = plays.withColumn("_lane", when(hot_keys.matches, col(item_col)))
        group_cols = [*group_cols, "_lane"]
    num_partitions = tasks_for(
        tables.spark, fact_scan.count() * rows_per_play, ROWS_PER_TASK
    )
    return count_plays(
        plays.repartition(num_partitions, *group_cols), *group_cols, item_col
    ).drop("_lane")


def top_artist_per_month(spark: SparkSession, location: str) -> DataFrame:
    """Return each listener's most played artist for each month of the time dimension."""
    tables = Tables(spark, location)
    month_key = ["listener_id", "cal_year", "cal_month"]
    plays = join_time_dimension(read_resolved_plays(tables), tables)
    counts = _count_items(tables, plays, month_key, "artist_id")
    top_artists = first_per_group(counts, month_key, [desc("plays"), "artist_id"])
    return (
        lookup(top_artists, tables.read(DIM_ARTIST), "artist_id")
        .select(*month_key, "artist_id", "artist_name", "plays")
        .orderBy(*month_key)
    )


def top_artist_by_time_slot(spark: SparkSession, location: str) -> DataFrame:
    """Return each listener's most played artist by hour of day, weekday and month of year.

    ``grain`` is ``hour``, ``weekday`` (Monday is 0) or ``month``, and ``slot`` is its number.
    """
    tables = Tables(spark, location)
    slot_key = ["listener_id", "grain", "slot"]
    slots_sql = """
        stack(3, 'hour', cal_hour, 'weekday', cal_weekday, 'month', cal_month) AS (grain, slot)
    """
    plays = join_time_dimension(read_resolved_plays(tables), tables)
    slot_plays = plays.selectExpr("listener_id", "artist_id", slots_sql)
    counts = _count_items(tables, slot_plays, slot_key, "artist_id", rows_per_play=3)
    top_artists = first_per_group(counts, slot_key, [desc("plays"), "artist_id"])
    artists_with_names = lookup(top_artists, tables.read(DIM_ARTIST), "artist_id")
    return artists_with_names.select(*slot_key, "artist_id", "artist_name", "plays")


def top_tracks_per_year(
    spark: SparkSession, location: str, top_n: int = 10
) -> DataFrame:
    """Return each listener's ``top_n`` most played tracks per UTC year."""
    tables = Tables(spark, location)
    year_key = ["listener_id", "play_year"]
    plays = read_resolved_plays(tables).withColumn("play_year", utc_year())
    counts = _count_items(tables, plays, year_key, "track_id")
    top_tracks = top_n_per_group(
        counts, year_key, [desc("plays"), "track_id"], top_n, "track_rank"
    )
    return lookup(top_tracks, read_tracks_with_artists(tables), "track_id").select(
        *year_key, "track_rank", "track_id", "track_name", "artist_name", "plays"
    )


def overall_artist_chart(spark: SparkSession, location: str) -> DataFrame:
    """Rank all played artists globally, with listener counts and cumulative share of plays."""
    tables = Tables(spark, location)
    counts = (
        count_plays(read_resolved_plays(tables), "artist_id", "listener_id")
        .groupBy("artist_id")
        .agg(F.sum("plays").alias("plays"), count("*").alias("listeners"))
    )
    return (
        rank_by_count(counts, [], "plays", "artist_id")
        .join(tables.read(DIM_ARTIST), "artist_id")
        .selectExpr(
            "artist_id",
            "artist_name",
            "plays",
            "listeners",
            "rank AS chart_rank",
            "running_count / group_count AS cumulative_share",
        )
    )


def sliding_window_counts(weekly_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum weekly ``plays`` over sliding windows of ``CHART_WEEKS``, keyed by ``window_start``."""
    window_starts = array(
        *(date_sub("week_start", 7 * weeks) for weeks in range(CHART_WEEKS))
    )
    return (
        weekly_counts.withColumn("window_start", explode(window_starts))
        .groupBy("window_start", *group_cols)
        .agg(F.sum("plays").alias("plays"))
    )


def weekly_rankings_from_plays(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each listener's top artists for the 28 days before every Sunday up to ``as_of``.

    This reconstructs the historical short-term lists that the platform cannot supply.
    """
    as_of = resolve_report_time(as_of)
    plays = read_resolved_plays(Tables(spark, location)).where(
        f"played_uts < {to_uts(as_of)}"
    )
    weekly_counts = count_plays(
        plays, "listener_id", "artist_id", utc_week_start().alias("week_start")
    )
    window_counts = (
        sliding_window_counts(weekly_counts, "listener_id", "artist_id")
        .withColumn("week_date", date_add("window_start", 7 * CHART_WEEKS))
        .where(f"week_date <= DATE'{as_of.date()}'")
    )
    week_key = ["listener_id", "week_date"]
    top_artists = top_n_per_group(
        window_counts, week_key, [desc("plays"), "artist_id"], CHART_LENGTH, "real_rank"
    )
    return top_artists.select(*week_key, "real_rank", "artist_id", "plays")

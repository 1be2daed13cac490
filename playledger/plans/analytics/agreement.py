"""Compare historical top lists with the plays before and after each snapshot date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, trunc, try_divide

from playledger.functions.ranges import range_start_column
from playledger.functions.utc import utc_date
from playledger.operators.joins import lookup
from playledger.plans.analytics.comparisons import (
    SHORT_TERM_ARTISTS,
    get_best_positions,
    with_play_count_rank,
)
from playledger.plans.star import count_plays, read_resolved_plays
from playledger.sources.schemas import FACT_TOP
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables


def _daily_artist_plays(
    tables: Tables, top_lists: DataFrame, start_date_col: str
) -> DataFrame:
    """Count daily artist plays per listener in ``top_lists``, from its earliest start date."""
    since = top_lists.agg(F.min(start_date_col)).first()[0]
    plays = read_resolved_plays(tables, since=since, of_listeners=top_lists)
    return count_plays(plays, "listener_id", "artist_id", utc_date().alias("day"))


def ranking_agreement_history(spark: SparkSession, location: str) -> DataFrame:
    """Score each historical artist list against the plays in its lookback window.

    ``overlap`` counts the listed artists that are also in the top N by play count, where N is the
    list length. ``mean_gap`` is the mean absolute rank difference of listed artists with plays.
    The range join is binned by month, so plays are only compared with nearby windows.
    """
    tables = Tables(spark, location)
    list_key = ["listener_id", "snapshot_date", "time_range"]
    listed_artists = materialize(
        get_best_positions(tables.read(FACT_TOP), tables, list_key)
    )
    windows = (
        listed_artists.groupBy(*list_key)
        .agg(count("*").alias("listed"))
        .withColumn("first_day", range_start_column("time_range", "snapshot_date"))
    )
    months = expr(
        "explode(sequence(trunc(first_day, 'month'), snapshot_date, INTERVAL 1 MONTH))"
    )
    daily_plays = _daily_artist_plays(tables, windows, "first_day")
    counts = (
        lookup(
            daily_plays.withColumn("month", trunc("day", "month")),
            windows.withColumn("month", months),
            ["listener_id", "month"],
        )
        .where("day >= first_day AND day < snapshot_date")
        .groupBy(*list_key, "artist_id")
        .agg(F.sum("plays").alias("plays"))
    )
    return (
        lookup(listed_artists, windows, list_key)
        .join(
            with_play_count_rank(counts, list_key, "artist_id"),
            [*list_key, "artist_id"],
            "left",
        )
        .groupBy(*list_key, "listed")
        .agg(
            expr("count(real_rank) AS listed_played"),
            expr("count_if(real_rank <= listed) AS overlap"),
            expr("avg(abs(real_rank - list_pos)) AS mean_gap"),
        )
    )


def plays_covered_by_top(spark: SparkSession, location: str) -> DataFrame:
    """Measure the share of plays each short-term artist list covers until the next list.

    This is an as-of join: each day of plays is matched to the listener's latest snapshot date on
    or before it. A listener has at most one list per day, so their dates fit in a single array.
    """
    tables = Tables(spark, location)
    list_key = ["listener_id", "snapshot_date"]
    positions = materialize(
        tables.read(FACT_TOP)
        .where(SHORT_TERM_ARTISTS)
        .groupBy(*list_key, "artist_id")
        .agg(F.min("list_pos").alias("list_pos"))
    )
    top_lists = positions.select(*list_key).distinct()
    snapshot_dates = top_lists.groupBy("listener_id").agg(
        collect_list("snapshot_date").alias("dates")
    )
    effective_date = expr("array_max(filter(dates, collected -> collected <= day))")
    daily_plays = _daily_artist_plays(tables, positions, "snapshot_date")
    plays = (
        lookup(daily_plays, snapshot_dates, "listener_id")
        .withColumn("snapshot_date", effective_date)
        .drop("dates")
    )
    counts = (
        lookup(plays, positions, [*list_key, "artist_id"], "left")
        .groupBy(*list_key)
        .agg(
            expr("sum(plays) AS plays"),
            expr("sum(if(list_pos IS NULL, 0, plays)) AS listed_plays"),
            expr("sum(if(list_pos <= 10, plays, 0)) AS top_ten_plays"),
        )
    )
    return (
        top_lists.join(counts, list_key, "left")
        .withColumn("coverage", try_divide("listed_plays", "plays"))
        .fillna(0, ["plays", "listed_plays", "top_ten_plays"])
    )

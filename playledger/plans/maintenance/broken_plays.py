"""Repair jobs for fact rows that fail quality checks: missing hour, missing track or future date.

Each job rewrites only the affected year partitions, and play ids never change.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, when

from playledger.functions.names import PLAY_KEY, TRACK_KEY
from playledger.functions.utc import (
    date_and_hour,
    resolve_report_time,
    to_uts,
    utc_now,
    years_from,
)
from playledger.operators.joins import fact_lookup, lookup, semi_join
from playledger.plans.admission import resolve_artist_aliases
from playledger.plans.loading.dimensions import (
    HOUR_KEY,
    insert_hours,
    merge_name_dimensions,
    with_time_id,
)
from playledger.plans.loading.ids import get_max_id
from playledger.plans.loading.mentions import page_mentions
from playledger.plans.loading.monthly_counts import (
    increment_monthly_counts,
    rebuild_monthly_counts_if_exists,
)
from playledger.plans.loading.plays import PLAY_SECOND_KEY, find_new_plays
from playledger.plans.marks import get_high_watermarks
from playledger.plans.runs import RunReport, job, clone_warehouse
from playledger.session import concurrently
from playledger.sources.pages import raw_plays
from playledger.sources.schemas import (
    DIM_TIME,
    DIM_TRACK,
    FACT_PLAY,
    PLAY_PAGES,
    QUARANTINED_PLAYS,
)
from playledger.sources.scratch import materialize
from playledger.sources.store import Draft, Tables


def _replace_plays(txn: Draft, repaired: DataFrame) -> None:
    """Replace fact rows with the repaired rows, matching on ``play_id``."""
    years = FACT_PLAY.periods_of(repaired)
    if years:
        unchanged = txn.read(FACT_PLAY, years).join(repaired, "play_id", "left_anti")
        txn.overwrite(
            FACT_PLAY, unchanged.unionByName(repaired.select(*FACT_PLAY.columns)), years
        )


@job
def run_hour_repair(spark: SparkSession, warehouse: str) -> RunReport:
    """Correct each play's ``time_id`` to match its timestamp, inserting any missing hours.

    The report's rows are the repaired plays with their correct hour and their ``fault``:
    ``no_hour``, ``dangling_hour`` or ``wrong_hour``.
    """
    txn = Draft(spark, warehouse)
    hours = txn.read(DIM_TIME).select("time_id", struct(*HOUR_KEY).alias("stored_hour"))
    fault = (
        when(isnull("time_id"), "no_hour")
        .when(isnull("stored_hour"), "dangling_hour")
        .when(col("stored_hour") != struct(*HOUR_KEY), "wrong_hour")
    )
    plays = (
        txn.read(FACT_PLAY).join(hours, "time_id", "left").withColumns(date_and_hour())
    )
    broken_plays = materialize(
        plays.withColumn("fault", fault)
        .dropna(subset="fault")
        .withColumnRenamed("time_id", "old_time_id")
    )
    _replace_plays(txn, with_time_id(broken_plays, insert_hours(txn, broken_plays)))
    txn.publish()
    return RunReport(broken_plays.select("play_id", "fault", "old_time_id", *HOUR_KEY))


def _match_broken_plays(
    broken_plays: DataFrame, unloaded_plays: DataFrame
) -> DataFrame:
    """Return the ``outcome`` per affected listener and second, with track keys if unambiguous."""
    candidates = unloaded_plays.groupBy(*PLAY_SECOND_KEY).agg(
        count("*").alias("offers"), F.min(struct(*TRACK_KEY)).alias("offer")
    )
    is_unique_match = expr("offers = 1 AND count = 1")
    outcome = when(isnull("offers"), "no_evidence").when(is_unique_match, "restored")
    return (
        broken_plays.groupBy(*PLAY_SECOND_KEY)
        .count()
        .join(candidates, PLAY_SECOND_KEY, "left")
        .select(
            *PLAY_SECOND_KEY,
            outcome.otherwise("ambiguous").alias("outcome"),
            *(
                when(is_unique_match, col(f"offer.{key}")).alias(key)
                for key in TRACK_KEY
            ),
        )
    )


@job
def run_track_repair(spark: SparkSession, raw: str, warehouse: str) -> RunReport:
    """Restore null or dangling track references from the raw play history.

    A play is restored only if its listener and second have exactly one broken row and one raw play
    missing from the fact table. The report's rows give the ``outcome`` of each broken play:
    ``restored`` (with the track keys), ``ambiguous`` or ``no_evidence``.
    """
    txn = Draft(spark, warehouse)
    track_ids = txn.read(DIM_TRACK).select("track_id")
    broken_plays = materialize(
        fact_lookup(
            txn.read(FACT_PLAY),
            track_ids,
            "track_id",
            spread="play_id",
            how="left_anti",
        )
    )
    plays = resolve_artist_aliases(txn, raw_plays(Tables(spark, raw).read(PLAY_PAGES)))
    candidates = page_mentions(
        materialize(semi_join(plays, broken_plays, PLAY_SECOND_KEY))
    )
    matches = _match_broken_plays(broken_plays, find_new_plays(txn, candidates))
    outcomes = materialize(
        lookup(broken_plays.drop("track_id"), matches, PLAY_SECOND_KEY)
    )

    restored = outcomes.where("outcome = 'restored'")
    merges = merge_name_dimensions(
        txn, semi_join(candidates, restored, PLAY_KEY), update=()
    )
    concurrently(
        spark,
        lambda: merges.save(txn),
        lambda: _replace_plays(txn, merges.tracks.resolve(restored, spread="play_id")),
        lambda: increment_monthly_counts(txn, restored),
    )
    txn.publish()
    return RunReport(outcomes.select("play_id", "outcome", *TRACK_KEY))


@job
def run_future_quarantine(
    spark: SparkSession, warehouse: str, as_of: datetime | None = None
) -> RunReport:
    """Move plays after ``as_of`` (default: now) from the fact table to ``quarantined_plays``.

    A single play with clock skew pushes a listener's watermark into the future, and daily runs load
    nothing for them until then. Quarantined plays are never reloaded. The report's rows give each
    affected listener's watermark before and after; the latter is null if no plays remain.
    """
    txn = Draft(spark, warehouse)
    as_of = as_of or utc_now()
    # Record the max id first so that later loads do not reuse the id of a quarantined play.
    get_max_id(txn, "play_id")
    years = years_from(as_of)
    plays = txn.read(FACT_PLAY, years)
    is_future = col("played_uts") > to_uts(as_of)
    quarantined = txn.append(QUARANTINED_PLAYS, plays.where(is_future))
    has_future_plays = not quarantined.isEmpty()
    if has_future_plays:
        txn.overwrite(FACT_PLAY, plays.where(~is_future), years)
        rebuild_monthly_counts_if_exists(txn)
        txn.publish()

    affected_listeners = quarantined.groupBy("listener_id").agg(
        count("*").alias("future_plays"), F.max("played_uts").alias("mark_before")
    )
    watermarks = get_high_watermarks(txn).withColumnRenamed("mark", "mark_after")
    return RunReport(
        affected_listeners.join(watermarks, "listener_id", "left"),
        published=has_future_plays,
    )


def play_hour_repair(spark: SparkSession, location: str) -> DataFrame:
    """Repair the hours in a copy of the warehouse and return the repaired plays."""
    return run_hour_repair(spark, clone_warehouse(spark, location)).rows


def play_track_repair(spark: SparkSession, location: str) -> DataFrame:
    """Repair the tracks in a copy of the warehouse and return each broken play's outcome."""
    return run_track_repair(spark, location, clone_warehouse(spark, location)).rows


def future_play_quarantine(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Quarantine future plays in a copy of the warehouse; return listeners whose watermark resets."""
    return run_future_quarantine(
        spark, clone_warehouse(spark, location), resolve_report_time(as_of)
    ).rows

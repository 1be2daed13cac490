"""Load plays below the high watermark: the initial backfill and recovery of late-arriving plays."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from playledger.functions.names import TRACK_KEY
from playledger.functions.utc import date_and_hour, date_parts
from playledger.operators.joins import fact_lookup
from playledger.plans.cleaning.plays import clean
from playledger.plans.loading.dimensions import HOUR_KEY
from playledger.plans.loading.mentions import page_mentions
from playledger.plans.loading.plays import load_plays
from playledger.plans.marks import get_high_watermarks
from playledger.plans.runs import (
    Audit,
    RunReport,
    job,
    audit_and_publish,
    clone_warehouse,
    begin_warehouse_transaction,
)
from playledger.session import concurrently
from playledger.sources.pages import IS_PLAY, IS_UNREADABLE, play_rows, raw_plays
from playledger.sources.raw_area import read_pages
from playledger.sources.schemas import (
    CLEANED_HISTORY,
    FACT_PLAY,
    HISTORY_REJECTS,
    PLAY_PAGES,
)
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Draft


def _with_calendar_columns(plays: DataFrame) -> DataFrame:
    return plays.withColumns(date_and_hour()).withColumns(date_parts("cal_date"))


def _count_seen(plays: DataFrame) -> dict[str, int]:
    keys = {
        "artists_seen": ["artist_key"],
        "tracks_seen": TRACK_KEY,
        "hours_seen": HOUR_KEY,
    }
    counts = (count_distinct(*key).alias(name) for name, key in keys.items())
    return plays.agg(*counts).first().asDict()


@job
def run_backfill(
    spark: SparkSession,
    raw: str,
    cleaned: str,
    warehouse: str,
    since: datetime | None = None,
    audit: Audit | None = None,
) -> RunReport:
    """Load all backfill pages into an empty or already populated warehouse.

    Only missing rows are inserted; existing rows are never updated. ``since`` skips the pages of
    earlier runs. The report's rows are the inserted plays, with their calendar columns.
    """
    pages = read_pages(spark, raw, PLAY_PAGES, since).where("run_kind = 'backfill'")
    cleaned_txn = Draft(spark, cleaned)
    cleaned_txn.distribute(
        _with_calendar_columns(clean(play_rows(pages))),
        {CLEANED_HISTORY: IS_PLAY, HISTORY_REJECTS: IS_UNREADABLE},
    )
    cleaned_txn.publish()

    txn = begin_warehouse_transaction(spark, warehouse)
    plays = page_mentions(cleaned_txn.read(CLEANED_HISTORY))
    inserted, key_counts = concurrently(
        spark, lambda: load_plays(txn, plays), lambda: _count_seen(plays)
    )
    audit_and_publish(txn, audit)
    metrics = {**key_counts, "fact_rows": txn.read(FACT_PLAY).count()}
    return RunReport(_with_calendar_columns(inserted), figures=metrics)


@job
def run_late_recovery(
    spark: SparkSession, raw: str, warehouse: str, since: datetime | None = None
) -> RunReport:
    """Load raw plays at or below their listener's watermark that are missing from the fact table.

    Daily runs never pick these up, and loading them does not advance any watermark. Plays with the
    same timestamp and title but different artists are treated as distinct, so those lost to
    deduplication during cleaning are recovered too. ``since`` skips the pages of earlier runs.
    The report's rows are the recovered plays.
    """
    txn = begin_warehouse_transaction(spark, warehouse)
    pages = read_pages(spark, raw, PLAY_PAGES, since)
    with_watermark = fact_lookup(
        raw_plays(pages),
        get_high_watermarks(txn),
        "listener_id",
        spread="object_key",
        scan=pages,
    )
    candidates = page_mentions(
        materialize(with_watermark.where("played_uts <= mark").drop("track_mbid"))
    )
    lateness_aggs = [
        F.min("run_at").alias("first_run_at"),
        expr("max(mark) - played_uts AS seconds_below_mark"),
    ]
    recovered = load_plays(txn, candidates, lateness_aggs)
    txn.publish()
    return RunReport(recovered)


def history_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Run the backfill on a copy of the warehouse and return the inserted plays."""
    cleaned = scratch_folder(spark, "cleaned")
    return run_backfill(spark, location, cleaned, clone_warehouse(spark, location)).rows


def late_plays_recovery(spark: SparkSession, location: str) -> DataFrame:
    """Recover late-arriving plays into a copy of the warehouse and return them."""
    return run_late_recovery(spark, location, clone_warehouse(spark, location)).rows

"""Daily incremental job: clean new history pages, load dimensions and facts, and run checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.names import PLAY_KEY
from playledger.functions.utc import resolve_report_time, utc_hour_start
from playledger.operators.joins import fact_lookup
from playledger.plans.admission import drop_quarantined
from playledger.plans.cleaning.plays import PLAY_ROUTES, clean
from playledger.plans.loading.mentions import page_mentions
from playledger.plans.loading.plays import deduplicate_plays, load_plays
from playledger.plans.marks import get_high_watermarks, write_watermark_summary
from playledger.plans.quality.gates import failed_checks, play_checks
from playledger.plans.runs import (
    Audit,
    RunReport,
    job,
    audit_and_publish,
    clone_warehouse,
    begin_warehouse_transaction,
)
from playledger.session import concurrently
from playledger.sources.pages import IS_PLAY, IS_UNREADABLE, play_rows
from playledger.sources.raw_area import read_pages
from playledger.sources.schemas import PLAY_PAGES
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Draft
from playledger.sources.table import Table

NEEDS_BACKFILL = Table("needs_backfill", ("listener_id bigint NOT NULL",))


def _clean_above_watermarks(pages: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the cleaned plays above their listener's watermark, plus all unreadable pages."""
    with_watermark = fact_lookup(
        play_rows(pages),
        watermarks,
        "listener_id",
        spread="object_key",
        how="left",
        scan=pages,
    )
    return clean(
        with_watermark.where("played_uts IS NULL OR played_uts > mark").drop("mark")
    )


def _select_report_columns(inserted: DataFrame) -> DataFrame:
    return inserted.select(
        *PLAY_KEY, utc_hour_start().alias("played_hour"), "first_run_at"
    )


def publish_cleaned(
    rows: DataFrame, backfill_listeners: DataFrame, location: str
) -> None:
    """Overwrite the cleaned plays, the rejected pages and the listeners who need a backfill."""
    txn = Draft(rows.sparkSession, location)
    txn.distribute(rows, PLAY_ROUTES)
    txn.overwrite(NEEDS_BACKFILL, backfill_listeners)
    txn.publish()


@job
def run_daily_load(
    spark: SparkSession,
    raw: str,
    cleaned: str,
    warehouse: str,
    as_of: datetime | None = None,
    since: datetime | None = None,
    audit: Audit | None = None,
) -> RunReport:
    """Load the plays from incremental pages that are above their listener's high watermark.

    Listeners without a watermark are skipped, since a watermark set by recent plays would exclude
    all their earlier history; the ``needs_backfill`` detail lists them. If there are no new plays,
    nothing is written, and the run fails only if listeners need a backfill and the fact table is
    still empty. ``since`` skips the pages of earlier runs. The report's rows are the inserted
    plays, each with its hour and the first run that fetched it.
    """
    txn = begin_warehouse_transaction(spark, warehouse)
    pages = read_pages(spark, raw, PLAY_PAGES, since).where("run_kind = 'incremental'")
    watermarks = materialize(get_high_watermarks(txn))
    backfill_listeners = (
        pages.select("listener_id")
        .distinct()
        .join(watermarks, "listener_id", "left_anti")
    )
    rows, backfill_count = concurrently(
        spark,
        lambda: materialize(_clean_above_watermarks(pages, watermarks)),
        backfill_listeners.count,
    )
    plays = drop_quarantined(txn, page_mentions(rows.where(IS_PLAY)))
    first_run_aggs = [F.min("run_at").alias("first_run_at")]
    no_new_plays, unreadable_count = concurrently(
        spark, plays.isEmpty, rows.where(IS_UNREADABLE).count
    )
    metrics = {"needs_backfill": backfill_count, "unreadable_pages": unreadable_count}
    details = {"needs_backfill": backfill_listeners}

    if no_new_plays:
        failures = (
            {"needs_backfill": backfill_count}
            if backfill_count and watermarks.isEmpty()
            else {}
        )
        empty_result = _select_report_columns(deduplicate_plays(plays, first_run_aggs))
        return RunReport(empty_result, False, metrics, failures, details)

    inserted, _, _ = concurrently(
        spark,
        lambda: load_plays(txn, plays, first_run_aggs, enrich=True, above_mark=True),
        lambda: write_watermark_summary(txn, watermarks),
        lambda: publish_cleaned(rows, backfill_listeners, cleaned),
    )
    audit_and_publish(txn, audit)
    failures = failed_checks(play_checks(txn, plays, as_of))
    return RunReport(_select_report_columns(inserted), True, metrics, failures, details)


def daily_plays_load(spark: SparkSession, location: str) -> DataFrame:
    """Run the daily job on a copy of the warehouse and return the inserted plays."""
    cleaned = scratch_folder(spark, "cleaned")
    warehouse = clone_warehouse(spark, location)
    return run_daily_load(
        spark, location, cleaned, warehouse, resolve_report_time()
    ).rows

"""Unattended daily and weekly jobs that discover and load unprocessed runs.

Finished runs are recorded in the warehouse in the same commit as their rows. New runs are
discovered from the raw area's key columns, and only the pages of those runs are parsed.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit

from playledger.functions.utc import resolve_report_time
from playledger.operators.joins import fact_lookup, lookup, semi_join
from playledger.plans.admission import drop_quarantined
from playledger.plans.cleaning.platform import LIBRARY_ROUTES, TOP_ROUTES
from playledger.plans.cleaning.plays import clean
from playledger.plans.loading.daily import publish_cleaned
from playledger.plans.loading.mentions import page_mentions
from playledger.plans.loading.plays import load_plays
from playledger.plans.loading.weekly import load_collections, count_cleaned_rows
from playledger.plans.marks import get_high_watermarks, write_watermark_summary
from playledger.plans.quality.gates import failed_checks, play_checks, snapshot_checks
from playledger.plans.quality.raw_audits import check_run_completeness
from playledger.plans.runs import (
    Audit,
    RunReport,
    job,
    audit_and_publish,
    clone_warehouse,
    begin_warehouse_transaction,
)
from playledger.plans.star import count_plays, read_saved_library_rows
from playledger.session import concurrently
from playledger.sources.pages import (
    IS_PAGE,
    IS_PLAY,
    IS_UNREADABLE,
    library_rows,
    play_rows,
    top_rows,
)
from playledger.sources.raw_area import land, read_pages, read_runs
from playledger.sources.schemas import (
    FINISHED_PLAY_RUNS,
    FINISHED_WEEKLY_RUNS,
    LIBRARY_PAGES,
    MIRRORED_RUNS,
    PLAY_PAGES,
    TOP_PAGE_INDEX,
    TOP_PAGES,
)
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Draft, Tables
from playledger.sources.table import Table

_RUN_KEY = ["listener_id", "run_at"]
_INCREMENTAL = "run_kind = 'incremental'"
_WEEKLY_SOURCES = (TOP_PAGES, LIBRARY_PAGES)


def _find_pending_runs(txn: Draft, finished_runs: Table, pages: DataFrame) -> DataFrame:
    txn.create(finished_runs)
    return materialize(
        pages.select(*_RUN_KEY)
        .distinct()
        .join(txn.read(finished_runs), _RUN_KEY, "left_anti")
    )


def _compute_run_statuses(
    pages: DataFrame, plays: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Compute each run's status and the watermark before and after it, as if loaded sequentially."""
    prior_runs_window = Window.partitionBy("listener_id").orderBy("run_at")
    prior_runs_window = prior_runs_window.rowsBetween(Window.unboundedPreceding, -1)
    status_sql = """
        CASE WHEN mark IS NULL THEN 'needs_backfill' WHEN held THEN 'held'
             WHEN NOT complete THEN 'failed'
             WHEN newest > mark_before THEN 'loaded' ELSE 'skipped' END AS status
    """
    return (
        check_run_completeness(pages)
        .join(
            plays.groupBy(*_RUN_KEY).agg(F.max("played_uts").alias("newest")),
            _RUN_KEY,
            "left",
        )
        .join(watermarks, "listener_id", "left")
        .withColumn("held", count_if(~col("complete")).over(prior_runs_window) > 0)
        .withColumn(
            "newest", expr("if(mark IS NULL OR held OR NOT complete, NULL, newest)")
        )
        .withColumn(
            "mark_before", greatest("mark", F.max("newest").over(prior_runs_window))
        )
        .selectExpr(
            *_RUN_KEY,
            status_sql,
            "landed_pages - readable_pages AS unreadable_pages",
            "missing_pages",
            "first_missing",
            "mark_before",
            "greatest(mark_before, newest) AS mark_after",
        )
    )


@job
def run_daily_new_runs(
    spark: SparkSession,
    raw: str,
    cleaned: str,
    warehouse: str,
    as_of: datetime | None = None,
    audit: Audit | None = None,
) -> RunReport:
    """Load each listener's pending incremental runs in order, up to the first incomplete one.

    A run with an unreadable or missing page is marked ``failed``, and the listener's later runs are
    ``held``, so the watermark never advances past a gap. Both are retried on the next call, as are
    runs with the status ``needs_backfill``. Runs that were ``loaded`` or ``skipped`` are finished.

    The report has one row per attempted run. A failed run fails the job, but other listeners still
    load. The details list failed runs, unreadable pages and listeners without a watermark.
    """
    txn = begin_warehouse_transaction(spark, warehouse)
    raw_pages = read_pages(spark, raw, PLAY_PAGES).where(_INCREMENTAL)
    pending_pages = read_runs(
        spark, raw, PLAY_PAGES, _find_pending_runs(txn, FINISHED_PLAY_RUNS, raw_pages)
    )
    parsed, watermarks = concurrently(
        spark,
        lambda: materialize(play_rows(pending_pages.where(_INCREMENTAL))),
        lambda: materialize(get_high_watermarks(txn)),
    )
    candidates = drop_quarantined(
        txn, parsed.where(f"{IS_PLAY} AND total_pages IS NOT NULL")
    )
    runs = materialize(
        _compute_run_statuses(parsed.where(IS_PAGE), candidates, watermarks)
    )
    status_counts = dict(runs.groupBy("status").count().collect())
    failures = (
        {"failed_runs": status_counts["failed"]} if "failed" in status_counts else {}
    )
    backfill_listeners = (
        runs.where("status = 'needs_backfill'").select("listener_id").distinct()
    )

    inserted = FINISHED_PLAY_RUNS.empty(spark)
    if "loaded" in status_counts:
        runs_to_load = runs.where("status = 'loaded'").select(*_RUN_KEY, "mark_before")
        new_plays = fact_lookup(candidates, runs_to_load, _RUN_KEY, "object_key").where(
            "played_uts > mark_before"
        )
        cleaned_rows = materialize(
            clean(
                new_plays.drop("mark_before").unionByName(parsed.where(IS_UNREADABLE))
            )
        )
        plays = page_mentions(cleaned_rows.where(IS_PLAY))
        first_run_agg = [F.min("run_at").alias("run_at")]
        inserted, _, _ = concurrently(
            spark,
            lambda: load_plays(txn, plays, first_run_agg, enrich=True, above_mark=True),
            lambda: write_watermark_summary(txn, watermarks),
            lambda: publish_cleaned(cleaned_rows, backfill_listeners, cleaned),
        )
        failures |= failed_checks(play_checks(txn, plays, as_of))
    any_finished = "loaded" in status_counts or "skipped" in status_counts
    if any_finished:
        txn.append(FINISHED_PLAY_RUNS, runs.where("status IN ('loaded', 'skipped')"))
        audit_and_publish(txn, audit)

    outcome = runs.join(count_plays(inserted, *_RUN_KEY), _RUN_KEY, "left").selectExpr(
        *_RUN_KEY,
        "status",
        "unreadable_pages",
        "coalesce(plays, 0) AS plays_added",
        "mark_after",
    )
    details = {
        "failed_runs": runs.where("status = 'failed'").drop(
            "status", "mark_before", "mark_after"
        ),
        "unreadable_pages": parsed.where(f"{IS_PAGE} AND total_pages IS NULL").select(
            "object_key"
        ),
        "needs_backfill": backfill_listeners,
    }
    return RunReport(outcome, any_finished, status_counts, failures, details)


def _read_weekly_runs(spark: SparkSession, raw: str) -> DataFrame:
    top_runs, library_runs = (
        read_pages(spark, raw, table).select(*_RUN_KEY) for table in _WEEKLY_SOURCES
    )
    return top_runs.union(library_runs)


def _summarize_weekly_runs(
    runs: DataFrame, cleaned_tables: Tables, warehouse: Tables
) -> DataFrame:
    synced_runs = warehouse.read(MIRRORED_RUNS).withColumnRenamed(
        "run_at", "library_run_at"
    )
    saves_by_listener = semi_join(
        read_saved_library_rows(warehouse), runs, "listener_id"
    ).groupBy("listener_id")
    return (
        runs.join(count_cleaned_rows(cleaned_tables, *_RUN_KEY), _RUN_KEY, "left")
        .join(synced_runs, "listener_id", "left")
        .join(
            saves_by_listener.agg(count("*").alias("saved_after")),
            "listener_id",
            "left",
        )
        .fillna(0)
    )


@job
def run_weekly_new_runs(
    spark: SparkSession,
    raw: str,
    cleaned: str,
    warehouse: str,
    audit: Audit | None = None,
) -> RunReport:
    """Clean, load and validate pending weekly runs. Skip the load if there are none.

    The report has one row per run, with the row counts of its three cleaned datasets, the run the
    listener's library is synced to after the load, and the resulting number of saved tracks.
    """
    txn = begin_warehouse_transaction(spark, warehouse)
    cleaned_txn = Draft(spark, cleaned)
    runs = _find_pending_runs(txn, FINISHED_WEEKLY_RUNS, _read_weekly_runs(spark, raw))
    if runs.isEmpty():
        txn.create(MIRRORED_RUNS)
        cleaned_txn.create(*TOP_ROUTES, *LIBRARY_ROUTES)
        return RunReport(
            _summarize_weekly_runs(runs, cleaned_txn, txn), published=False
        )

    top_pages, library_pages = (
        read_runs(spark, raw, table, runs) for table in _WEEKLY_SOURCES
    )
    concurrently(
        spark,
        lambda: cleaned_txn.distribute(top_rows(top_pages), TOP_ROUTES),
        lambda: cleaned_txn.distribute(library_rows(library_pages), LIBRARY_ROUTES),
        lambda: txn.append(FINISHED_WEEKLY_RUNS, runs),
    )
    cleaned_txn.publish()
    load_collections(txn, cleaned_txn)
    audit_and_publish(txn, audit)
    failures = failed_checks(snapshot_checks(txn, cleaned_txn.read(TOP_PAGE_INDEX)))
    return RunReport(_summarize_weekly_runs(runs, cleaned_txn, txn), failures=failures)


def daily_new_runs_load(spark: SparkSession, location: str) -> DataFrame:
    """Run the unattended daily job on a warehouse clone and return each run's outcome."""
    cleaned = scratch_folder(spark, "cleaned")
    warehouse = clone_warehouse(spark, location)
    return run_daily_new_runs(
        spark, location, cleaned, warehouse, resolve_report_time()
    ).rows


def weekly_new_runs_load(spark: SparkSession, location: str) -> DataFrame:
    """Simulate late-arriving runs on a warehouse clone: load each listener's latest, then the rest.

    ``load_no`` identifies the load that read a run. An older library must never replace a newer one.
    """
    raw = scratch_folder(spark, "raw")
    cleaned = scratch_folder(spark, "cleaned")
    warehouse = clone_warehouse(spark, location)
    all_runs = _read_weekly_runs(spark, location).distinct()
    latest_runs = all_runs.groupBy("listener_id").agg(F.max("run_at").alias("run_at"))

    def load_runs(load_no: int, runs: DataFrame) -> DataFrame:
        for table in _WEEKLY_SOURCES:
            land(
                lookup(read_pages(spark, location, table), runs, _RUN_KEY, "left_semi"),
                raw,
                table,
            )
        summary = run_weekly_new_runs(spark, raw, cleaned, warehouse).rows
        return summary.select(
            *_RUN_KEY, lit(load_no).alias("load_no"), *summary.drop(*_RUN_KEY).columns
        )

    return load_runs(1, materialize(latest_runs)).union(
        load_runs(2, materialize(all_runs))
    )

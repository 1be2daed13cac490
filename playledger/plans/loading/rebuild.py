"""Rebuild the cleaned layer and the warehouse using only the raw pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.utc import resolve_report_time
from playledger.operators.joins import flag_matching
from playledger.plans.cleaning.all_pages import run_cleaning
from playledger.plans.cleaning.platform import union_top_entries
from playledger.plans.loading.mentions import (
    page_mentions,
    saved_mentions,
    top_mentions,
)
from playledger.plans.loading.monthly_counts import MONTHLY_COUNTS
from playledger.plans.loading.plays import load_plays
from playledger.plans.loading.weekly import load_collections
from playledger.plans.quality.gates import failed_checks, play_checks, snapshot_checks
from playledger.plans.runs import RunReport, job, begin_warehouse_transaction
from playledger.plans.star import read_keyed_artists, with_track_plays
from playledger.session import concurrently
from playledger.sources.schemas import (
    CLEANED_PLAYS,
    DIM_TRACK,
    MIRRORED_RUNS,
    SAVED_TRACKS,
    TOP_PAGE_INDEX,
    WAREHOUSE_TABLES,
)
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Tables


def _summarize_artists(warehouse: Tables, cleaned: Tables) -> DataFrame:
    totals = (
        with_track_plays(warehouse.read(DIM_TRACK), warehouse)
        .groupBy("artist_id")
        .agg(F.count("*").alias("tracks"), F.sum("plays").alias("plays"))
    )
    artists = read_keyed_artists(warehouse).join(totals, "artist_id", "left")
    artists = artists.select("artist_key", "tracks", "plays").fillna(0)
    artists = flag_matching(
        artists, top_mentions(union_top_entries(cleaned)), "artist_key", "in_top"
    )
    saves = saved_mentions(cleaned.read(SAVED_TRACKS))
    return flag_matching(artists, saves, "artist_key", "in_saved")


@job
def run_rebuild(
    spark: SparkSession,
    raw: str,
    cleaned: str,
    warehouse: str,
    as_of: datetime | None = None,
) -> RunReport:
    """Rebuild every table from all pages of both sources, then run both quality gates.

    Readers see the previous warehouse version, if any, until the new one is published. The report
    lists each artist's track and play counts and whether it appears in top lists or saved tracks.
    """
    run_cleaning(spark, raw, cleaned)
    cleaned_tables = Tables(spark, cleaned)

    txn = begin_warehouse_transaction(spark, warehouse)
    txn.truncate(*WAREHOUSE_TABLES, MONTHLY_COUNTS, MIRRORED_RUNS)
    plays = page_mentions(cleaned_tables.read(CLEANED_PLAYS))
    load_plays(txn, plays, enrich=True)
    load_collections(txn, cleaned_tables)
    txn.publish()

    play_failures, snapshot_failures = concurrently(
        spark,
        lambda: failed_checks(play_checks(txn, plays, as_of)),
        lambda: failed_checks(
            snapshot_checks(txn, cleaned_tables.read(TOP_PAGE_INDEX))
        ),
    )
    failures = {f"plays.{name}": count for name, count in play_failures.items()}
    failures |= {
        f"snapshots.{name}": count for name, count in snapshot_failures.items()
    }
    return RunReport(_summarize_artists(txn, cleaned_tables), failures=failures)


def warehouse_rebuild_from_raw(spark: SparkSession, location: str) -> DataFrame:
    """Build a new warehouse from the raw pages and return its artist summary."""
    cleaned = scratch_folder(spark, "cleaned")
    warehouse = scratch_folder(spark, "warehouse")
    return run_rebuild(spark, location, cleaned, warehouse, resolve_report_time()).rows

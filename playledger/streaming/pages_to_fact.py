"""Streaming load of play history pages into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.names import PLAY_KEY, TRACK_KEY
from playledger.operators.joins import fact_lookup
from playledger.plans.loading.bootstrap import create_missing_tables
from playledger.plans.loading.mentions import page_mentions
from playledger.plans.loading.plays import load_plays
from playledger.plans.runs import Audit, RunReport, job, clone_warehouse
from playledger.plans.star import read_tracks_with_artists
from playledger.session import concurrently
from playledger.sources.pages import IS_PLAY, IS_UNREADABLE, play_rows
from playledger.sources.schemas import FACT_PLAY, PLAY_PAGES, PLAY_REJECTS
from playledger.sources.scratch import materialize
from playledger.sources.store import Draft, Tables
from playledger.streaming.drain import run_available_now, append_rejects


def _load_pages(draft: Draft, pages: DataFrame) -> None:
    parsed_rows = materialize(
        play_rows(pages).where(f"{IS_PLAY} OR {IS_UNREADABLE}").drop("track_mbid")
    )
    plays = page_mentions(parsed_rows.where(IS_PLAY))
    concurrently(
        draft.spark,
        lambda: load_plays(draft, plays, enrich=True),
        lambda: append_rejects(draft, PLAY_REJECTS, parsed_rows.where(IS_UNREADABLE)),
    )


def read_plays_after_version(tables: Tables, version: int) -> DataFrame:
    """Return the natural keys of the fact rows written after ``version``."""
    new_plays = tables.read(FACT_PLAY, after_version=version)
    track_keys = read_tracks_with_artists(tables).select("track_id", *TRACK_KEY)
    return fact_lookup(new_plays, track_keys, "track_id", spread="play_id").select(
        *PLAY_KEY
    )


@job
def run_pages_stream(
    spark: SparkSession,
    raw: str,
    warehouse: str,
    files_per_batch: int | None = None,
    audit: Audit | None = None,
) -> RunReport:
    """Load the plays from newly arrived pages that are not yet in the fact table.

    No high-water mark is applied, so late-arriving plays and new listeners are included. The report
    contains the plays inserted by this call, read back from the fact table.
    """
    create_missing_tables(spark, warehouse)
    start_version = Tables(spark, warehouse).version
    tables = (PLAY_REJECTS,)
    snapshot = run_available_now(
        spark, raw, PLAY_PAGES, warehouse, tables, _load_pages, files_per_batch, audit
    )
    return RunReport(read_plays_after_version(snapshot, start_version))


def stream_pages_to_fact(spark: SparkSession, location: str) -> DataFrame:
    """Stream all history pages into a clone of the warehouse and return the inserted plays."""
    return run_pages_stream(spark, location, clone_warehouse(spark, location)).rows

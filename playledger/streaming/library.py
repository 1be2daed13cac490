"""Streaming library sync. A collection run takes effect only once all its pages have arrived.

Cleaned pages are retained for all runs. A run's pages may span any batches, and a late page can
reveal that the run is actually incomplete, in which case the library reverts to the previous run.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playledger.operators.joins import semi_join, anti_join
from playledger.plans.cleaning.platform import LIBRARY_ROUTES
from playledger.plans.loading.library import (
    get_latest_complete_runs,
    libraries,
    get_saves_for_runs,
)
from playledger.plans.runs import Audit, RunReport, job
from playledger.session import concurrently
from playledger.sources.pages import library_rows
from playledger.sources.schemas import (
    LIBRARY_PAGE_INDEX,
    LIBRARY_PAGES,
    SAVED_TRACKS,
    WEEKLY_RUN_KEY,
)
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Draft, Tables
from playledger.sources.table import Table
from playledger.streaming.drain import run_available_now, listener_shard

LIBRARIES = Table(
    "libraries",
    (
        "listener_id bigint NOT NULL",
        "artist_key string NOT NULL",
        "track_key string NOT NULL",
        "run_at timestamp_ntz NOT NULL",
        "added_at timestamp_ntz",
    ),
    period=listener_shard,
)
# The page index, extended with the version after which each page's tracks were written.
_VERSIONED_PAGE_INDEX = replace(
    LIBRARY_PAGE_INDEX,
    fields=(*LIBRARY_PAGE_INDEX.fields, "after_version int NOT NULL"),
)
_ROUTES = {
    _VERSIONED_PAGE_INDEX if table == LIBRARY_PAGE_INDEX else table: predicate
    for table, predicate in LIBRARY_ROUTES.items()
}


def _read_current_libraries(tables: Tables, listeners: DataFrame) -> DataFrame:
    """Read the listeners' libraries, skipping tracks written before all of their current runs."""
    page_index = semi_join(tables.read(_VERSIONED_PAGE_INDEX), listeners, "listener_id")
    runs = get_latest_complete_runs(page_index)
    min_version = (
        page_index.join(runs, WEEKLY_RUN_KEY).agg(F.min("after_version")).first()[0]
    )
    if min_version is None:
        return LIBRARIES.empty(tables.spark)
    return libraries(
        get_saves_for_runs(runs, tables.read(SAVED_TRACKS, after_version=min_version))
    )


def _mirror_batch(draft: Draft, pages: DataFrame) -> None:
    """Append new pages, then recompute the libraries of the listeners in the batch."""
    new_pages = pages.join(draft.read(_VERSIONED_PAGE_INDEX), "object_key", "left_anti")
    parsed_rows = library_rows(new_pages).withColumn(
        "after_version", lit(draft.version)
    )
    shards, _ = concurrently(
        draft.spark,
        lambda: LIBRARIES.periods_of(pages),
        lambda: draft.distribute(parsed_rows, _ROUTES, append=True),
    )
    unchanged_libraries = anti_join(draft.read(LIBRARIES, shards), pages, "listener_id")
    updated_libraries = LIBRARIES.gathered(_read_current_libraries(draft, pages))
    draft.overwrite(
        LIBRARIES, unchanged_libraries.unionByName(updated_libraries), shards
    )


@job
def run_library_stream(
    spark: SparkSession,
    raw: str,
    output: str,
    files_per_batch: int | None = None,
    audit: Audit | None = None,
) -> RunReport:
    """Sync each listener's library to their latest complete collection run."""
    tables = (LIBRARIES, *_ROUTES)
    snapshot = run_available_now(
        spark, raw, LIBRARY_PAGES, output, tables, _mirror_batch, files_per_batch, audit
    )
    return RunReport(snapshot.read(LIBRARIES))


def stream_library_mirror(spark: SparkSession, location: str) -> DataFrame:
    """Stream all library pages, starting from empty state, and return the saved tracks."""
    return run_library_stream(spark, location, scratch_folder(spark, "live")).rows

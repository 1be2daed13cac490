"""Streaming track catalogue.

"First" means the lowest ``stage_id``, regardless of arrival order. Each value is therefore stored
with its source ``stage_id`` and is superseded if a later batch has a value with a lower one.

Each batch appends its entries without reading existing ones. Entries are merged on read, and once
the table becomes fragmented, a batch compacts it by overwriting it with the merged result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playledger.functions.names import TRACK_KEY, name_key_columns
from playledger.operators.compaction import is_fragmented
from playledger.plans.runs import Audit, RunReport, job
from playledger.sources.schemas import STAGED_PLAYS
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Draft, Tables
from playledger.sources.table import Table
from playledger.streaming.drain import MAX_LOOSE_FOLDERS, run_available_now

_VALUES = ("track_name", "album", "track_mbid")

TRACK_CATALOGUE = Table(
    "track_catalogue",
    (
        "artist_key string NOT NULL",
        "track_key string NOT NULL",
        *(f"{name} string" for name in _VALUES),
        "last_played_uts bigint NOT NULL",
        *(f"{name}_from bigint" for name in _VALUES),
    ),
)


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*TRACK_KEY).agg(
        *(expr(f"min_by({name}, {name}_from) AS {name}") for name in _VALUES),
        *(expr(f"min({name}_from) AS {name}_from") for name in _VALUES),
        expr("max(last_played_uts) AS last_played_uts"),
    )


def _merge_batch(draft: Draft, staged: DataFrame) -> None:
    entries = staged.withColumns(name_key_columns()).selectExpr(
        *TRACK_KEY,
        *_VALUES,
        "played_uts AS last_played_uts",
        "stage_id AS track_name_from",
        "if(album != '', stage_id, NULL) AS album_from",
        "if(track_mbid != '', stage_id, NULL) AS track_mbid_from",
    )
    draft.append(TRACK_CATALOGUE, _merge_entries(entries))
    if is_fragmented(draft, TRACK_CATALOGUE, MAX_LOOSE_FOLDERS):
        draft.overwrite(TRACK_CATALOGUE, _merge_entries(draft.read(TRACK_CATALOGUE)))


def read_catalogue(tables: Tables) -> DataFrame:
    """Read the catalogue, merged to one row per track."""
    return _merge_entries(tables.read(TRACK_CATALOGUE)).select(
        *TRACK_KEY, *_VALUES, "last_played_uts"
    )


@job
def run_catalogue_stream(
    spark: SparkSession,
    staged: str,
    output: str,
    files_per_batch: int | None = None,
    audit: Audit | None = None,
) -> RunReport:
    """Update each track's first spelling, first non-empty album and MBID, and latest play time."""
    tables = (TRACK_CATALOGUE,)
    snapshot = run_available_now(
        spark,
        staged,
        STAGED_PLAYS,
        output,
        tables,
        _merge_batch,
        files_per_batch,
        audit,
    )
    return RunReport(read_catalogue(snapshot))


def stream_track_catalogue(spark: SparkSession, location: str) -> DataFrame:
    """Stream all staged plays into an empty catalogue and return it."""
    return run_catalogue_stream(spark, location, scratch_folder(spark, "live")).rows

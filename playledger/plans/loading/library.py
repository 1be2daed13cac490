"""Sync library flags with each listener's latest complete snapshot.

A snapshot lists the whole library, so a track absent from it was removed. This holds only if no
page is missing; incomplete snapshots would clear flags by mistake and are ignored. Snapshots older
than the last synced one are also ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by

from playledger.functions.names import TRACK_KEY
from playledger.operators.joins import flag_matching, lookup, semi_join, anti_join
from playledger.plans.admission import resolve_artist_aliases
from playledger.plans.cleaning.platform import clean_library_pages
from playledger.plans.loading.dimensions import Merge, merge_name_dimensions
from playledger.plans.loading.mentions import saved_mentions
from playledger.plans.runs import (
    RunReport,
    job,
    clone_warehouse,
    begin_warehouse_transaction,
)
from playledger.plans.star import read_saved_library_rows, read_tracks_with_artists
from playledger.session import concurrently
from playledger.sizing import is_small
from playledger.sources.schemas import (
    LIBRARY_PAGE_INDEX,
    MIRRORED_RUNS,
    SAVED_TRACKS,
    TRACK_LIBRARY,
    WEEKLY_RUN_KEY,
)
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Draft, Tables

SAVE_KEY = ["listener_id", *TRACK_KEY]


def get_complete_runs(page_index: DataFrame) -> DataFrame:
    """Return the runs whose item count across all pages equals the maximum reported total."""
    return (
        page_index.groupBy(*WEEKLY_RUN_KEY)
        .agg(expr("coalesce(sum(item_count), 0) = max(total) AS complete"))
        .where("complete")
        .select(*WEEKLY_RUN_KEY)
    )


def get_latest_complete_runs(page_index: DataFrame) -> DataFrame:
    """Return each listener's latest complete run, if any."""
    return (
        get_complete_runs(page_index)
        .groupBy("listener_id")
        .agg(F.max("run_at").alias("run_at"))
    )


def get_runs_to_sync(txn: Draft, page_index: DataFrame) -> DataFrame:
    """Return each listener's latest complete run, unless a later run has already been synced."""
    txn.create(MIRRORED_RUNS)
    synced_runs = txn.read(MIRRORED_RUNS).withColumnRenamed("run_at", "mirrored_at")
    candidates = get_latest_complete_runs(page_index).join(
        synced_runs, "listener_id", "left"
    )
    return materialize(
        candidates.where("(run_at >= mirrored_at) IS NOT FALSE").drop("mirrored_at")
    )


def get_saves_for_runs(runs: DataFrame, saved_tracks: DataFrame) -> DataFrame:
    """Return the valid saved tracks of the given runs as mentions."""
    return saved_mentions(lookup(saved_tracks, runs, WEEKLY_RUN_KEY, "left_semi"))


def libraries(saves: DataFrame) -> DataFrame:
    """Deduplicate to one row per run and track, taking ``added_at`` from the last occurrence."""
    return saves.groupBy(*SAVE_KEY, "run_at").agg(
        max_by("added_at", "seen").alias("added_at")
    )


def write_saved_flags(
    txn: Draft, runs: DataFrame, saves: DataFrame, track_merge: Merge
) -> None:
    """Set ``in_library`` for ``saves`` and clear it for other tracks of the listeners in ``runs``.

    Flags are set and cleared in one atomic write, so a library never appears temporarily empty.
    """
    flags = track_merge.resolve(
        libraries(saves), spread="listener_id", scan=saves
    ).selectExpr("listener_id", "track_id", "true AS in_library", "added_at")
    if not is_small(saves):
        flags = materialize(flags)
    unmatched = txn.read(TRACK_LIBRARY).join(
        flags, ["listener_id", "track_id"], "left_anti"
    )
    cleared = flag_matching(unmatched, runs, "listener_id", "mirrored").selectExpr(
        "listener_id",
        "track_id",
        "if(mirrored, false, in_library) AS in_library",
        "if(mirrored, NULL, added_at) AS added_at",
    )
    synced_runs = anti_join(txn.read(MIRRORED_RUNS), runs, "listener_id").unionByName(
        runs
    )
    concurrently(
        txn.spark,
        lambda: txn.overwrite(TRACK_LIBRARY, cleared.unionByName(flags)),
        lambda: txn.overwrite(MIRRORED_RUNS, synced_runs),
    )


def _diff_library_flags(tables: Tables, runs: DataFrame, saves: DataFrame) -> DataFrame:
    flagged = semi_join(read_saved_library_rows(tables), runs, "listener_id")
    previous_saves = (
        lookup(flagged, read_tracks_with_artists(tables), "track_id")
        .select(*SAVE_KEY)
        .distinct()
    )
    return (
        libraries(saves)
        .join(previous_saves.withColumn("was_saved", lit(True)), SAVE_KEY, "full")
        .selectExpr(
            *SAVE_KEY,
            "run_at IS NOT NULL AS in_library",
            """CASE WHEN run_at IS NULL THEN 'removed'
                    WHEN was_saved THEN 'kept' ELSE 'added' END AS change""",
            "added_at",
        )
    )


@job
def run_library_mirror(
    spark: SparkSession, raw: str, cleaned: str, warehouse: str
) -> RunReport:
    """Sync the libraries without running the rest of the weekly job.

    The report lists each currently or previously saved track as ``added``, ``kept`` or ``removed``.
    """
    cleaned_txn = Draft(spark, cleaned)
    clean_library_pages(raw, cleaned_txn)
    cleaned_txn.publish()

    txn = begin_warehouse_transaction(spark, warehouse)
    runs = get_runs_to_sync(txn, cleaned_txn.read(LIBRARY_PAGE_INDEX))
    saves = get_saves_for_runs(
        runs, resolve_artist_aliases(txn, cleaned_txn.read(SAVED_TRACKS))
    )
    changes = _diff_library_flags(txn, runs, saves)
    merges = merge_name_dimensions(txn, saves, update=())
    concurrently(
        spark,
        lambda: merges.save(txn),
        lambda: write_saved_flags(txn, runs, saves, merges.tracks),
    )
    txn.publish()
    return RunReport(changes)


def library_mirror(spark: SparkSession, location: str) -> DataFrame:
    """Sync the libraries into a warehouse clone and return the change for each track."""
    cleaned = scratch_folder(spark, "cleaned")
    return run_library_mirror(
        spark, location, cleaned, clone_warehouse(spark, location)
    ).rows

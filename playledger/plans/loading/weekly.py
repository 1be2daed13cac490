"""Weekly job: clean top lists and libraries, then load dimensions, snapshots and library flags.

The platform only exposes its current lists. Storing one snapshot per collection preserves their
history.
"""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from playledger.functions.names import TRACK_KEY
from playledger.functions.utc import years_from
from playledger.operators.ranking import first_per_group
from playledger.plans.admission import resolve_artist_aliases
from playledger.plans.cleaning.platform import (
    clean_library_pages,
    clean_top_pages,
    union_top_entries,
)
from playledger.plans.loading.dimensions import (
    ARTISTS,
    TRACKS,
    DimensionMerges,
    merge_name_dimensions,
)
from playledger.plans.loading.ids import with_new_ids
from playledger.plans.loading.library import (
    get_runs_to_sync,
    get_saves_for_runs,
    write_saved_flags,
)
from playledger.plans.loading.mentions import platform_mentions, top_mentions
from playledger.plans.quality.gates import failed_checks, snapshot_checks
from playledger.plans.runs import (
    Audit,
    RunReport,
    job,
    audit_and_publish,
    clone_warehouse,
    begin_warehouse_transaction,
)
from playledger.session import concurrently
from playledger.sources.schemas import (
    FACT_TOP,
    LIBRARY_PAGE_INDEX,
    SAVED_TRACKS,
    TOP_ARTISTS,
    TOP_PAGE_INDEX,
    TOP_SLOT_KEY,
    TOP_TRACKS,
)
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Draft, Tables


def get_candidate_slots(entries: DataFrame) -> DataFrame:
    """Return each slot's earliest valid entry, so a day's first collection takes precedence."""
    return first_per_group(
        top_mentions(entries), TOP_SLOT_KEY, ["run_at", "object_key"]
    )


def with_item_ids(slots: DataFrame, merges: DimensionMerges) -> DataFrame:
    """Add ``artist_id`` to the slots of artist lists and ``track_id`` to those of track lists."""
    artists = merges.artists.resolve(
        slots.where("item_kind = 'artist'"), spread="top_id"
    )
    tracks = merges.tracks.resolve(slots.where("item_kind = 'track'"), spread="top_id")
    return artists.unionByName(tracks, allowMissingColumns=True)


def find_new_slots(tables: Tables, entries: DataFrame) -> DataFrame:
    """Return candidate slots not yet stored. Earlier years are pruned before file listing."""
    min_date = entries.agg(F.min("collected_on")).first()[0] or date.max
    existing = tables.read(FACT_TOP, years_from(min_date)).where(
        col("snapshot_date") >= min_date
    )
    # Both sides are already deduplicated and partitioned by slot, so the join adds no shuffle.
    new_slots = get_candidate_slots(entries).join(
        existing.select(*TOP_SLOT_KEY).distinct(), TOP_SLOT_KEY, "left_anti"
    )
    return new_slots.select(*TOP_SLOT_KEY, *TRACK_KEY)


def load_collections(txn: Draft, cleaned: Tables) -> DataFrame:
    """Write dimensions, snapshot rows and library flags from the cleaned datasets.

    Snapshots use the collection date, never the load date. Existing slots are left unchanged.
    Returns the inserted slots.
    """
    entries = resolve_artist_aliases(txn, union_top_entries(cleaned))
    saved_tracks = resolve_artist_aliases(txn, cleaned.read(SAVED_TRACKS))
    merges, slots, runs = concurrently(
        txn.spark,
        lambda: merge_name_dimensions(
            txn, platform_mentions(entries, saved_tracks), update=(ARTISTS, TRACKS)
        ),
        lambda: materialize(
            with_new_ids(txn, find_new_slots(txn, entries), "top_id", TOP_SLOT_KEY)
        ),
        lambda: get_runs_to_sync(txn, cleaned.read(LIBRARY_PAGE_INDEX)),
    )
    concurrently(
        txn.spark,
        lambda: merges.save(txn),
        lambda: txn.append(FACT_TOP, with_item_ids(slots, merges)),
        lambda: write_saved_flags(
            txn, runs, get_saves_for_runs(runs, saved_tracks), merges.tracks
        ),
    )
    return slots.drop("top_id")


def count_cleaned_rows(cleaned: Tables, *group_cols: str) -> DataFrame:
    """Count the cleaned top artists, top tracks and saved tracks in each group."""
    tables = (TOP_ARTISTS, TOP_TRACKS, SAVED_TRACKS)
    tagged_dfs = (
        cleaned.read(table).select(*group_cols, lit(table.name).alias("set"))
        for table in tables
    )
    count_exprs = (
        count_if(col("set") == table.name).alias(table.name) for table in tables
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy(*group_cols).agg(*count_exprs)


def _load_and_check(cleaned: Tables, warehouse: str, audit: Audit | None) -> RunReport:
    txn = begin_warehouse_transaction(cleaned.spark, warehouse)
    inserted = load_collections(txn, cleaned)
    audit_and_publish(txn, audit)
    checks = snapshot_checks(txn, cleaned.read(TOP_PAGE_INDEX))
    return RunReport(
        inserted,
        failures=failed_checks(checks),
        details={"rows": count_cleaned_rows(cleaned)},
    )


@job
def run_weekly_load(
    spark: SparkSession,
    raw: str,
    cleaned: str,
    warehouse: str,
    since: datetime | None = None,
    audit: Audit | None = None,
) -> RunReport:
    """Clean, load and validate all top lists and library pages.

    Pages from runs before ``since`` are not read. The report's rows are the inserted slots, and
    its ``rows`` detail holds the row count of each cleaned dataset.
    """
    cleaned_txn = Draft(spark, cleaned)
    concurrently(
        spark,
        lambda: clean_top_pages(raw, cleaned_txn, since),
        lambda: clean_library_pages(raw, cleaned_txn, since),
    )
    cleaned_txn.publish()
    return _load_and_check(cleaned_txn, warehouse, audit)


@job
def run_weekly_resume(
    spark: SparkSession, cleaned: str, warehouse: str, audit: Audit | None = None
) -> RunReport:
    """Resume the weekly job from its cleaned datasets: load, publish and validate."""
    return _load_and_check(Tables(spark, cleaned), warehouse, audit)


def weekly_snapshot_load(spark: SparkSession, location: str) -> DataFrame:
    """Run the weekly job on a copy of the warehouse and return the inserted snapshot slots."""
    cleaned = scratch_folder(spark, "cleaned")
    return run_weekly_load(
        spark, location, cleaned, clone_warehouse(spark, location)
    ).rows

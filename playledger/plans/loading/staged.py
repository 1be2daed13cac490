"""Load already cleaned plays from the ``staged_plays`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.names import PLAY_KEY, TRACK_KEY
from playledger.operators.joins import fact_lookup, lookup
from playledger.plans.admission import resolve_artist_aliases, drop_quarantined
from playledger.plans.loading.dimensions import (
    ARTISTS,
    TRACKS,
    read_time_ids,
    get_merge_targets,
    with_time_id,
)
from playledger.plans.loading.mentions import staged_mentions
from playledger.plans.loading.monthly_counts import (
    MONTHLY_COUNTS,
    compare_monthly_top_artists,
    rebuild_monthly_counts,
)
from playledger.plans.loading.plays import load_plays
from playledger.plans.marks import get_high_watermarks, write_watermark_summary
from playledger.plans.runs import (
    Audit,
    RunReport,
    job,
    audit_and_publish,
    clone_warehouse,
    begin_warehouse_transaction,
)
from playledger.session import concurrently
from playledger.sources.schemas import STAGED_PLAYS
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables


def read_staged(spark: SparkSession, staged: str) -> DataFrame:
    """Read the staged plays at a location as mentions."""
    return staged_mentions(Tables(spark, staged).read(STAGED_PLAYS))


@job
def run_staged_load(
    spark: SparkSession, staged: str, warehouse: str, audit: Audit | None = None
) -> RunReport:
    """Load the staged plays above their listener's high watermark; skip if there are none."""
    txn = begin_warehouse_transaction(spark, warehouse)
    watermarks = materialize(get_high_watermarks(txn))
    staged_plays = fact_lookup(
        read_staged(spark, staged), watermarks, "listener_id", spread="stage_id"
    )
    new_plays = materialize(
        drop_quarantined(txn, staged_plays.where("played_uts > mark"))
    )
    if new_plays.isEmpty():
        return RunReport(new_plays.select(*PLAY_KEY), published=False)
    inserted, _ = concurrently(
        spark,
        lambda: load_plays(txn, new_plays, enrich=True, above_mark=True),
        lambda: write_watermark_summary(txn, watermarks),
    )
    audit_and_publish(txn, audit)
    return RunReport(inserted)


@job
def run_insert_ignore(spark: SparkSession, staged: str, warehouse: str) -> RunReport:
    """Insert staged plays missing from the fact table, including late arrivals and new listeners.

    Any batch can be replayed this way. The report's rows give the ``outcome`` of each ``stage_id``:
    ``already_loaded``, ``inserted`` for a new play's first row, or ``repeat`` for its duplicates.
    """
    txn = begin_warehouse_transaction(spark, warehouse)
    plays = resolve_artist_aliases(txn, read_staged(spark, staged))
    inserted = load_plays(txn, plays, [F.min("stage_id").alias("first_id")])
    txn.publish()

    staged_keys = plays.select("stage_id", *PLAY_KEY).distinct()
    return RunReport(
        lookup(staged_keys, inserted, PLAY_KEY, "left").selectExpr(
            "stage_id",
            "listener_id",
            "played_uts",
            """CASE WHEN first_id IS NULL THEN 'already_loaded'
                    WHEN first_id = stage_id THEN 'inserted' ELSE 'repeat' END AS outcome""",
        )
    )


@job
def run_monthly_refresh(spark: SparkSession, staged: str, warehouse: str) -> RunReport:
    """Build monthly counts if missing, load the staged plays, and report the affected months."""
    txn = begin_warehouse_transaction(spark, warehouse)
    if not txn.has(MONTHLY_COUNTS):
        rebuild_monthly_counts(txn)
        txn.publish()
    before = Tables(spark, warehouse)
    inserted = load_plays(txn, read_staged(spark, staged))
    txn.publish()
    return RunReport(compare_monthly_top_artists(before, txn, inserted))


def play_insert_ignore(spark: SparkSession, location: str) -> DataFrame:
    """Insert the staged plays into a copy of the warehouse and return each row's outcome."""
    return run_insert_ignore(spark, location, clone_warehouse(spark, location)).rows


def monthly_counts_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Return the months that gain plays from staging, with their old and new top artist."""
    return run_monthly_refresh(spark, location, clone_warehouse(spark, location)).rows


def play_key_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Look up each staged play's artist, track and time ids, and report the first failed lookup."""
    tables = Tables(spark, location)
    plays = resolve_artist_aliases(tables, read_staged(spark, location))
    df = plays.select("stage_id", *TRACK_KEY, "played_uts").distinct()
    tracks = get_merge_targets(tables, TRACKS).select(
        *TRACK_KEY, "track_id", "artist_id"
    )
    artists = get_merge_targets(tables, ARTISTS).selectExpr(
        "artist_key", "artist_id AS named_artist_id"
    )
    df = fact_lookup(df, tracks, TRACK_KEY, spread="stage_id", how="left", scan=plays)
    df = fact_lookup(
        df, artists, "artist_key", spread="stage_id", how="left", scan=plays
    )
    return with_time_id(df, read_time_ids(tables)).selectExpr(
        "stage_id",
        "coalesce(artist_id, named_artist_id) AS artist_id",
        "track_id",
        "time_id",
        """CASE WHEN named_artist_id IS NULL THEN 'no_artist'
                WHEN track_id IS NULL THEN 'no_track'
                WHEN time_id IS NULL THEN 'no_hour' ELSE 'resolved' END AS status""",
    )

"""Standalone dimension upserts, run on a copy of the warehouse to preview what a load will do."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.functions.names import TRACK_KEY
from playledger.functions.ranges import TIME_RANGES
from playledger.plans.admission import resolve_artist_aliases
from playledger.plans.loading.dimensions import (
    ARTISTS,
    HOUR_KEY,
    TRACKS,
    insert_hours,
    merge_dimension,
    merge_name_dimensions,
)
from playledger.plans.loading.mentions import platform_mentions
from playledger.plans.loading.staged import read_staged
from playledger.plans.runs import clone_warehouse, begin_warehouse_transaction
from playledger.sources.pages import library_rows, top_rows
from playledger.sources.schemas import LIBRARY_PAGES, TOP_PAGES
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables


def upsert_artists(mentions: DataFrame, warehouse: str) -> DataFrame:
    """Upsert mentions into the artist dimension, publish it, and return the outcome per artist."""
    txn = begin_warehouse_transaction(mentions.sparkSession, warehouse)
    artist_merge = merge_dimension(txn, ARTISTS, resolve_artist_aliases(txn, mentions))
    artist_merge.save(txn)
    txn.publish()
    return artist_merge.outcome


def upsert_tracks(mentions: DataFrame, warehouse: str) -> DataFrame:
    """Upsert mentions into the track dimension, publish it, and return the outcome per track.

    Missing artists are inserted so that every new track references an artist.
    """
    txn = begin_warehouse_transaction(mentions.sparkSession, warehouse)
    merges = merge_name_dimensions(
        txn, resolve_artist_aliases(txn, mentions), update=[TRACKS]
    )
    merges.save(txn)
    txn.publish()
    return merges.tracks.outcome


def _read_platform_mentions(raw: Tables) -> DataFrame:
    top_pages = raw.read(TOP_PAGES).where(col("time_range").isin(*TIME_RANGES))
    return platform_mentions(top_rows(top_pages), library_rows(raw.read(LIBRARY_PAGES)))


def artist_upsert_from_plays(spark: SparkSession, location: str) -> DataFrame:
    """Upsert artists from staged plays, keeping the first spelling and first non-empty mbid."""
    outcome = upsert_artists(
        read_staged(spark, location), clone_warehouse(spark, location)
    )
    return outcome.select("artist_key", "stored_id", "artist_name", "mbid", "action")


def track_upsert_from_plays(spark: SparkSession, location: str) -> DataFrame:
    """Upsert tracks from staged plays, keeping the first spelling and first non-empty album."""
    outcome = upsert_tracks(
        read_staged(spark, location), clone_warehouse(spark, location)
    )
    return outcome.select(*TRACK_KEY, "stored_id", "track_name", "album", "action")


def artist_platform_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert artists from top lists and libraries, keeping the latest non-null platform id."""
    mentions = _read_platform_mentions(Tables(spark, location))
    outcome = upsert_artists(mentions, clone_warehouse(spark, location))
    return outcome.select(
        "artist_key", "stored_id", "artist_name", "platform_artist_id"
    )


def track_platform_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert top and saved tracks, keeping the latest platform id and first non-empty album."""
    mentions = _read_platform_mentions(Tables(spark, location)).where(
        "track_key IS NOT NULL"
    )
    outcome = upsert_tracks(materialize(mentions), clone_warehouse(spark, location))
    return outcome.select(
        *TRACK_KEY, "stored_id", "track_name", "platform_track_id", "album"
    )


def time_dimension_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Extend the time dimension with the hours of the staged plays, and flag the new ones."""
    txn = begin_warehouse_transaction(spark, clone_warehouse(spark, location))
    hours = insert_hours(txn, read_staged(spark, location))
    txn.publish()
    return hours.selectExpr(
        *HOUR_KEY,
        "cal_year",
        "cal_month",
        "cal_day",
        "cal_weekday",
        "stored_id",
        "stored_id IS NULL AS is_new",
    )

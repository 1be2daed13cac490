"""Compare the saved library with listening history and track library changes over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.names import TRACK_KEY
from playledger.operators.joins import lookup, anti_join
from playledger.operators.sequences import compare_snapshots
from playledger.plans.loading.library import SAVE_KEY, get_complete_runs
from playledger.plans.loading.mentions import saved_mentions
from playledger.plans.star import (
    read_played_tracks,
    read_saved_library_rows,
    read_tracks_with_artists,
)
from playledger.sources.pages import IS_PAGE, library_rows
from playledger.sources.schemas import LIBRARY_PAGES, TRACK_LIBRARY, WEEKLY_RUN_KEY
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables


def _read_saved_tracks(tables: Tables) -> DataFrame:
    return lookup(
        read_saved_library_rows(tables), read_tracks_with_artists(tables), "track_id"
    )


def listened_never_saved(spark: SparkSession, location: str) -> DataFrame:
    """Return played but unsaved tracks for listeners with a library, matching case-insensitively."""
    tables = Tables(spark, location)
    played = (
        read_played_tracks(tables, tables.read(TRACK_LIBRARY))
        .groupBy(*SAVE_KEY)
        .agg(
            F.sum("plays").alias("plays"),
            F.max("last_played_uts").alias("last_played_uts"),
        )
    )
    return played.join(
        _read_saved_tracks(tables).select(*SAVE_KEY).distinct(), SAVE_KEY, "left_anti"
    )


def saved_never_played(spark: SparkSession, location: str) -> DataFrame:
    """Return saved tracks that the listener never played, with their play count for the artist."""
    tables = Tables(spark, location)
    listener_artist_key = ["listener_id", "artist_key"]
    played = read_played_tracks(tables, read_saved_library_rows(tables))
    artist_plays = played.groupBy(*listener_artist_key).agg(
        F.sum("plays").alias("plays")
    )
    unplayed = anti_join(_read_saved_tracks(tables), played, SAVE_KEY)
    return lookup(unplayed, artist_plays, listener_artist_key, "left").selectExpr(
        "listener_id",
        "track_id",
        "track_name",
        "artist_name",
        "added_at",
        "coalesce(plays, 0) AS artist_plays",
    )


def library_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the tracks added and removed between complete library snapshots.

    Reads the raw pages because the library table keeps no history.
    """
    pages = Tables(spark, location).read(LIBRARY_PAGES)
    rows = materialize(
        library_rows(pages).drop("item", "content", "platform_track_id", "added_at")
    )
    return (
        compare_snapshots(
            members=saved_mentions(rows),
            editions=get_complete_runs(rows.where(IS_PAGE)),
            series=["listener_id"],
            edition="run_at",
            member=TRACK_KEY,
            value="item_pos",
        )
        .where("current IS NULL OR previous IS NULL")
        .selectExpr(
            *WEEKLY_RUN_KEY,
            *TRACK_KEY,
            "previous_edition AS previous_run_at",
            "if(previous IS NULL, 'added', 'removed') AS change",
        )
    )

"""Star schema views shared across jobs.

Foreign keys are not enforced, so an id may be null or orphaned. An id *resolves* if its dimension
table has a matching row.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from playledger.functions.names import name_key
from playledger.functions.utc import SECONDS_PER_DAY, to_uts, utc_date, years_from
from playledger.operators.joins import fact_lookup, lookup, salted_lookup
from playledger.sources.schemas import (
    DIM_ARTIST,
    DIM_TIME,
    DIM_TRACK,
    FACT_PLAY,
    FACT_TOP,
    ITEM_KINDS,
    TRACK_LIBRARY,
)
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables
from playledger.sources.table import Table


def read_keyed_artists(tables: Tables) -> DataFrame:
    """Read the artist dimension and add ``artist_key``."""
    return tables.read(DIM_ARTIST).withColumn("artist_key", name_key("artist_name"))


def read_keyed_tracks(tables: Tables) -> DataFrame:
    """Read the track dimension and add ``track_key``."""
    return tables.read(DIM_TRACK).withColumn("track_key", name_key("track_name"))


def read_tracks_with_artists(tables: Tables) -> DataFrame:
    """Inner join tracks to their artists, keeping the columns and keys of both."""
    tracks = read_keyed_tracks(tables)
    return salted_lookup(
        tracks, read_keyed_artists(tables), "artist_id", "track_id", scan=tracks
    )


def read_track_artist_ids(tables: Tables) -> DataFrame:
    """Return ``track_id`` and ``artist_id`` for tracks whose artist resolves."""
    tracks = tables.read(DIM_TRACK).select("track_id", "artist_id")
    artists = tables.read(DIM_ARTIST).select("artist_id")
    return salted_lookup(
        tracks, artists, "artist_id", "track_id", scan=tracks, how="left_semi"
    )


def read_plays(tables: Tables, since: date | None = None) -> DataFrame:
    """Read the play fact table, optionally from a UTC date onward, pruning earlier years."""
    if since is None:
        return tables.read(FACT_PLAY)
    return tables.read(FACT_PLAY, years_from(since)).where(
        f"played_uts >= {to_uts(since)}"
    )


def filter_plays_by_listeners(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return the plays whose ``listener_id`` appears in ``listeners``."""
    listener_ids = listeners.select("listener_id").distinct()
    return fact_lookup(
        plays, listener_ids, "listener_id", spread="play_id", how="left_semi"
    )


def read_resolved_plays(
    tables: Tables,
    tracks: DataFrame | None = None,
    since: date | None = None,
    of_listeners: DataFrame | None = None,
) -> DataFrame:
    """Read the plays whose track and artist resolve, adding ``artist_id``.

    Pass ``tracks`` to join other columns on ``track_id`` instead. ``since`` and ``of_listeners``
    filter the plays before the join.
    """
    scan = read_plays(tables, since)
    plays = (
        scan if of_listeners is None else filter_plays_by_listeners(scan, of_listeners)
    )
    tracks = read_track_artist_ids(tables) if tracks is None else tracks
    return fact_lookup(plays, tracks, "track_id", spread="play_id", scan=scan)


def join_time_dimension(plays: DataFrame, tables: Tables) -> DataFrame:
    """Inner join plays to the hourly time dimension, which is small (8,760 rows per year)."""
    return plays.join(tables.read(DIM_TIME), "time_id")


def read_snapshot_items(tables: Tables) -> DataFrame:
    """Read artist and track snapshot rows, adding a nullable ``item_id`` based on ``item_kind``."""
    return (
        tables.read(FACT_TOP)
        .where(col("item_kind").isin(*ITEM_KINDS))
        .selectExpr("*", "if(item_kind = 'artist', artist_id, track_id) AS item_id")
    )


def read_saved_library_rows(tables: Tables) -> DataFrame:
    """Read the library rows flagged as saved. A null ``in_library`` means it was never set."""
    return tables.read(TRACK_LIBRARY).where("in_library")


def count_plays(plays: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the rows in each group as ``plays``."""
    return plays.groupBy(*group_cols).agg(expr("count(*) AS plays"))


def with_track_plays(tracks: DataFrame, tables: Tables) -> DataFrame:
    """Add ``plays``, each track's play count across all listeners, defaulting to 0."""
    counts = count_plays(tables.read(FACT_PLAY), "track_id")
    return tracks.join(counts, "track_id", "left").fillna({"plays": 0})


def read_played_tracks(tables: Tables, listeners: DataFrame) -> DataFrame:
    """Return the resolved tracks each listener played, with ``plays`` and ``last_played_uts``.

    The fact table is scanned once and aggregated by id first to keep names out of its shuffle.
    """
    counts = (
        filter_plays_by_listeners(tables.read(FACT_PLAY), listeners)
        .groupBy("listener_id", "track_id")
        .agg(count("*").alias("plays"), F.max("played_uts").alias("last_played_uts"))
    )
    return lookup(materialize(counts), read_tracks_with_artists(tables), "track_id")


def _merge_time_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge sorted epoch-second ranges less than a week apart to limit the number of ranges."""
    merged = []
    for start, end in ranges:
        if merged and start - merged[-1][1] < 7 * SECONDS_PER_DAY:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def read_near_batch(
    tables: Tables, table: Table, batch: DataFrame, margin: int = 0
) -> DataFrame:
    """Read the rows of a play table that fall within the time ranges covered by ``batch``.

    Only the batch's partitions are listed. Its time ranges, padded by ``margin`` seconds, are
    pushed down to the Parquet scan, so a day's plays are compared only with that day's rows, even
    if the batch also contains a play from months earlier.
    """
    if not tables.parts(table):
        return tables.read(table)
    bounds = F.min("played_uts").alias("first"), F.max("played_uts").alias("last")
    days = (
        batch.groupBy(table.period().alias("period"), utc_date()).agg(*bounds).collect()
    )
    ranges = _merge_time_ranges(sorted((day.first, day.last) for day in days))
    filters = (
        f"played_uts BETWEEN {start - margin} AND {end + margin}"
        for start, end in ranges
    )
    return tables.read(table, {day.period for day in days}).where(
        " OR ".join(filters) or "false"
    )

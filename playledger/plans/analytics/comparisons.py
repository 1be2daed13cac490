"""Compare the platform's latest top lists with actual plays.

The platform uses its own ranking formula and provides no play counts. The play history has the
counts, so each source can be checked against the other.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, expr

from playledger.functions.names import TRACK_KEY
from playledger.functions.ranges import TIME_RANGES, range_start
from playledger.functions.utc import resolve_report_time, to_uts
from playledger.operators.joins import flag_matching, lookup, anti_join
from playledger.operators.ranking import rank_by_count
from playledger.plans.star import (
    count_plays,
    read_keyed_artists,
    read_played_tracks,
    read_saved_library_rows,
    read_resolved_plays,
    read_tracks_with_artists,
)
from playledger.sources.schemas import DIM_ARTIST, DIM_TRACK, FACT_TOP, TOP_LIST_KEY
from playledger.sources.store import Tables

SHORT_TERM_ARTISTS = "item_kind = 'artist' AND time_range = 'short_term'"

_LISTENER_ARTIST_KEY = ["listener_id", "artist_id"]
_OVERLAP_REGION_SQL = """
    CASE WHEN list_pos IS NULL THEN 'plays_only'
         WHEN plays IS NULL THEN 'top_only' ELSE 'both' END AS region
"""


def _get_latest_snapshot_rows(tables: Tables) -> DataFrame:
    """Return the rows of each listener's latest snapshot, regardless of which lists it contains."""
    entries = tables.read(FACT_TOP)
    latest_dates = entries.groupBy("listener_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    return lookup(entries, latest_dates, ["listener_id", "snapshot_date"], "left_semi")


def _with_artist_name(df: DataFrame, tables: Tables) -> DataFrame:
    return lookup(
        df, tables.read(DIM_ARTIST).select("artist_id", "artist_name"), "artist_id"
    )


def get_best_positions(
    entries: DataFrame, tables: Tables, list_key: Sequence[str]
) -> DataFrame:
    """Return the minimum ``list_pos`` per artist list and artist, for artists in the dimension."""
    artist_entries = entries.where("item_kind = 'artist'").where(
        col("time_range").isin(*TIME_RANGES)
    )
    return (
        _with_artist_name(artist_entries, tables)
        .groupBy(*list_key, "artist_id")
        .agg(F.min("list_pos").alias("list_pos"))
    )


def with_play_count_rank(
    counts: DataFrame, group_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Add ``real_rank``, the item's rank by ``plays`` within its group."""
    ranked = rank_by_count(counts, group_cols, "plays", item_col)
    return ranked.selectExpr(*counts.columns, "int(rank) AS real_rank")


def _read_recent_plays(
    tables: Tables, as_of: datetime | None, tracks: DataFrame | None = None
) -> DataFrame:
    """Read the plays in the short-term window for listeners who have snapshots."""
    since = range_start("short_term", resolve_report_time(as_of).date())
    return read_resolved_plays(
        tables, tracks, since, of_listeners=tables.read(FACT_TOP)
    )


def computed_top_vs_plays(
    spark: SparkSession, location: str, as_of: datetime | None = None, top_n: int = 20
) -> DataFrame:
    """Compare the latest short-term ``top_n`` artists with their 28-day play count ranks.

    A positive ``gap`` means that the platform ranks the artist higher than the play counts do.
    """
    tables = Tables(spark, location)
    listed_artists = _get_latest_snapshot_rows(tables).where(
        f"{SHORT_TERM_ARTISTS} AND list_pos <= {top_n}"
    )
    counts = count_plays(_read_recent_plays(tables, as_of), *_LISTENER_ARTIST_KEY)
    play_ranks = with_play_count_rank(counts, ["listener_id"], "artist_id")
    return (
        lookup(
            _with_artist_name(listed_artists, tables),
            play_ranks,
            _LISTENER_ARTIST_KEY,
            "left",
        )
        .selectExpr(
            "listener_id",
            "list_pos",
            "artist_id",
            "artist_name",
            "real_rank",
            "plays",
            "real_rank - list_pos AS gap",
        )
        .orderBy("listener_id", "list_pos")
    )


def source_disagreement(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Classify artists by source: the latest short-term list, the last 28 days' plays, or both."""
    tables = Tables(spark, location)
    listed_artists = _get_latest_snapshot_rows(tables).where(
        f"{SHORT_TERM_ARTISTS} AND artist_id IS NOT NULL"
    )
    joined = listed_artists.join(
        count_plays(_read_recent_plays(tables, as_of), *_LISTENER_ARTIST_KEY),
        _LISTENER_ARTIST_KEY,
        "full",
    )
    order_cols = [
        "listener_id",
        asc_nulls_last("list_pos"),
        desc_nulls_last("plays"),
        "artist_id",
    ]
    return (
        _with_artist_name(joined, tables)
        .selectExpr(
            *_LISTENER_ARTIST_KEY,
            "list_pos",
            _OVERLAP_REGION_SQL,
            "artist_name",
            "plays",
        )
        .orderBy(*order_cols)
    )


def paired_window_comparison(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Full outer join each of the three latest artist lists to the play ranks for its window."""
    tables = Tables(spark, location)
    list_key = ["listener_id", "time_range"]
    window_starts = {
        name: range_start(name, resolve_report_time(as_of).date())
        for name in TIME_RANGES
    }
    count_exprs = (
        f"count_if(played_uts >= {to_uts(day)}) AS {name}"
        for name, day in window_starts.items()
    )
    counts = (
        read_resolved_plays(
            tables,
            since=min(window_starts.values()),
            of_listeners=tables.read(FACT_TOP),
        )
        .groupBy(*_LISTENER_ARTIST_KEY)
        .agg(*map(expr, count_exprs))
        .unpivot(_LISTENER_ARTIST_KEY, list(window_starts), "time_range", "plays")
        .where("plays > 0")
    )
    listed_artists = get_best_positions(
        _get_latest_snapshot_rows(tables), tables, list_key
    )
    play_ranks = with_play_count_rank(counts, list_key, "artist_id")
    return listed_artists.join(play_ranks, [*list_key, "artist_id"], "full").selectExpr(
        "*", "real_rank - list_pos AS gap", _OVERLAP_REGION_SQL
    )


def top_tracks_vs_plays(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest short-term top tracks with 28-day play counts and a library flag."""
    tables = Tables(spark, location)
    join_keys = ["listener_id", "track_id"]
    tracks = tables.read(DIM_TRACK)
    entries = _get_latest_snapshot_rows(tables).where(
        "item_kind = 'track' AND time_range = 'short_term'"
    )
    listed_tracks = lookup(entries.select(*join_keys, "list_pos"), tracks, "track_id")
    listed_tracks = lookup(listed_tracks, tables.read(DIM_ARTIST), "artist_id", "left")

    counts = count_plays(
        _read_recent_plays(tables, as_of, tracks.select("track_id")), *join_keys
    )
    joined = lookup(
        listed_tracks,
        with_play_count_rank(counts, ["listener_id"], "track_id"),
        join_keys,
        "left",
    )
    return flag_matching(
        joined, read_saved_library_rows(tables), join_keys, "in_library"
    ).select(
        "listener_id",
        "list_pos",
        "track_id",
        "track_name",
        "artist_name",
        "plays",
        "real_rank",
        "in_library",
    )


def ranked_never_played(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest snapshot entries the listener never played, matched case-insensitively."""
    tables = Tables(spark, location)
    entries = _get_latest_snapshot_rows(tables)
    played_tracks = read_played_tracks(tables, tables.read(FACT_TOP))
    artists = lookup(
        entries.where("item_kind = 'artist'"), read_keyed_artists(tables), "artist_id"
    )
    tracks = lookup(
        entries.where("item_kind = 'track'").drop("artist_id"),
        read_tracks_with_artists(tables),
        "track_id",
    )
    output_cols = [*TOP_LIST_KEY, "list_pos", "artist_name"]
    unplayed_artists = anti_join(artists, played_tracks, ["listener_id", "artist_key"])
    unplayed_tracks = anti_join(tracks, played_tracks, ["listener_id", *TRACK_KEY])
    return unplayed_tracks.select(*output_cols, "track_name").unionByName(
        unplayed_artists.select(*output_cols), allowMissingColumns=True
    )

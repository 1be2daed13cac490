"""Normalize rows from both sources to the common input schema for dimension merges.

A *mention* references an artist and usually a track. It has ``artist_key``, ``track_key``, any
attributes its source provides, and ``seen``, its load-order sort key. Merges determine "first" and
"last" from ``seen`` alone, so results are independent of partitioning and arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playledger.functions.names import name_key_columns
from playledger.functions.ranges import TIME_RANGES
from playledger.sources.schemas import ITEM_KINDS

_PLATFORM_COLUMNS = [
    "artist_key",
    "artist_name",
    "platform_artist_id",
    "track_key",
    "track_name",
    "album",
    "platform_track_id",
    "seen",
]


def _sort_position_sql(values: tuple[str, ...], column: str) -> str:
    """Build SQL for the index of a column's value in ``values``. Unknown values sort last."""
    cases = " ".join(
        f"WHEN '{value}' THEN {index}" for index, value in enumerate(values)
    )
    return f"CASE {column} {cases} ELSE {len(values)} END"


def _with_page_order(df: DataFrame, section_sql: str, page_sql: str) -> DataFrame:
    sort_fields = f"run_at, listener_id, {section_sql} AS section, {page_sql} AS page, item_pos, object_key"
    return df.withColumns(
        {**name_key_columns(), "seen": expr(f"struct({sort_fields})")}
    )


def staged_mentions(staged: DataFrame) -> DataFrame:
    """Convert staged plays to mentions, using ``stage_id`` as the load order."""
    keyed = staged.withColumns(name_key_columns())
    return keyed.selectExpr("*", "artist_mbid AS mbid", "stage_id AS seen")


def page_mentions(plays: DataFrame) -> DataFrame:
    """Convert history page plays to mentions, using run, page and position as the load order."""
    return _with_page_order(plays, "0", "page_no").withColumnRenamed(
        "artist_mbid", "mbid"
    )


def top_mentions(entries: DataFrame) -> DataFrame:
    """Convert top list entries to mentions, including their snapshot date and list position.

    Entries missing a name required for their kind are dropped. Within a run, artist lists come
    before track lists, and shorter time ranges before longer ones.
    """
    valid_entries = entries.where(
        "artist_name IS NOT NULL AND (item_kind = 'artist' OR track_name IS NOT NULL)"
    )
    return _with_page_order(
        valid_entries,
        _sort_position_sql(ITEM_KINDS, "item_kind"),
        _sort_position_sql(TIME_RANGES, "time_range"),
    ).withColumnsRenamed({"collected_on": "snapshot_date", "item_pos": "list_pos"})


def saved_mentions(saved_tracks: DataFrame) -> DataFrame:
    """Convert saved tracks with both names to mentions, ordered after their run's top lists."""
    valid_tracks = saved_tracks.dropna(subset=["artist_name", "track_name"])
    return _with_page_order(valid_tracks, str(len(ITEM_KINDS)), "page_no")


def platform_mentions(entries: DataFrame, saved_tracks: DataFrame) -> DataFrame:
    """Union the mentions from top list entries and saved tracks."""
    mentions = top_mentions(entries).unionByName(
        saved_mentions(saved_tracks), allowMissingColumns=True
    )
    return mentions.select(*_PLATFORM_COLUMNS)

"""Table definitions for the raw, cleaned and warehouse layers."""

from pyspark.sql.functions import year

from playledger.functions.utc import utc_year
from playledger.sources.table import Table

# The platform computes one top list per kind and time range. Kinds are loaded in this order.
ITEM_KINDS = ("artist", "track")

PLAY_RUN_KEY = ["listener_id", "run_kind", "run_at"]
WEEKLY_RUN_KEY = ["listener_id", "run_at"]
TOP_LIST_KEY = ["listener_id", "time_range", "item_kind"]
TOP_SLOT_KEY = ["listener_id", "snapshot_date", "time_range", "item_kind", "list_pos"]

_OBJECT_FIELDS = (
    "object_key string NOT NULL",
    "listener_id bigint NOT NULL",
    "run_at timestamp_ntz NOT NULL",
)
_LIST_FIELDS = (
    "collected_on date NOT NULL",
    "item_kind string NOT NULL",
    "time_range string NOT NULL",
)
_PLAY_FIELDS = (
    "played_uts bigint NOT NULL",
    "track_name string NOT NULL",
    "artist_name string NOT NULL",
    "album string",
    "track_mbid string",
    "artist_mbid string",
)
_CALENDAR_FIELDS = (
    "cal_date date NOT NULL",
    "cal_hour int NOT NULL",
    "cal_year int NOT NULL",
    "cal_month int NOT NULL",
    "cal_day int NOT NULL",
    "cal_weekday int NOT NULL",
)

# Raw layer: one row per fetched object, with its body stored verbatim.

PLAY_PAGES = Table(
    "play_pages",
    (
        *_OBJECT_FIELDS,
        "run_kind string NOT NULL",
        "page_no int NOT NULL",
        "body string NOT NULL",
    ),
)
TOP_PAGES = Table("top_pages", (*_OBJECT_FIELDS, *_LIST_FIELDS, "body string NOT NULL"))
LIBRARY_PAGES = Table(
    "library_pages", (*_OBJECT_FIELDS, "page_no int NOT NULL", "body string NOT NULL")
)
RAW_SOURCES = {"plays": PLAY_PAGES, "top": TOP_PAGES, "library": LIBRARY_PAGES}

# Cleaned layer: flattened and typed, with each row's source page and position for lineage.

STAGED_PLAYS = Table(
    "staged_plays",
    (
        "stage_id bigint NOT NULL",
        "listener_id bigint NOT NULL",
        "run_at timestamp_ntz NOT NULL",
        *_PLAY_FIELDS,
    ),
)
CLEANED_PLAYS = Table(
    "cleaned_plays",
    (
        *_OBJECT_FIELDS,
        "run_kind string",
        "page_no int",
        "item_pos int",
        "played_at timestamp_ntz",
        *_PLAY_FIELDS,
    ),
)
CLEANED_HISTORY = Table("cleaned_history", (*CLEANED_PLAYS.fields, *_CALENDAR_FIELDS))
TOP_ARTISTS = Table(
    "top_artists",
    (
        *_OBJECT_FIELDS,
        *_LIST_FIELDS,
        "item_pos int",
        "artist_name string",
        "platform_artist_id string",
    ),
)
TOP_TRACKS = Table(
    "top_tracks",
    (
        *TOP_ARTISTS.fields,
        "track_name string",
        "album string",
        "platform_track_id string",
    ),
)
SAVED_TRACKS = Table(
    "saved_tracks",
    (
        *_OBJECT_FIELDS,
        "page_no int",
        "item_pos int",
        "track_name string",
        "artist_name string",
        "platform_track_id string",
        "added_at timestamp_ntz",
    ),
)
TOP_PAGE_INDEX = Table(
    "top_page_index", (*_OBJECT_FIELDS, *_LIST_FIELDS, "item_count int")
)
LIBRARY_PAGE_INDEX = Table(
    "library_page_index",
    (*_OBJECT_FIELDS, "item_count int", "total bigint", "is_last boolean"),
)

_REJECT_FIELDS = (
    *_OBJECT_FIELDS,
    "item_pos int",
    "reason string NOT NULL",
    "content string",
)
PLAY_REJECTS = Table("play_rejects", _REJECT_FIELDS)
HISTORY_REJECTS = Table("history_rejects", _REJECT_FIELDS)
DROPPED_ITEMS = Table("dropped_items", (*_REJECT_FIELDS, "run_kind string NOT NULL"))
TOP_REJECTS = Table("top_rejects", _REJECT_FIELDS)
LIBRARY_REJECTS = Table("library_rejects", _REJECT_FIELDS)
CLEANED_TABLES = (
    STAGED_PLAYS,
    CLEANED_PLAYS,
    CLEANED_HISTORY,
    TOP_ARTISTS,
    TOP_TRACKS,
    SAVED_TRACKS,
    TOP_PAGE_INDEX,
    LIBRARY_PAGE_INDEX,
    PLAY_REJECTS,
    HISTORY_REJECTS,
    DROPPED_ITEMS,
    TOP_REJECTS,
    LIBRARY_REJECTS,
)

# Warehouse: two fact tables and the library membership table, with shared dimensions.

DIM_ARTIST = Table(
    "dim_artist",
    (
        "artist_id bigint NOT NULL",
        "artist_name string NOT NULL",
        "mbid string",
        "platform_artist_id string",
    ),
)
DIM_TRACK = Table(
    "dim_track",
    (
        "track_id bigint NOT NULL",
        "track_name string NOT NULL",
        "album string",
        "artist_id bigint NOT NULL",
        "platform_track_id string",
    ),
)
DIM_TIME = Table("dim_time", ("time_id bigint NOT NULL", *_CALENDAR_FIELDS))
FACT_PLAY = Table(
    "fact_play",
    (
        "play_id bigint NOT NULL",
        "listener_id bigint NOT NULL",
        "played_uts bigint NOT NULL",
        "track_id bigint",
        "time_id bigint",
    ),
    period=utc_year,
    order=("played_uts",),
)
FACT_TOP = Table(
    "fact_top",
    (
        "top_id bigint NOT NULL",
        "listener_id bigint NOT NULL",
        "snapshot_date date NOT NULL",
        "time_range string NOT NULL",
        "item_kind string NOT NULL",
        "list_pos int NOT NULL",
        "track_id bigint",
        "artist_id bigint",
    ),
    period=lambda: year("snapshot_date"),
    order=("snapshot_date", "item_kind", "time_range"),
)
TRACK_LIBRARY = Table(
    "track_library",
    (
        "listener_id bigint NOT NULL",
        "track_id bigint NOT NULL",
        "in_library boolean",
        "added_at timestamp_ntz",
    ),
)
WAREHOUSE_TABLES = (DIM_ARTIST, DIM_TRACK, DIM_TIME, FACT_PLAY, FACT_TOP, TRACK_LIBRARY)

# Load control tables, stored alongside the warehouse. Each is created on first use.

_RUN_FIELDS = ("listener_id bigint NOT NULL", "run_at timestamp_ntz NOT NULL")
FINISHED_PLAY_RUNS = Table("finished_play_runs", _RUN_FIELDS)
FINISHED_WEEKLY_RUNS = Table("finished_weekly_runs", _RUN_FIELDS)
MIRRORED_RUNS = Table("mirrored_runs", _RUN_FIELDS)
QUARANTINED_PLAYS = Table("quarantined_plays", FACT_PLAY.fields)
ARTIST_ALIASES = Table(
    "artist_aliases", ("alias_key string NOT NULL", "survivor_name string NOT NULL")
)
LOAD_CONTROL_TABLES = (
    FINISHED_PLAY_RUNS,
    FINISHED_WEEKLY_RUNS,
    MIRRORED_RUNS,
    QUARANTINED_PLAYS,
    ARTIST_ALIASES,
)

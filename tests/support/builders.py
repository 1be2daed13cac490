"""Builders for small handwritten test tables and pages. All names and IDs are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playledger.functions.utc import to_uts
from playledger.sources.schemas import RAW_SOURCES, STAGED_PLAYS, WAREHOUSE_TABLES
from playledger.sources.table import Table

INPUT_TABLES = (*RAW_SOURCES.values(), STAGED_PLAYS, *WAREHOUSE_TABLES)

RUN_AT = datetime(2026, 6, 28, 3)
NOON = to_uts(datetime(2026, 6, 20, 12))

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_file(path: Path, table: Table, rows) -> None:
    """Write rows (dicts, or tuples in column order) to Parquet. Missing columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(directory: Path, **rows) -> str:
    """Write every input table from rows keyed by table name. Omitted tables are written empty."""
    assert set(rows) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        write_file(directory / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(directory)


def files_under(location: str) -> set[Path]:
    return set(Path(location).rglob("*"))


def hour_row(time_id: int, uts: int) -> tuple:
    dt = datetime.fromtimestamp(uts, UTC)
    return time_id, dt.date(), dt.hour, dt.year, dt.month, dt.day, dt.weekday()


def staged_row(
    stage_id, artist, track="Song", album="", mbid="", uts=NOON, listener=1
) -> tuple:
    return stage_id, listener, RUN_AT, uts, track, artist, album, "", mbid


def play(uts, track="Song", artist="Ana", album="", mbid="") -> dict:
    """Build a play history item, or a now-playing item if ``uts`` is None."""
    item = {"name": track, "mbid": "", "artist": {"#text": artist, "mbid": mbid}}
    time_fields = (
        {"@attr": {"nowplaying": "true"}}
        if uts is None
        else {"date": {"uts": str(uts)}}
    )
    return {**item, "album": {"#text": album}, **time_fields}


def artist_entry(name, platform_id=None) -> dict:
    return {"id": platform_id, "name": name}


def track_entry(name, *artists, platform_id=None, album=None) -> dict:
    credited_artists = [
        artist if isinstance(artist, dict) else artist_entry(artist)
        for artist in artists
    ]
    return {
        "id": platform_id,
        "name": name,
        "artists": credited_artists,
        "album": {"name": album},
    }


def save(track: dict | None, added_at="2026-01-31T08:15:00Z") -> dict:
    return {"added_at": added_at, "track": track}


def _page(
    name: str, listener: int, run_at: datetime, body: dict | str, **columns
) -> dict:
    return {
        "object_key": f"pages/{listener}/{run_at:%Y%m%dT%H%M%S}/{name}.json",
        "listener_id": listener,
        "run_at": run_at,
        "body": body if isinstance(body, str) else json.dumps(body),
        **columns,
    }


def play_page(
    items, listener=1, run_at=RUN_AT, kind="incremental", page_no=1, pages=1
) -> dict:
    """Build a play history page. All page builders treat a string ``items`` as the raw body."""
    body = {"recenttracks": {"track": items, "@attr": {"totalPages": str(pages)}}}
    body = items if isinstance(items, str) else body
    return _page(
        f"{kind}_{page_no:04}", listener, run_at, body, run_kind=kind, page_no=page_no
    )


def top_page(
    items,
    kind="artist",
    time_range="short_term",
    listener=1,
    run_at=RUN_AT,
    on: date | None = None,
) -> dict:
    body = items if isinstance(items, str) else {"items": items}
    columns = {
        "collected_on": on or run_at.date(),
        "item_kind": kind,
        "time_range": time_range,
    }
    return _page(f"top_{kind}_{time_range}", listener, run_at, body, **columns)


def build_saved_tracks_page(
    items, total=None, listener=1, run_at=RUN_AT, page_no=1, next_page=None
) -> dict:
    body = {
        "items": items,
        "total": len(items) if total is None else total,
        "next": next_page,
    }
    body = items if isinstance(items, str) else body
    return _page(f"saved_{page_no:04}", listener, run_at, body, page_no=page_no)

"""Small generated tables with a high density of edge cases.

Values are drawn from small pools, so ties, duplicates, case variants, nulls and orphaned foreign
keys are common. All names are synthetic, and some pages are deliberately corrupted for the tests.
"""

import json
from datetime import date, datetime, timedelta
from itertools import count, product
from random import Random

from playledger.functions.ranges import TIME_RANGES
from playledger.functions.utc import to_uts
from tests.support.builders import (
    artist_entry,
    hour_row,
    build_saved_tracks_page,
    play,
    play_page,
    save,
    top_page,
    track_entry,
)

ARTISTS = [
    "Ana",
    "ANA",
    "ana ",
    "",
    "Éclair",
    "éCLAIR",
    "Жук",
    "ЖУК",
    'Q"\\\t\n',
    "🎻",
    "ｚ",
    "Bo",
]
TITLES = [
    "Song",
    "SONG",
    "",
    "Song - Live",
    "song - 2011 Remaster",
    "A - B - Radio Edit",
    "A - B",
]
ALBUMS = [None, "", "First", "Second"]
IDS = [None, None, "", "id-1", "id-2", "id-3", "ID-3"]
LISTENERS = [1, 1, 1, 2, 3, -4, 2**40]
RUNS = [
    datetime(2026, 6, day, hour) for day, hour in [(14, 1), (21, 1), (21, 23), (28, 0)]
]
# Timestamps cluster around window, month, year and session boundaries.
LIMITS = [date(2024, 2, 29), date(2025, 7, 1), date(2026, 1, 1), date(2026, 5, 31)]
LIMITS += [date(2026, 6, 3), date(2026, 6, 14), date(2026, 6, 21), date(2026, 7, 1)]
INSTANTS = [to_uts(day) + offset for day in LIMITS for offset in (-1, 0, 1, 1801, 3602)]


def _random_history_item(rng: Random):
    choice = rng.choice
    uts = choice([*INSTANTS, None, None, "", "soon", "12345678901", "-5", "0017"])
    item = play(
        uts, choice(TITLES), choice([*ARTISTS, "Newcomer"]), choice(ALBUMS), choice(IDS)
    )
    overrides = [{}] * 12 + [
        {"album": None},
        {"artist": "flat"},
        {"name": None},
        {"loved": True},
    ]
    overrides += [{"date": {"uts": choice(INSTANTS)}}]
    overrides += [{"tags": [1], "a.b": 1.5, "a": {"b": 2, "c": {}}}]
    return None if rng.random() < 0.03 else item | choice(overrides)


def _random_entry(rng: Random, kind: str):
    choice = rng.choice
    artists = [
        artist_entry(choice([*ARTISTS, None, "Guest"]), choice(IDS)) for _ in range(3)
    ]
    if rng.random() < 0.1:
        return None
    if kind != "track":
        return artists[0]
    credited_artists = artists[: choice([0, 1, 1, 1, 2, 3])]
    return track_entry(
        choice([*TITLES, None]),
        *credited_artists,
        platform_id=choice(IDS),
        album=choice(ALBUMS),
    )


def _corrupt_random_pages(
    rng: Random, pages: list[dict], fraction: float
) -> list[dict]:
    def corrupt_body(body: str) -> str:
        bodies = [
            body[: len(body) // 2],
            f"{body} x",
            f"{body}}}",
            f"[{body}]",
            "",
            "null",
        ]
        return rng.choice(
            [*bodies, json.dumps({"error": 29}), json.dumps({"items": 7})]
        )

    return [
        page | {"body": corrupt_body(page["body"])} if rng.random() < fraction else page
        for page in pages
    ]


def _play_pages(rng: Random) -> list[dict]:
    pages = []
    runs = product([1, 2, -4, 77], RUNS[1:], ["backfill", "incremental"])
    for (listener, run_at, kind), page_no in product(runs, [1, 2, 10]):
        items = [
            _random_history_item(rng) for _ in range(rng.choice([0, 1, 1, 12, 25]))
        ]
        payload = items[0] if len(items) == 1 else items
        total_pages = rng.choice([2, 2, 3, 0, "many"])
        pages.append(play_page(payload, listener, run_at, kind, page_no, total_pages))
    pages[3]["object_key"] += ".tmp"
    return _corrupt_random_pages(rng, rng.sample(pages, 62), 0.15)


def _top_pages(rng: Random) -> list[dict]:
    list_keys = product([1, 2, 77], RUNS, ["artist", "track"], TIME_RANGES)
    invalid_list_keys = [
        (3, RUNS[0], "album", "short_term"),
        (3, RUNS[0], "artist", "all_time"),
    ]
    pages = []
    for listener, run_at, kind, time_range in [*list_keys, *invalid_list_keys]:
        items = [_random_entry(rng, kind) for _ in range(rng.randint(0, 6))]
        collected_on = run_at.date() + timedelta(rng.choice([0, 0, 0, 1]))
        pages.append(top_page(items, kind, time_range, listener, run_at, collected_on))
    return _corrupt_random_pages(rng, pages, 0.1)


def _library_pages(rng: Random) -> list[dict]:
    timestamps = [
        "2026-01-31T08:15:00Z",
        "2025-03-30T02:30:00Z",
        "2025-02-30T00:00:00Z",
        "2025",
        None,
    ]
    pages = [build_saved_tracks_page([], listener=-4)]
    for listener, run_at, page_no in product([1, 2, 3, 77], RUNS, [1, 2]):
        items = [
            save(_random_entry(rng, "track"), rng.choice(timestamps)) for _ in range(12)
        ]
        next_page = "page 2" if page_no == 1 else None
        total = rng.choice([24] * 9 + [23, 25])
        pages.append(
            build_saved_tracks_page(items, total, listener, run_at, page_no, next_page)
        )
    return _corrupt_random_pages(rng, pages, 0.1)


def _staged_plays(rng: Random) -> list[tuple]:
    pools = [
        [*LISTENERS, 77],
        RUNS,
        INSTANTS[-12:],
        TITLES[:3],
        [*ARTISTS[:8], "Newcomer"],
    ]
    pools += [ALBUMS, IDS, IDS]
    rows = [
        (stage_id, *map(rng.choice, pools)) for stage_id in rng.sample(range(999), 300)
    ]
    return rows + rng.sample(rows, 30)


def _snapshots(rng: Random, artist_ids: list, track_ids: list) -> list[tuple]:
    days = [date(2026, 3, 31), date(2026, 5, 31), date(2026, 6, 14), date(2026, 6, 21)]
    list_keys = product(
        [1, 2, 3, 55], days, [*TIME_RANGES, "all_time"], ["artist", "track", "album"]
    )
    top_ids, rows = count(1), []
    for list_key in (key for key in list_keys if rng.random() < 0.8):
        for rank in rng.choices([1, 2, 3, 4, 5, 10, 11, 20, 21], k=rng.randint(1, 7)):
            kinds = [list_key[-1]] if rng.random() < 0.95 else ["artist", "track"]
            track_id = rng.choice(track_ids) if "track" in kinds else None
            artist_id = rng.choice(artist_ids) if "artist" in kinds else None
            rows.append((next(top_ids), *list_key, rank, track_id, artist_id))
    return rows


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for all ten input tables, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    names = [*ARTISTS, "Ana", ""]
    artist_ids = [0, -3, *rng.sample(range(1, 2**40), len(names) - 2)]
    artists = [
        (artist_id, name, choice(IDS), choice(IDS))
        for artist_id, name in zip(artist_ids, names)
    ]
    tracks = [
        (
            track_id,
            choice(TITLES),
            choice(ALBUMS),
            choice([*artist_ids, 404]),
            choice(IDS + [None] * 20),
        )
        for track_id in rng.sample(range(-5, 300_000), 70)
    ]
    hours = [hour_row(*row) for row in enumerate(rng.sample(INSTANTS, 24))]
    track_ids = [None, 404, *(track[0] for track in tracks)]
    skewed_track_ids = track_ids + track_ids[:4] * 12
    plays = []
    for play_id in rng.sample(range(10**6), 900):
        listener = choice(LISTENERS)
        uts = choice(INSTANTS if listener in (2, 3) else INSTANTS[:-7])
        plays.append(
            (
                play_id,
                listener,
                uts,
                choice(skewed_track_ids),
                choice([None, 404, *range(24)]),
            )
        )
    library_rows = [
        (listener, track_id, choice([True, True, False, None]), choice([None, RUNS[0]]))
        for listener in (1, 2, -4, 55)
        for track_id in [404, *rng.sample(track_ids[2:], 25)]
    ]
    return {
        "play_pages": _play_pages(rng),
        "top_pages": _top_pages(rng),
        "library_pages": _library_pages(rng),
        "staged_plays": _staged_plays(rng),
        "dim_artist": artists,
        "dim_track": tracks,
        "dim_time": hours,
        "fact_play": plays,
        "fact_top": _snapshots(rng, [None, 404, *artist_ids], track_ids[:20]),
        "track_library": library_rows,
    }

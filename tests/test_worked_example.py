"""Tests that compare query output with hand-calculated results on a small synthetic warehouse.

The data covers ties, plays just before and exactly at the start of the 28-day window, an artist
who is listed twice, and a listener whose latest snapshot has no short-term list.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from playledger import catalog
from playledger.functions.utc import to_uts
from tests.support.builders import (
    RUN_AT,
    hour_row,
    build_saved_tracks_page,
    play,
    play_page,
    save,
    staged_row,
    top_page,
    track_entry,
    write_tables,
)

JUNE_14 = date(2026, 6, 14)
JUNE_21 = date(2026, 6, 21)
WEEK_AGO = RUN_AT - timedelta(7)
EVE, START, SUNDAY = map(
    to_uts, (datetime(2025, 12, 31, 23), date(2026, 6, 3), JUNE_14)
)
SHORT = "short_term"
MEDIUM = "medium_term"
LONG = "long_term"
FETCHED_PLAYS = [
    play(START + 9000, mbid="n"),
    play(START + 9000, artist="Bo", mbid="y"),
    play(START + 5, artist="ana", mbid="m"),
    play(START),
]
TABLES = {
    "dim_artist": [
        (1, "Ana", "m"),
        (2, "ANA", "", "p"),
        (3, "Bo", "x"),
        (4, "Cy", None, "p"),
    ],
    "dim_track": [
        (1, "Song", "First", 1, "t"),
        (2, "song", None, 2),
        (3, "Song - Live", "", 1),
        (4, "Tune", None, 3),
        (5, "Air", None, 4),
    ],
    "dim_time": [hour_row(1, EVE), hour_row(2, START - 1), hour_row(3, START)],
    "fact_play": [
        (1, 1, EVE, 4, 1),
        (2, 1, START - 1, 1, 2),
        (3, 1, START, 1, 3),
        (4, 1, START + 1800, 4, 3),
        (5, 1, START + 3601, 2, None),
        (6, 2, START, 3, 3),
        (7, 2, START, None, 3),
        (8, 2, SUNDAY, 3, None),
    ],
    "fact_top": [
        (1, 1, JUNE_14, SHORT, "artist", 1, None, 3),
        (2, 1, JUNE_14, SHORT, "artist", 2, None, 2),
        (3, 1, JUNE_21, SHORT, "artist", 1, None, 4),
        (4, 1, JUNE_21, SHORT, "artist", 2, None, 3),
        (5, 1, JUNE_21, SHORT, "artist", 3, None, 3),
        (6, 1, JUNE_21, SHORT, "track", 1, 1),
        (7, 1, JUNE_21, SHORT, "track", 3, 5),
        (8, 2, JUNE_14, SHORT, "artist", 1, None, 1),
        (9, 2, JUNE_21, LONG, "track", 1, 2),
    ],
    "track_library": [(1, 1, True, None), (1, 5, True, RUN_AT), (2, 3, None, None)],
    "play_pages": [play_page(FETCHED_PLAYS, pages=3), play_page("{", page_no=3)],
    "top_pages": [
        top_page([track_entry("Duet", "Ana", "Bo", platform_id="d"), 7], "track")
    ],
    "library_pages": [
        build_saved_tracks_page([save(track_entry("Song", "Ana"))], run_at=WEEK_AGO),
        build_saved_tracks_page([save(track_entry("Air", "Cy"))]),
    ],
    "staged_plays": [
        staged_row(1, "ana", "SONG", uts=START),
        staged_row(2, "Bo", "New", uts=START + 7200),
        staged_row(3, "BO", "new", "Second", uts=START + 7200),
        staged_row(4, "Di", uts=START + 7201, listener=3),
    ],
}
NON_EMPTY_TOP_LISTS = {
    (1, JUNE_14, SHORT, "artist"): (2, 2, 0, 0, True),
    (1, JUNE_21, SHORT, "artist"): (3, 3, 0, 0, True),
    (1, JUNE_21, SHORT, "track"): (2, 3, 1, 0, False),
    (2, JUNE_14, SHORT, "artist"): (1, 1, 0, 0, True),
    (2, JUNE_21, LONG, "track"): (1, 1, 0, 0, True),
}
EXPECTED = {
    "computed_top_vs_plays": [
        (1, 1, 4, "Cy", None, None, None),
        (1, 2, 3, "Bo", 3, 1, 1),
        (1, 3, 3, "Bo", 3, 1, 0),
    ],
    "source_disagreement": [
        (1, 4, 1, "top_only", "Cy", None),
        (1, 3, 2, "both", "Bo", 1),
        (1, 3, 3, "both", "Bo", 1),
        (1, 1, None, "plays_only", "Ana", 1),
        (1, 2, None, "plays_only", "ANA", 1),
        (2, 1, None, "plays_only", "Ana", 2),
    ],
    "paired_window_comparison": [
        (1, SHORT, 1, None, 1, 1, None, "plays_only"),
        (1, SHORT, 2, None, 1, 2, None, "plays_only"),
        (1, SHORT, 3, 2, 1, 3, 1, "both"),
        (1, SHORT, 4, 1, None, None, None, "top_only"),
        (1, MEDIUM, 1, None, 2, 1, None, "plays_only"),
        (1, MEDIUM, 2, None, 1, 2, None, "plays_only"),
        (1, MEDIUM, 3, None, 1, 3, None, "plays_only"),
        (1, LONG, 1, None, 2, 1, None, "plays_only"),
        (1, LONG, 3, None, 2, 2, None, "plays_only"),
        (1, LONG, 2, None, 1, 3, None, "plays_only"),
        *(
            (2, time_range, 1, None, 2, 1, None, "plays_only")
            for time_range in (SHORT, MEDIUM, LONG)
        ),
    ],
    "top_tracks_vs_plays": [
        (1, 1, 1, "Song", "Ana", 1, 1, True),
        (1, 3, 5, "Air", "Cy", None, None, True),
    ],
    "ranked_never_played": [
        (1, SHORT, "artist", 1, "Cy", None),
        (1, SHORT, "track", 3, "Cy", "Air"),
        (2, LONG, "track", 1, "ANA", "song"),
    ],
    "ranking_agreement_history": [
        (1, JUNE_14, SHORT, 2, 2, 1, 1.0),
        (1, JUNE_21, SHORT, 2, 1, 0, 1.0),
        (2, JUNE_14, SHORT, 1, 1, 1, 0.0),
    ],
    "plays_covered_by_top": [
        (1, JUNE_14, 0, 0, 0, None),
        (1, JUNE_21, 0, 0, 0, None),
        (2, JUNE_14, 1, 1, 1, 1.0),
    ],
    "listened_never_saved": [
        (1, "bo", "tune", 2, START + 1800),
        (2, "ana", "song - live", 2, SUNDAY),
    ],
    "saved_never_played": [(1, 5, "Air", "Cy", RUN_AT, 0)],
    "library_changes": [
        (1, RUN_AT, "ana", "song", WEEK_AGO, "removed"),
        (1, RUN_AT, "cy", "air", WEEK_AGO, "added"),
    ],
    "top_list_evolution": [
        (1, SHORT, "artist", JUNE_21, 2, JUNE_14, None, 2, None, "dropped"),
        (1, SHORT, "artist", JUNE_21, 3, JUNE_14, 2, 1, -1, "down"),
        (1, SHORT, "artist", JUNE_21, 4, JUNE_14, 1, None, None, "new"),
    ],
    "top_list_tenure": [
        (1, SHORT, "artist", 2, JUNE_14, JUNE_14, 1, 2, False),
        (1, SHORT, "artist", 3, JUNE_14, JUNE_21, 2, 1, True),
        (1, SHORT, "artist", 4, JUNE_21, JUNE_21, 1, 1, True),
        (1, SHORT, "track", 1, JUNE_21, JUNE_21, 1, 1, True),
        (1, SHORT, "track", 5, JUNE_21, JUNE_21, 1, 3, True),
        (2, SHORT, "artist", 1, JUNE_14, JUNE_14, 1, 1, True),
        (2, LONG, "track", 2, JUNE_21, JUNE_21, 1, 1, True),
    ],
    "top_artist_per_month": [
        (1, 2025, 12, 3, "Bo", 1),
        (1, 2026, 6, 1, "Ana", 2),
        (2, 2026, 6, 1, "Ana", 1),
    ],
    "top_artist_by_time_slot": [
        (1, "hour", 0, 1, "Ana", 1),
        (1, "hour", 23, 1, "Ana", 1),
        (1, "weekday", 1, 1, "Ana", 1),
        (1, "weekday", 2, 3, "Bo", 2),
        (1, "month", 6, 1, "Ana", 2),
        (1, "month", 12, 3, "Bo", 1),
        *(
            (2, *slot, 1, "Ana", 1)
            for slot in [("hour", 0), ("weekday", 2), ("month", 6)]
        ),
    ],
    "top_tracks_per_year": [
        (1, 2025, 1, 4, "Tune", "Bo", 1),
        (1, 2026, 1, 1, "Song", "Ana", 2),
        (1, 2026, 2, 2, "song", "ANA", 1),
        (1, 2026, 3, 4, "Tune", "Bo", 1),
        (2, 2026, 1, 3, "Song - Live", "Ana", 2),
    ],
    "overall_artist_chart": [
        (1, "Ana", 4, 2, 1, 4 / 7),
        (3, "Bo", 2, 1, 2, 6 / 7),
        (2, "ANA", 1, 1, 3, 1.0),
    ],
    "weekly_rankings_from_plays": [
        *((1, date(2026, 1, day), 1, 3, 1) for day in (4, 11, 18, 25)),
        *((1, date(2026, 6, day), 1, 1, 2) for day in (7, 14, 21, 28)),
        *(
            (1, date(2026, 6, day), tied_id, tied_id, 1)
            for day in (7, 14, 21, 28)
            for tied_id in (2, 3)
        ),
        *(
            (2, date(2026, 6, day), 1, 1, n)
            for day, n in [(7, 1), (14, 1), (21, 2), (28, 2)]
        ),
    ],
    "yearly_artist_share": [
        (1, 2025, 3, "Bo", 1, 1.0, None),
        (1, 2026, 1, "Ana", 2, 0.5, 0.0),
        (1, 2026, 2, "ANA", 1, 0.25, 0.0),
        (1, 2026, 3, "Bo", 1, 0.25, 1.0),
        (2, 2026, 1, "Ana", 2, 1.0, None),
    ],
    "taste_drift_by_year": [(1, 2026, 1, 2, 0, 6**-0.5)],
    "artist_discovery_by_month": [
        (1, date(2025, 12, 1), 1, 1, 1, 1),
        (1, date(2026, 6, 1), 4, 1, 3, 2),
        (2, date(2026, 6, 1), 2, 1, 2, 1),
    ],
    "peak_listening_hour": [(1, 0, 2, 4, 0.5), (2, 0, 2, 2, 1.0)],
    "weekday_hour_profile": [
        (1, 1, 23, 1, 1, 0.25),
        (1, 2, 0, 2, 1, 0.5),
        (1, 2, 23, 1, 1, 0.25),
        (2, 2, 0, 2, 1, 1.0),
    ],
    "calendar_rollup": [
        ("day", "2025-12-31", 1, 1, 1),
        ("day", "2026-06-02", 1, 1, 1),
        ("day", "2026-06-03", 4, 2, 3),
        ("month", "2025-12", 1, 1, 1),
        ("month", "2026-06", 5, 2, 3),
        ("year", "2025", 1, 1, 1),
        ("year", "2026", 5, 2, 3),
        ("all", "all", 6, 2, 3),
    ],
    "listening_sessions": [
        (1, 1, EVE, EVE, 1, 1),
        (1, 2, START - 1, START + 1800, 3, 2),
        (1, 3, START + 3601, START + 3601, 1, 1),
        (2, 1, START, START, 2, 1),
        (2, 2, SUNDAY, SUNDAY, 1, 1),
    ],
    "listening_streaks_and_gaps": [
        (1, 3, 2, date(2026, 6, 2), 152, date(2026, 1, 1)),
        (2, 2, 1, date(2026, 6, 3), 10, date(2026, 6, 4)),
    ],
    "play_detail_export": [
        (1, 1, datetime(2025, 12, 31, 23), 2025, "Tune", None, "Bo", 23, 2, False),
        (
            2,
            1,
            datetime(2026, 6, 2, 23, 59, 59),
            2026,
            "Song",
            "First",
            "Ana",
            23,
            1,
            True,
        ),
        (3, 1, datetime(2026, 6, 3), 2026, "Song", "First", "Ana", 0, 2, True),
        (4, 1, datetime(2026, 6, 3, 0, 30), 2026, "Tune", None, "Bo", 0, 2, False),
        (
            5,
            1,
            datetime(2026, 6, 3, 1, 0, 1),
            2026,
            "song",
            None,
            "ANA",
            None,
            None,
            False,
        ),
        (6, 2, datetime(2026, 6, 3), 2026, "Song - Live", "", "Ana", 0, 2, False),
        (7, 2, datetime(2026, 6, 3), 2026, None, None, None, 0, 2, False),
        (
            8,
            2,
            datetime(2026, 6, 14),
            2026,
            "Song - Live",
            "",
            "Ana",
            None,
            None,
            False,
        ),
    ],
    "artist_identity_clusters": [
        *((artist_id, 1, 3, "Ana") for artist_id in (1, 2, 4)),
        (3, 3, 1, "Bo"),
    ],
    "track_identity_clusters": [
        *((track_id, 1, 2, 3) for track_id in (1, 2)),
        *(
            (track_id, track_id, 1, plays)
            for track_id, plays in [(3, 2), (4, 2), (5, 0)]
        ),
    ],
    "artist_case_survivors": [
        (1, "ana", "Ana", 4, 1, 1, "p"),
        (2, "ana", "ANA", 1, 2, 1, "p"),
    ],
    "play_repoint_after_fold": [(5, 2, 1, "moved")],
    "snapshot_repoint_after_fold": [(2, 2, 1, None, None), (9, None, None, 2, 1)],
    "case_fold_report": [
        ("dim_artist", 4, 1, 3),
        ("dim_track", 5, 1, 4),
        ("fact_play", 8, 0, 8),
        ("fact_top", 9, 0, 9),
        ("track_library", 3, 0, 3),
    ],
    "artist_alias_migration": [(1, "Ana", 2, 3, 5, 3, 5), (3, "Bo", 1, 1, 2, 2, 3)],
    "source_coverage": [
        ("artist", "both", 3, 1, 2),
        ("artist", "top_only", 1, 1, 0),
        ("track", "both", 2, 1, 1),
        ("track", "plays_only", 2, 0, 0),
        ("track", "top_only", 1, 0, 0),
    ],
    "version_suffix_report": [(3, "live", 1, 2, 2)],
    "snapshot_slot_audit": [
        (*list_key, *NON_EMPTY_TOP_LISTS.get(list_key, (0, 0, 0, 0, False)))
        for listener in (1, 2)
        for day in (JUNE_14, JUNE_21)
        for time_range in (SHORT, MEDIUM, LONG)
        for list_key in [
            (listener, day, time_range, "artist"),
            (listener, day, time_range, "track"),
        ]
    ],
    "attribute_overwrite_audit": [
        (1, "m", "m", 2, "intact"),
        (2, "", "m", 2, "lost"),
        (3, "x", "y", 1, "unsupported"),
    ],
    "raw_to_fact_reconciliation": [
        (1, date(2025, 12, 1), 0, 0, 1, 0),
        (1, date(2026, 6, 1), 1, 2, 3, 1),
    ],
    "play_run_completeness": [(1, "incremental", RUN_AT, 2, 1, 3, 2, 2, False)],
    "weekly_run_completeness": [
        (1, WEEK_AGO, 0, 1, 1, True, False),
        (1, RUN_AT, 1, 1, 1, True, False),
    ],
    "raw_schema_drift": [
        (path, json_type, 4, 1.0, RUN_AT, RUN_AT)
        for json_type, paths in [
            ("object", "artist album date"),
            ("string", "name mbid artist.#text artist.mbid album.#text date.uts"),
        ]
        for path in paths.split()
    ],
    "title_dedupe_losses": [
        (play_page([])["object_key"], 2, 1, START + 9000, "Song", "Ana", "Bo")
    ],
    "guest_artist_credits": [("ana", 1, 0, 1), ("bo", 0, 1, 1)],
    "high_water_plan": [
        (1, START + 3601, START + 3602, 2, 1, "load", False),
        (2, SUNDAY, SUNDAY + 1, 0, 0, "skip", False),
        (3, None, None, 1, 0, "needs_backfill", False),
    ],
    "run_by_run_catch_up": [(1, RUN_AT, START + 3601, 2, 1, START + 7200, "loaded")],
    "play_key_lookup": [
        (1, 1, 1, 3, "resolved"),
        (2, 3, None, None, "no_track"),
        (3, 3, None, None, "no_track"),
        (4, None, None, None, "no_artist"),
    ],
    "daily_load_from_cleaned": [(1, 3, 1, 6, 1)],
    "stream_pages_to_fact": [
        (1, START + 5, "ana", "song"),
        (1, START + 9000, "ana", "song"),
        (1, START + 9000, "bo", "song"),
    ],
    "stream_track_catalogue": [
        ("ana", "song", "SONG", None, None, START),
        ("bo", "new", "New", "Second", None, START + 7200),
        ("di", "song", "Song", None, None, START + 7201),
    ],
    "stream_hourly_plays": [
        (datetime(2026, 6, 3, 0), 1, 1),
        (datetime(2026, 6, 3, 2), 2, 2),
    ],
    "stream_short_term_chart": [
        (date(2026, 5, day), rank, artist, 1)
        for day in (10, 17, 24, 31)
        for rank, artist in enumerate(["ana", "bo", "di"], 1)
    ],
    "stream_current_top_lists": [
        (1, SHORT, "track", 1, RUN_AT.date(), "Duet", "d"),
        (1, SHORT, "track", 2, RUN_AT.date(), None, None),
    ],
}


def to_row_multiset(rows) -> Counter:
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all queries concurrently, since single-threaded planning dominates their runtime."""
    location = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    queries = catalog.discover_queries()

    def run_query(name):
        return queries[name](spark, location).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert to_row_multiset(results[name].result()) == to_row_multiset(EXPECTED[name])

"""Tests for state persisted between loads: completed runs, libraries, quarantine and aliases."""

from datetime import timedelta

import pytest

from playledger.functions.utc import to_uts, utc_now
from playledger.plans.cleaning.landing import run_landing
from playledger.plans.loading.daily import run_daily_load
from playledger.plans.loading.handover import run_play_staging
from playledger.plans.loading.new_runs import run_daily_new_runs, run_weekly_new_runs
from playledger.plans.loading.staged import run_staged_load
from playledger.plans.loading.weekly import run_weekly_load
from playledger.plans.maintenance.aliases import run_alias_fold
from playledger.plans.maintenance.broken_plays import run_future_quarantine
from playledger.plans.quality.gates import run_plays_gate
from playledger.sources.schemas import (
    ARTIST_ALIASES,
    DIM_ARTIST,
    FACT_TOP,
    TRACK_LIBRARY,
)
from playledger.streaming.catalogue import run_catalogue_stream
from playledger.streaming.pages_to_fact import run_pages_stream
from tests.support.builders import (
    NOON,
    RUN_AT,
    artist_entry,
    files_under,
    hour_row,
    build_saved_tracks_page,
    play,
    play_page,
    save,
    top_page,
    track_entry,
)
from tests.support.results import published, read_published_plays, rows

NEXT_DAY = RUN_AT + timedelta(1)


@pytest.fixture
def warehouse(place):
    """Create a warehouse with two listeners whose high-water marks are at noon."""
    return place(
        dim_artist=[(1, "Ana")],
        dim_track=[(1, "Song", None, 1)],
        dim_time=[hour_row(1, NOON)],
        fact_play=[(1, 1, NOON, 1, 1), (2, 2, NOON, 1, 1)],
    )


def test_failed_page_blocks_listener_until_run_is_complete(
    spark, place, blank, warehouse
):
    raw, cleaned = blank(), blank()

    def land_and_load(*pages):
        run_landing(spark, place(play_pages=pages), raw)
        return run_daily_new_runs(spark, raw, cleaned, warehouse)

    # The API error response is synthetic.
    first_report = land_and_load(
        play_page(play(NOON + 2), pages=2),
        play_page('{"error": 29}', page_no=2),
        play_page(play(NOON + 9), run_at=NEXT_DAY),
        play_page(play(NOON + 5), listener=2),
        play_page(play(NOON + 4), listener=2, run_at=NEXT_DAY),
        play_page(play(NOON), listener=3),
    )
    assert rows(first_report.rows) == [
        (1, RUN_AT, "failed", 1, 0, NOON),
        (1, NEXT_DAY, "held", 0, 0, NOON),
        (2, RUN_AT, "loaded", 0, 1, NOON + 5),
        (2, NEXT_DAY, "skipped", 0, 0, NOON + 5),
        (3, RUN_AT, "needs_backfill", 0, 0, None),
    ]
    assert first_report.failures == {"failed_runs": 1}
    assert rows(first_report.details["failed_runs"]) == [(1, RUN_AT, 1, 1, 2)]
    assert not run_daily_new_runs(spark, raw, cleaned, warehouse).published

    retry_report = land_and_load(
        play_page(play(NOON + 1), page_no=2, pages=2) | {"object_key": "fetched again"}
    )
    assert retry_report.status == "published" and rows(retry_report.rows) == [
        (1, RUN_AT, "loaded", 1, 2, NOON + 2),
        (1, NEXT_DAY, "loaded", 0, 1, NOON + 9),
        (3, RUN_AT, "needs_backfill", 0, 0, None),
    ]
    assert [row[1] - NOON for row in read_published_plays(spark, warehouse)] == [
        0,
        1,
        2,
        9,
        0,
        5,
    ]


def test_late_snapshot_does_not_overwrite_newer_library(spark, place, blank, warehouse):
    newer_pages = [
        build_saved_tracks_page([save(track_entry("Song", "Ana"))] * 2, run_at=NEXT_DAY)
    ]
    top_pages = [top_page([artist_entry("Bo")])]
    cleaned = blank()
    combined_raw = place(
        library_pages=[*newer_pages, build_saved_tracks_page([])], top_pages=top_pages
    )
    first_report = run_weekly_new_runs(
        spark, place(library_pages=newer_pages), cleaned, warehouse
    )
    second_report = run_weekly_new_runs(spark, combined_raw, cleaned, warehouse)
    assert rows(first_report.rows) == [(1, NEXT_DAY, 0, 0, 2, NEXT_DAY, 1)]
    assert rows(second_report.rows) == [(1, RUN_AT, 1, 0, 0, NEXT_DAY, 1)]

    files_before = files_under(cleaned), files_under(warehouse)
    assert (
        run_weekly_new_runs(spark, combined_raw, cleaned, warehouse).status == "skipped"
    )
    assert (files_under(cleaned), files_under(warehouse)) == files_before


def test_pages_are_staged_loaded_and_checked_in_separate_steps(
    spark, place, blank, warehouse
):
    pages = [
        play_page([play(NOON + 1), play(NOON + 2)]),
        play_page(play(NOON + 3), run_at=NEXT_DAY),
    ]
    staged = blank()
    report = run_play_staging(
        spark, place(play_pages=[*pages, play_page("{", page_no=2)]), staged
    )
    assert [uts - NOON for _, uts in rows(report.rows, "stage_id", "played_uts")] == [
        2,
        1,
        3,
    ]
    assert report.figures == {"unreadable_pages": 1}
    assert run_staged_load(spark, staged, warehouse).rows.count() == 3
    assert run_plays_gate(spark, staged, warehouse).status == "done"


def test_staging_feeds_stream_in_call_order(spark, place, blank):
    staged, landing = blank(), blank()
    for plays in (
        [play(NOON + 1, "Other"), play(NOON, "song")],
        [play(NOON + 2, "SONG")],
    ):
        run_play_staging(
            spark, place(play_pages=[play_page(plays)]), staged, landing=landing
        )
    catalogue_df = run_catalogue_stream(spark, landing, blank()).rows
    assert rows(catalogue_df, "track_name") == [("Other",), ("song",)]


def test_loads_do_not_reinsert_quarantined_plays(spark, place, blank, warehouse):
    future_play = play(to_uts(utc_now() + timedelta(400)))
    pages = [play_page(future_play), play_page(play(NOON + 1), run_at=NEXT_DAY)]
    run_daily_load(spark, place(play_pages=pages[:1]), blank(), warehouse)
    assert run_future_quarantine(spark, warehouse).status == "published"

    assert (
        run_daily_load(spark, place(play_pages=pages), blank(), warehouse).status
        == "published"
    )
    run_pages_stream(
        spark, place(play_pages=[play_page([future_play, play(NOON + 2)])]), warehouse
    )
    assert [row[1] - NOON for row in read_published_plays(spark, warehouse)] == [
        0,
        1,
        2,
        0,
    ]


def test_loads_do_not_recreate_merged_artists(spark, place, blank):
    warehouse = place(
        dim_artist=[
            (1, "Ана", "m"),
            (2, "Ana", "m", "p"),
            (3, "Anna", "", "p"),
            (4, "Bo", ""),
        ],
        dim_track=[(1, "song", None, 1), (2, "Song", None, 2)],
        fact_play=[(1, 1, NOON, 1), (2, 1, NOON, 2), (3, 1, NOON - 1, 2)],
    )
    for duplicate_count in (1, 0):
        report = run_alias_fold(spark, warehouse)
        assert rows(report.rows) == [(2, "Ana", 3, 1, 2), (4, "Bo", 1, 0, 0)]
        assert ("fact_play", 2 + duplicate_count, duplicate_count, 2) in rows(
            report.details["totals"]
        )
    aliases = published(spark, warehouse, ARTIST_ALIASES)
    assert aliases == [("ana", "Ana"), ("anna", "Ana"), ("bo", "Bo"), ("ана", "Ana")]

    raw = place(
        play_pages=[play_page(play(NOON + 1, artist="АНА"))],
        top_pages=[top_page([artist_entry("Anna")])],
        library_pages=[build_saved_tracks_page([save(track_entry("SONG", "anna"))])],
    )
    run_daily_load(spark, raw, blank(), warehouse)
    assert rows(run_weekly_load(spark, raw, blank(), warehouse).details["rows"]) == [
        (1, 0, 1)
    ]
    assert published(spark, warehouse, DIM_ARTIST, "artist_id") == [(2,), (4,)]
    assert read_published_plays(spark, warehouse)[-1] == (1, NOON + 1, "ana", "song")
    assert published(spark, warehouse, FACT_TOP, "artist_id") == [(2,)]
    assert published(spark, warehouse, TRACK_LIBRARY, "track_id") == [(2,)]

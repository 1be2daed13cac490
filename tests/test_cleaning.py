"""Tests for cleaning raw pages into rows. Malformed bodies are synthetic test data."""

import json
from datetime import datetime, timedelta

import pytest

from playledger.plans.cleaning.all_pages import run_cleaning
from playledger.plans.cleaning.platform import (
    clean_top_pages,
    library_pages_cleaning,
    top_pages_cleaning,
)
from playledger.plans.cleaning.plays import (
    clean_play_pages,
    play_pages_cleaning,
    run_item_accounting,
)
from playledger.sources.schemas import (
    CLEANED_PLAYS,
    DROPPED_ITEMS,
    PLAY_REJECTS,
    TOP_ARTISTS,
    TOP_REJECTS,
    TOP_TRACKS,
)
from playledger.sources.store import Draft
from tests.support.builders import (
    RUN_AT,
    artist_entry,
    build_saved_tracks_page,
    play,
    play_page,
    save,
    top_page,
    track_entry,
)
from tests.support.results import published, rows


@pytest.fixture
def cleaned(spark, place):
    return lambda *pages: play_pages_cleaning(spark, place(play_pages=pages))


def test_parses_single_object_as_one_element_list(cleaned):
    assert rows(cleaned(play_page(play(5))), "item_pos", "played_uts") == [(1, 5)]


def test_drops_now_playing_item_without_shifting_positions(cleaned):
    page = play_page([play(None), play(6), play(5)])
    assert rows(cleaned(page), "item_pos", "played_uts") == [(2, 6), (3, 5)]


def test_page_without_plays_returns_empty_result_with_full_schema(cleaned):
    empty_df = cleaned(play_page([play(None)]))
    assert empty_df.isEmpty()
    assert empty_df.dtypes == cleaned(play_page([play(5)])).dtypes


def test_deduplication_within_run_keeps_lowest_page_number(cleaned):
    pages = [
        play_page([play(5, artist=f"Page {page_no}")], page_no=page_no)
        for page_no in (10, 9)
    ]
    assert rows(cleaned(*pages), "artist_name") == [("Page 9",)]


def test_different_timestamps_spellings_and_runs_are_not_duplicates(cleaned):
    first_run = play_page(
        [play(5), play(6), play(5, "SONG"), play(5, "Song "), play(5)]
    )
    next_run = play_page([play(5)], run_at=RUN_AT + timedelta(1))
    assert cleaned(first_run, next_run).count() == 5


def test_missing_string_fields_default_to_empty(cleaned):
    string_columns = ("track_name", "artist_name", "album", "track_mbid", "artist_mbid")
    assert rows(cleaned(play_page([{"date": {"uts": "5"}}])), *string_columns) == [
        ("",) * 5
    ]


def test_parses_timestamp_as_utc_regardless_of_session_time_zone(strained_spark, place):
    plays_df = play_pages_cleaning(
        strained_spark, place(play_pages=[play_page([play(1603188238)])])
    )
    assert rows(plays_df, "played_at") == [(datetime(2020, 10, 20, 10, 3, 58),)]


def test_timestamp_must_be_one_to_ten_ascii_digits(cleaned):
    timestamps = [
        "",
        " 5",
        "5\n",
        "-5",
        "5.0",
        "５",
        "12345678901",
        "9999999999",
        "007",
    ]
    page = play_page([play(uts) for uts in timestamps])
    assert rows(cleaned(page), "played_uts") == [(7,), (9999999999,)]


def test_malformed_item_does_not_invalidate_page(cleaned):
    page = play_page(
        [play(1), "text", [play(2)], 7, play(3) | {"artist": "flat"}, play(4)]
    )
    assert rows(cleaned(page), "item_pos", "artist_name") == [
        (1, "Ana"),
        (5, ""),
        (6, "Ana"),
    ]


def test_writes_invalid_json_bodies_to_rejects_in_full(spark, place, blank):
    valid = play_page([play(2), play(1)])["body"]
    bodies = [
        valid[:-1],
        valid[:150],
        f"{valid} x",
        valid * 2,
        valid.replace('"', "'"),
        "",
        "{}",
    ]
    bodies += [
        f'{valid},"x":1',
        f'{valid}],"x":[1',
        f'{valid},"ended":true}}',
        f"{valid},{valid}",
    ]
    pages = [play_page(body, page_no=page_no) for page_no, body in enumerate(bodies)]
    txn = Draft(spark, blank())
    clean_play_pages(place(play_pages=pages), txn)
    assert txn.read(CLEANED_PLAYS).isEmpty()
    assert rows(txn.read(PLAY_REJECTS), "content") == sorted((body,) for body in bodies)


def test_tolerates_duplicate_json_keys_in_single_objects_and_lists(cleaned):
    bodies = [play_page(items)["body"] for items in (play(1), [play(2)])]
    duplicate_key_bodies = (
        body.replace('"name"', '"url": "a", "url": "b", "name"') for body in bodies
    )
    pages = (
        play_page(body, page_no=page_no)
        for page_no, body in enumerate(duplicate_key_bodies)
    )
    assert rows(cleaned(*pages), "played_uts", "artist_name") == [
        (1, "Ana"),
        (2, "Ana"),
    ]


def test_non_object_entry_produces_row_with_null_fields(spark, place):
    entries = [artist_entry("Ana"), "text", 7, None, [], artist_entry("Bo")]
    location = place(
        top_pages=[top_page(entries)],
        library_pages=[build_saved_tracks_page([7, save("text")])],
    )
    top_rows = rows(top_pages_cleaning(spark, location), "list_pos", "artist_name")
    assert top_rows == [(1, "Ana"), (2, None), (3, None), (5, None), (6, "Bo")]
    assert rows(library_pages_cleaning(spark, location), "item_pos", "track_name") == [
        (2, None)
    ]


def test_rerun_overwrites_cleaned_plays(spark, place, blank):
    location = blank()
    for uts in (1, 2):
        report = run_cleaning(
            spark, place(play_pages=[play_page([play(uts)])]), location
        )
    assert published(spark, location, CLEANED_PLAYS, "played_uts") == [(2,)]
    assert rows(report.rows.where("row_count > 0")) == [("cleaned_plays", 1)]


def test_every_dropped_item_is_written_with_its_reason(spark, place, blank):
    pages = [
        play_page([play(None), play("soon"), play(5), play(5)]),
        play_page("{", page_no=2),
    ]
    location = blank()
    report = run_item_accounting(spark, place(play_pages=pages), location)
    assert rows(report.rows, "pages", "items", "kept") == [(2, 4, 1)]
    dropped = published(spark, location, DROPPED_ITEMS, "item_pos", "reason", "content")
    assert [row[:2] for row in dropped] == [
        (0, "unreadable_page"),
        (1, "undated"),
        (2, "bad_instant"),
        (4, "duplicate"),
    ]
    assert json.loads(dropped[2][2])["date"] == {"uts": "soon"}


def test_rank_counts_null_elements_and_track_uses_first_artist(spark, place):
    entries = [None, track_entry("Duet", "Ana", "Bo"), track_entry("Nobody's")]
    top_df = top_pages_cleaning(spark, place(top_pages=[top_page(entries, "track")]))
    assert rows(top_df, "list_pos", "artist_name") == [(2, "Ana"), (3, None)]


def test_splits_top_lists_by_kind_and_records_rejects(spark, place, blank):
    tracks_page = top_page([track_entry("Song", "Ana"), track_entry("Song")], "track")
    artists_page = top_page([artist_entry("Bo"), None, artist_entry(None)])
    txn = Draft(spark, blank())
    clean_top_pages(place(top_pages=[tracks_page, artists_page]), txn)
    assert rows(txn.read(TOP_TRACKS), "artist_name") == [(None,), ("Ana",)]
    assert rows(txn.read(TOP_ARTISTS), "artist_name") == [(None,), ("Bo",)]
    reasons = rows(txn.read(TOP_REJECTS), "reason")
    assert reasons == [("no_artist",), ("no_name",), ("null_element",)]


def test_added_at_requires_strict_utc_format(strained_spark, place):
    timestamps = [
        "2025-01-31T08:15:00Z",
        "2025-01-31T08:15:00+01:00",
        "2025-02-30T08:15:00Z",
        "",
        None,
    ]
    page = build_saved_tracks_page(
        [save(track_entry("Song", "Ana"), added_at) for added_at in timestamps]
    )
    library_df = library_pages_cleaning(strained_spark, place(library_pages=[page]))
    assert rows(library_df, "added_at") == [(None,)] * 4 + [
        (datetime(2025, 1, 31, 8, 15),)
    ]

"""Tests for the weekly load's output tables and reports."""

from datetime import date, datetime, timedelta

import pytest

from playledger.plans.loading.library import run_library_mirror
from playledger.plans.loading.restart_drills import SimulatedLoadFailure, stop_load
from playledger.plans.loading.weekly import run_weekly_load, run_weekly_resume
from playledger.plans.quality.gates import run_integrity_gate
from playledger.sources.schemas import (
    DIM_ARTIST,
    DIM_TRACK,
    FACT_TOP,
    TRACK_LIBRARY,
    WAREHOUSE_TABLES,
)
from playledger.sources.store import Tables
from tests.support.builders import (
    RUN_AT,
    artist_entry,
    build_saved_tracks_page,
    save,
    top_page,
    track_entry,
)
from tests.support.results import published, rows

OLD_TIMESTAMP = datetime(2020, 1, 1)


@pytest.fixture
def warehouse(place):
    """Create a warehouse with three listeners who each saved the same track."""
    return place(
        dim_artist=[(1, "Ana")],
        dim_track=[(1, "Old", None, 1)],
        track_library=[(listener, 1, True, OLD_TIMESTAMP) for listener in (1, 2, 3)],
    )


def slots(spark, warehouse):
    tables = Tables(spark, warehouse)
    tracks_df = tables.read(DIM_TRACK).select("track_id", "track_name")
    joined_df = tables.read(FACT_TOP).join(tracks_df, "track_id", "left")
    joined_df = joined_df.join(tables.read(DIM_ARTIST), "artist_id", "left")
    return rows(joined_df, "snapshot_date", "list_pos", "artist_name", "track_name")


def marks(spark, warehouse):
    tables = Tables(spark, warehouse)
    joined_df = tables.read(TRACK_LIBRARY).join(tables.read(DIM_TRACK), "track_id")
    return rows(joined_df, "listener_id", "track_name", "in_library", "added_at")


def read_warehouse_tables(spark, warehouse):
    return [published(spark, warehouse, table) for table in WAREHOUSE_TABLES]


def test_second_run_on_same_day_only_fills_missing_slots(spark, place, blank):
    snapshot_date = RUN_AT.date()
    warehouse = place(fact_top=[(1, 1, snapshot_date, "short_term", "artist", 1)])
    second_run_entries = [artist_entry(name) for name in "XYZ"]
    pages = [
        top_page([artist_entry("A"), None, artist_entry("C")]),
        top_page(second_run_entries, run_at=RUN_AT + timedelta(hours=1)),
    ]
    report = run_weekly_load(spark, place(top_pages=pages), blank(), warehouse)
    assert [slot[1:3] for slot in slots(spark, warehouse)] == [
        (1, None),
        (2, "Y"),
        (3, "C"),
    ]
    assert (report.published, report.failures) == (True, {"null_reference": 1})


def test_failed_load_resumes_from_cleaned_tables(spark, place, blank, warehouse):
    collected_on = date(2026, 6, 29)
    raw = place(
        top_pages=[top_page([track_entry("New", "Bo")], "track", on=collected_on)],
        library_pages=[build_saved_tracks_page([save(track_entry("NEW", "BO"), None)])],
    )
    cleaned = blank()
    initial_state = read_warehouse_tables(spark, warehouse)
    with pytest.raises(SimulatedLoadFailure):
        run_weekly_load(spark, raw, cleaned, warehouse, audit=stop_load)
    assert read_warehouse_tables(spark, warehouse) == initial_state

    assert run_weekly_resume(spark, cleaned, warehouse).status == "published"
    assert slots(spark, warehouse) == [(collected_on, 1, None, "New")]
    assert marks(spark, warehouse)[:2] == [
        (1, "New", True, None),
        (1, "Old", False, None),
    ]
    assert run_integrity_gate(spark, warehouse).status == "done"

    loaded_state = read_warehouse_tables(spark, warehouse)
    assert run_weekly_resume(spark, cleaned, warehouse).rows.isEmpty()
    assert read_warehouse_tables(spark, warehouse) == loaded_state


def test_library_flags_match_latest_complete_snapshot(spark, place, blank, warehouse):
    duplicate_saves = [
        save(track_entry("New", "Bo")),
        save(track_entry("NEW", "Bo"), "2024-05-06T07:08:09Z"),
    ]
    pages = [
        build_saved_tracks_page(
            [save(track_entry("Old", "Ana"))], run_at=RUN_AT - timedelta(7)
        ),
        build_saved_tracks_page(duplicate_saves),
        build_saved_tracks_page(
            [save(track_entry("Part", "Bo"))], total=2, run_at=RUN_AT + timedelta(7)
        ),
        build_saved_tracks_page([], listener=2),
        build_saved_tracks_page([], total=1, listener=3),
    ]
    run_library_mirror(spark, place(library_pages=pages), blank(), warehouse)
    assert marks(spark, warehouse) == [
        (1, "New", True, datetime(2024, 5, 6, 7, 8, 9)),
        (1, "Old", False, None),
        (2, "Old", False, None),
        (3, "Old", True, OLD_TIMESTAMP),
    ]

"""Tests for the output and run reports of play loads. Malformed payloads are synthetic."""

import logging
from datetime import timedelta

import pytest

from playledger.functions.utc import to_uts, utc_now
from playledger.plans.loading.backfill import run_backfill, run_late_recovery
from playledger.plans.loading.daily import NEEDS_BACKFILL, run_daily_load
from playledger.plans.loading.monthly_counts import (
    MONTHLY_COUNTS,
    rebuild_monthly_counts,
)
from playledger.plans.loading.restart_drills import (
    SimulatedLoadFailure,
    daily_load_restart,
    stop_load,
)
from playledger.plans.loading.staged import (
    run_insert_ignore,
    run_monthly_refresh,
    run_staged_load,
)
from playledger.plans.marks import get_high_watermarks
from playledger.plans.quality.gates import run_integrity_gate
from playledger.plans.runs import RunFailed, clone_warehouse
from playledger.sources.schemas import (
    CLEANED_HISTORY,
    CLEANED_PLAYS,
    DIM_ARTIST,
    DIM_TRACK,
    FACT_PLAY,
    PLAY_REJECTS,
)
from playledger.sources.store import Draft, Tables
from tests.support.builders import (
    NOON,
    RUN_AT,
    files_under,
    hour_row,
    play,
    play_page,
    staged_row,
)
from tests.support.results import published, read_published_plays, rows

STORED_PLAY = (1, NOON, "ana", "song")


@pytest.fixture
def warehouse(place):
    """Create a warehouse with one listener whose high watermark is noon."""
    return place(
        dim_artist=[(1, "Ana", "")],
        dim_track=[(1, "Song", None, 1)],
        dim_time=[hour_row(1, NOON)],
        fact_play=[(1, 1, NOON, 1, 1)],
    )


def test_daily_load_appends_plays_after_watermark(spark, place, blank, warehouse):
    items = [
        play(NOON + 3600, artist="Bo"),
        play(NOON + 1, "SONG", "ANA", "First", "m"),
    ]
    pages = [
        play_page([*items, play(NOON, "At the mark"), play(NOON - 1, "Late")]),
        play_page("{", page_no=2),
        play_page([play(NOON + 2)], kind="backfill"),
        play_page([play(NOON + 3)], listener=2),
    ]
    cleaned = blank()

    report = run_daily_load(spark, place(play_pages=pages), cleaned, warehouse)

    assert report.status == "published" and rows(report.details["needs_backfill"]) == [
        (2,)
    ]
    assert report.figures == {"needs_backfill": 1, "unreadable_pages": 1}
    new_plays = [(1, NOON + 1, "ana", "song"), (1, NOON + 3600, "bo", "song")]
    assert read_published_plays(spark, warehouse) == [STORED_PLAY, *new_plays]
    assert published(spark, warehouse, DIM_ARTIST)[0] == (1, "Ana", "m", None)
    assert published(spark, warehouse, DIM_TRACK)[0] == (1, "Song", "First", 1, None)
    assert published(spark, cleaned, CLEANED_PLAYS, "played_uts") == [
        (NOON + 1,),
        (NOON + 3600,),
    ]
    assert published(spark, cleaned, PLAY_REJECTS, "content") == [("{",)]
    assert published(spark, cleaned, NEEDS_BACKFILL) == [(2,)]
    assert run_integrity_gate(spark, warehouse).status == "done"


def test_daily_load_is_atomic_and_idempotent(spark, place, blank, warehouse):
    locations = (
        place(play_pages=[play_page([play(NOON + 1, artist="Bo")])]),
        blank(),
        warehouse,
    )
    with pytest.raises(SimulatedLoadFailure):
        run_daily_load(spark, *locations, audit=stop_load)
    assert read_published_plays(spark, warehouse) == [STORED_PLAY]
    assert published(spark, warehouse, DIM_ARTIST, "artist_name") == [("Ana",)]

    assert run_daily_load(spark, *locations).status == "published"
    files_before = [files_under(location) for location in locations]
    assert run_daily_load(spark, *locations).status == "skipped"
    assert [files_under(location) for location in locations] == files_before
    assert read_published_plays(spark, warehouse) == [
        STORED_PLAY,
        (1, NOON + 1, "bo", "song"),
    ]


def test_failed_checks_fail_run_without_rollback(spark, place, blank, warehouse):
    future_uts = to_uts(utc_now() + timedelta(1))
    report = run_daily_load(
        spark, place(play_pages=[play_page(play(future_uts))]), blank(), warehouse
    )
    with pytest.raises(RunFailed, match="future_play = 1"):
        report.raise_if_failed()
    assert read_published_plays(spark, warehouse) == [
        STORED_PLAY,
        (1, future_uts, "ana", "song"),
    ]


def test_daily_load_requires_backfill_for_empty_warehouse(spark, place, blank):
    report = run_daily_load(
        spark, place(play_pages=[play_page(play(NOON))]), blank(), blank()
    )
    assert (report.published, report.failures) == (False, {"needs_backfill": 1})


def test_skipped_run_reports_all_listeners_needing_backfill(
    spark, place, blank, warehouse
):
    pages = [play_page(play(NOON), listener) for listener in range(1, 32)]
    report = run_daily_load(spark, place(play_pages=pages), blank(), warehouse)
    assert (report.status, report.figures["needs_backfill"]) == ("skipped", 30)
    assert rows(report.details["needs_backfill"]) == [
        (listener,) for listener in range(2, 32)
    ]


def test_since_filter_excludes_earlier_runs(spark, place, blank, warehouse):
    pages = [
        play_page(play(NOON + 1), run_at=RUN_AT - timedelta(1)),
        play_page(play(NOON + 2)),
    ]
    report = run_daily_load(
        spark, place(play_pages=pages), blank(), warehouse, since=RUN_AT
    )
    assert rows(report.rows, "played_uts") == [(NOON + 2,)]


def test_watermarks_skip_summarized_folders_until_overwrite(spark, place, warehouse):
    run_staged_load(
        spark, place(staged_plays=[staged_row(1, "Ana", uts=NOON + 5)]), warehouse
    )
    txn = Draft(spark, warehouse)
    watermarks_df = get_high_watermarks(txn)
    assert rows(watermarks_df) == [(1, NOON + 5)]
    assert not any(
        path.endswith("/fact_play.parquet") for path in watermarks_df.inputFiles()
    )

    txn.overwrite(
        FACT_PLAY, Tables(spark, place(fact_play=[(1, 1, 17)])).read(FACT_PLAY)
    )
    assert rows(get_high_watermarks(txn)) == [(1, 17)]


def test_backfill_populates_empty_warehouse_idempotently(spark, place, blank):
    items = [play(NOON + 3600, artist="Bo"), play(NOON + 1, artist="ANA"), play(NOON)]
    raw = place(play_pages=[play_page(items, kind="backfill")])
    cleaned, warehouse = blank(), blank()
    first_report = run_backfill(spark, raw, cleaned, warehouse)
    rerun_report = run_backfill(spark, raw, cleaned, warehouse)
    assert (first_report.rows.count(), rerun_report.rows.count()) == (3, 0)
    assert rerun_report.figures == {
        "artists_seen": 2,
        "tracks_seen": 2,
        "hours_seen": 2,
        "fact_rows": 3,
    }
    assert published(spark, warehouse, DIM_ARTIST, "artist_name") == [("ANA",), ("Bo",)]
    assert published(spark, cleaned, CLEANED_HISTORY, "cal_hour") == [
        (12,),
        (12,),
        (13,),
    ]
    assert run_integrity_gate(spark, warehouse).status == "done"


def test_backfill_does_not_update_existing_rows(spark, place, blank, warehouse):
    page = play_page([play(NOON - 1, album="First", mbid="m")], kind="backfill")
    run_backfill(spark, place(play_pages=[page]), blank(), warehouse)
    assert published(spark, warehouse, DIM_ARTIST) == [(1, "Ana", "", None)]
    assert published(spark, warehouse, DIM_TRACK) == [(1, "Song", None, 1, None)]


def test_late_recovery_is_idempotent_and_preserves_watermark(spark, place, warehouse):
    items = [
        play(NOON + 1),
        play(NOON, "SONG"),
        play(NOON, "SONG", "Bo"),
        play(NOON - 9),
    ]
    raw = place(play_pages=[play_page(items)])
    assert [
        run_late_recovery(spark, raw, warehouse).rows.count() for _ in range(2)
    ] == [2, 0]
    expected = [(1, NOON - 9, "ana", "song"), STORED_PLAY, (1, NOON, "bo", "song")]
    assert read_published_plays(spark, warehouse) == expected


def test_insert_ignore_appends_only_new_rows_and_is_idempotent(spark, awkward):
    clone = clone_warehouse(spark, awkward)
    inserted_counts = [
        run_insert_ignore(spark, awkward, clone)
        .rows.where("outcome = 'inserted'")
        .count()
        for _ in range(2)
    ]
    before = published(spark, awkward, FACT_PLAY)
    after = published(spark, clone, FACT_PLAY)
    assert inserted_counts == [len(after) - len(before), 0]
    assert after[: len(before)] == before
    assert len({row[0] for row in after}) == len(after)
    assert all(None not in row for row in after[len(before) :])


def test_incremental_monthly_counts_match_full_rebuild(spark, awkward, place):
    clone = clone_warehouse(spark, awkward)
    run_monthly_refresh(spark, place(), clone)
    run_staged_load(spark, awkward, clone)
    for _ in range(2):
        run_monthly_refresh(spark, awkward, clone)
    txn = Draft(spark, clone)
    rebuild_monthly_counts(txn)
    assert published(spark, clone, MONTHLY_COUNTS) == rows(txn.read(MONTHLY_COUNTS))


def test_daily_load_restart_logs_rerun_as_skipped(spark, awkward, caplog):
    with caplog.at_level(logging.INFO, logger="playledger"):
        daily_load_restart(spark, awkward)
    assert [record.args[1]["status"] for record in caplog.records] == [
        "published",
        "skipped",
    ]

"""Tests for the raw zone and JSON file ingestion. Malformed payloads are synthetic."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from playledger.functions.utc import to_uts
from playledger.plans.cleaning.landing import ACCOUNTS, run_landing, run_object_landing
from playledger.plans.loading.bootstrap import run_set_up
from playledger.sources import objects
from playledger.sources.raw_area import read_pages, read_run
from playledger.sources.schemas import LIBRARY_PAGES, PLAY_PAGES, TOP_PAGES
from tests.support.builders import RUN_AT, play_page, write_file
from tests.support.results import published, rows

FETCHED_AT = datetime(2026, 6, 29, 8)

UNRECOGNIZED_KEYS = [
    "plays/stranger/backfill/page_0001.json",
    "plays/other.json",
    "plays/incremental/20260230T030000/page_0001.json",
]


def put_object(
    bucket: Path, key: str, body: str = "{}", mtime: datetime = FETCHED_AT
) -> None:
    path = bucket / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body.encode())
    os.utime(path, (to_uts(mtime), to_uts(mtime)))


def test_landing_never_overwrites_objects_even_in_warehouse_location(
    spark, place, blank
):
    raw = blank()
    run_set_up(spark, raw)
    run_landing(spark, place(play_pages=[play_page("first {\r\n")]), raw)
    run_landing(
        spark, place(play_pages=[play_page("second"), play_page("é", page_no=2)]), raw
    )
    assert published(spark, raw, PLAY_PAGES, "page_no", "body") == [
        (1, "first {\r\n"),
        (2, "é"),
    ]


def test_reads_prune_run_date_partitions(strained_spark, place, blank):
    run_times = [
        RUN_AT - timedelta(1),
        RUN_AT - timedelta(hours=1),
        RUN_AT,
        RUN_AT + timedelta(1),
    ]
    pages = [
        play_page("{}", listener, run_at) for listener in (1, 2) for run_at in run_times
    ]
    source, raw = place(play_pages=pages), blank()
    run_landing(strained_spark, source, raw)

    run_df = read_run(strained_spark, raw, PLAY_PAGES, 2, RUN_AT)
    assert rows(run_df, "listener_id", "run_at") == [(2, RUN_AT)]
    assert all("run_date=2026-06-28" in path for path in run_df.inputFiles())
    for location in (source, raw):
        recent_df = read_pages(strained_spark, location, PLAY_PAGES, since=RUN_AT)
        assert rows(recent_df.where("listener_id = 1"), "run_at") == [
            (run_times[2],),
            (run_times[3],),
        ]
        assert not any("run_date=2026-06-27" in path for path in recent_df.inputFiles())
    assert read_pages(
        strained_spark, raw, PLAY_PAGES, since=datetime(2030, 1, 1)
    ).isEmpty()


def test_landing_parses_metadata_from_object_keys(strained_spark, tmp_path, blank):
    bucket, raw = tmp_path / "a bucket", blank()
    put_object(
        bucket,
        "plays/ana é/backfill/page_0001.json",
        "ж\n",
        FETCHED_AT - timedelta(minutes=5),
    )
    put_object(bucket, "plays/ana é/backfill/page_10000.json")
    put_object(bucket, "plays/bo/incremental/20260628T030000/page_0002.json")
    put_object(bucket, "platform/bo/20260628T030000/top_tracks_long_term.json")
    put_object(bucket, "platform/bo/20260628T030000/saved_tracks_0003.json")
    put_object(bucket, "plays/bo/notes.txt")
    write_file(tmp_path / "accounts.parquet", ACCOUNTS, [("ana é", 7), ("bo", 8)])

    report = run_object_landing(
        strained_spark, str(bucket), raw, accounts=str(tmp_path)
    )

    assert report.status == "published"
    backfill_start = FETCHED_AT - timedelta(minutes=5)
    assert published(strained_spark, raw, PLAY_PAGES) == [
        (
            "plays/ana é/backfill/page_0001.json",
            7,
            backfill_start,
            "backfill",
            1,
            "ж\n",
        ),
        (
            "plays/ana é/backfill/page_10000.json",
            7,
            backfill_start,
            "backfill",
            10000,
            "{}",
        ),
        (
            "plays/bo/incremental/20260628T030000/page_0002.json",
            8,
            RUN_AT,
            "incremental",
            2,
            "{}",
        ),
    ]
    top_pages = published(
        strained_spark, raw, TOP_PAGES, "collected_on", "item_kind", "time_range"
    )
    assert top_pages == [(FETCHED_AT.date(), "track", "long_term")]
    assert published(strained_spark, raw, LIBRARY_PAGES, "run_at", "page_no") == [
        (RUN_AT, 3)
    ]


def test_lands_single_run_from_copied_bucket_without_accounts(spark, tmp_path, blank):
    raw = blank()
    key = "platform/20260621T000000/top_artists_short_term.json"
    put_object(tmp_path, key)
    put_object(tmp_path, "platform/20260628T000000/top_artists_short_term.json")
    run_object_landing(
        spark, str(tmp_path), raw, prefix="platform/20260621T000000", copied=True
    )
    landed = published(
        spark, raw, TOP_PAGES, "object_key", "listener_id", "collected_on"
    )
    assert landed == [(key, 1, date(2026, 6, 21))]


@pytest.mark.parametrize("key", UNRECOGNIZED_KEYS)
def test_unrecognized_object_key_fails_run(spark, tmp_path, blank, key):
    put_object(tmp_path, key)
    put_object(tmp_path, "plays/incremental/20260628T030000/page_0001.json")
    report = run_object_landing(spark, str(tmp_path), blank())
    assert report.failures == {"unplaced_objects": 1}
    assert rows(report.details["unplaced_objects"]) == [(key,)]
    assert rows(report.rows, "source", "listener_id", "objects") == [("plays", 1, 1)]


def test_empty_files_and_underscore_prefixed_accounts_are_landed_once(
    spark, tmp_path, blank
):
    bucket, raw = tmp_path / "a bucket", blank()
    put_object(bucket, "plays/_ana/backfill/page_1.json", "é")
    put_object(bucket, "plays/_ana/backfill/page_2.json", "")
    put_object(bucket, "other/_ana/backfill/page_3.json")
    write_file(tmp_path / "accounts.parquet", ACCOUNTS, [("_ana", 7)])
    for _ in range(2):
        report = run_object_landing(
            spark, str(bucket), raw, accounts=str(tmp_path), strict=True
        )
    assert report.failures == {"unplaced_objects": 1}
    assert published(spark, raw, PLAY_PAGES, "page_no", "body") == [(1, "é"), (2, "")]


def test_distributed_listing_matches_file_scan(spark, tmp_path, monkeypatch):
    bucket = tmp_path / "a 100% bucket"
    keys = [
        "a.json",
        "plays/_ana/backfill/page_1.json",
        "plays/b%20o/_a=1/x/y/z/page_2.json",
    ]
    hidden_keys = [
        "_logs/a.json",
        "plays/_a.json",
        "plays/bo/.a.json",
        "plays/bo/_temporary/a.json",
    ]
    for key in keys + hidden_keys:
        put_object(bucket, key, f"é {key}")
    (bucket / "a.json").write_bytes(b"\xff{\x00")
    columns = "object_key", "hex(body)", "stored_at"

    listed_df = objects.read_objects(spark, str(bucket)).selectExpr(*columns)

    assert not any(name.endswith(".json") for name in listed_df.inputFiles())
    assert rows(listed_df, "object_key") == [(key,) for key in keys]
    monkeypatch.setattr(objects, "can_walk", lambda *_: False)
    assert rows(listed_df) == rows(
        objects.read_objects(spark, str(bucket)).selectExpr(*columns)
    )

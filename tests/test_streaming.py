"""Tests that stream results are independent of batching, arrival order, restarts and replays."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from playledger.plans.loading.restart_drills import stop_load
from playledger.plans.runs import clone_warehouse
from playledger.sources.schemas import (
    LIBRARY_PAGES,
    PLAY_PAGES,
    STAGED_PLAYS,
    TOP_PAGES,
    TOP_REJECTS,
)
from playledger.sources.store import Tables
from playledger.streaming import drain
from playledger.streaming.catalogue import (
    TRACK_CATALOGUE,
    run_catalogue_stream,
    stream_track_catalogue,
)
from playledger.streaming.chart import run_chart_stream, stream_short_term_chart
from playledger.streaming.hourly import run_hourly_stream, stream_hourly_plays
from playledger.streaming.library import run_library_stream, stream_library_mirror
from playledger.streaming.pages_to_fact import (
    read_plays_after_version,
    run_pages_stream,
    stream_pages_to_fact,
)
from playledger.streaming.sessions import run_sessions_stream, stream_listening_sessions
from playledger.streaming.top_lists import (
    CURRENT_LISTS,
    run_top_lists_stream,
    stream_current_top_lists,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import (
    RUN_AT,
    artist_entry,
    build_saved_tracks_page,
    save,
    staged_row,
    top_page,
    track_entry,
    write_file,
)
from tests.support.results import published, rows

# Map each query to its streaming job and source table.
STREAMS = {
    stream_pages_to_fact: (run_pages_stream, PLAY_PAGES),
    stream_track_catalogue: (run_catalogue_stream, STAGED_PLAYS),
    stream_hourly_plays: (run_hourly_stream, STAGED_PLAYS),
    stream_short_term_chart: (run_chart_stream, STAGED_PLAYS),
    stream_listening_sessions: (run_sessions_stream, STAGED_PLAYS),
    stream_current_top_lists: (run_top_lists_stream, TOP_PAGES),
    stream_library_mirror: (run_library_stream, LIBRARY_PAGES),
}
NEXT_WEEK = RUN_AT.replace(month=7, day=5)

_file_counter = count()


def write_landing_file(landing, table, records) -> str:
    write_file(
        landing / f"{table.name}.parquet/{next(_file_counter)}.parquet", table, records
    )
    return str(landing)


def troubled_run(spark, job, table, landing, output):
    """Split rows randomly into three files, fail the second batch, and restart with a duplicate file."""
    shuffled_rows = generate_edge_case_tables()[table.name]
    Random(1).shuffle(shuffled_rows)
    batch_counter = count(1)
    start_version = Tables(spark, output).version

    def fail_second_batch(txn):
        if next(batch_counter) == 2:
            stop_load(txn)

    write_landing_file(landing, table, shuffled_rows[0::3])
    with pytest.raises(StreamingQueryException, match="stopped before publishing"):
        job(
            spark,
            write_landing_file(landing, table, shuffled_rows[1::3]),
            output,
            1,
            fail_second_batch,
        )
    write_landing_file(landing, table, shuffled_rows[2::3])
    report = job(
        spark, write_landing_file(landing, table, shuffled_rows[0::3]), output, 1
    )
    if job is run_pages_stream:
        # This job's report covers a single call, but both calls appended to the fact table.
        return read_plays_after_version(Tables(spark, output), start_version).toArrow()
    return report.rows.toArrow()


@pytest.fixture(scope="module")
def troubled_runs(spark, awkward, tmp_path_factory):
    """Run all streams concurrently with injected faults, compacting as early as possible."""
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(drain, "MAX_LOOSE_FOLDERS", 1)
        futures = {}
        for query, (job, table) in STREAMS.items():
            locations = tmp_path_factory.mktemp("landing"), clone_warehouse(
                spark, awkward
            )
            futures[query] = pool.submit(troubled_run, spark, job, table, *locations)
    return futures


def test_backlog_is_processed_in_append_only_batches(
    spark, tmp_path, blank, monkeypatch
):
    monkeypatch.setattr(drain, "BATCH_BYTES_PER_CORE", 1)
    for stage_id, title, album in [
        (3, "song", "Late"),
        (1, "Song", ""),
        (2, "SONG", "First"),
    ]:
        landing = write_landing_file(
            tmp_path, STAGED_PLAYS, [staged_row(stage_id, "Ana", title, album)]
        )
    parts_by_batch = []
    report = run_catalogue_stream(
        spark,
        landing,
        blank(),
        audit=lambda txn: parts_by_batch.append(txn.parts(TRACK_CATALOGUE)),
    )
    assert parts_by_batch == [parts_by_batch[-1][:length] for length in (1, 2, 3)]
    assert rows(report.rows, "track_name", "album") == [("Song", "First")]


def test_late_play_merges_two_sessions(spark, tmp_path, blank):
    def ingest_plays(*timestamps):
        landing = write_landing_file(
            tmp_path,
            STAGED_PLAYS,
            [staged_row(uts, "Ana", uts=uts) for uts in timestamps],
        )
        return rows(run_sessions_stream(spark, landing, output).rows)

    output = blank()
    assert ingest_plays(-1800, 1800) == [(1, -1800, -1800, 1), (1, 1800, 1800, 1)]
    assert ingest_plays(0, 3601) == [(1, -1800, 1800, 3), (1, 3601, 3601, 1)]


def test_library_updates_only_after_all_pages_arrive(spark, tmp_path, blank):
    def ingest_page(title, **page_kwargs):
        pages = [
            build_saved_tracks_page([save(track_entry(title, "Ana"))], **page_kwargs)
        ]
        report = run_library_stream(
            spark, write_landing_file(tmp_path, LIBRARY_PAGES, pages), output
        )
        return rows(report.rows, "track_key")

    output = blank()
    assert ingest_page("old") == [("old",)]
    assert ingest_page("b", total=2, run_at=NEXT_WEEK, page_no=2) == [("old",)]
    assert ingest_page("a", total=2, run_at=NEXT_WEEK) == [("a",), ("b",)]


def test_batch_rewrites_only_affected_listener_partitions(spark, tmp_path, blank):
    def ingest_and_get_parts(*pages):
        run_top_lists_stream(
            spark, write_landing_file(tmp_path, TOP_PAGES, list(pages)), output
        )
        return set(Tables(spark, output).parts(CURRENT_LISTS))

    output = blank()
    before = ingest_and_get_parts(
        *(top_page([artist_entry("Ana")], listener=listener) for listener in (1, 1000))
    )
    after = ingest_and_get_parts(top_page([], run_at=NEXT_WEEK))
    assert (len(before), len(after), len(before & after)) == (2, 2, 1)


def test_empty_list_replaces_previous_but_malformed_list_does_not(
    spark, tmp_path, blank
):
    output = blank()
    initial_pages = [
        top_page([artist_entry("Ana")], listener=listener) for listener in (1, 2)
    ]
    run_top_lists_stream(
        spark, write_landing_file(tmp_path, TOP_PAGES, initial_pages), output
    )
    # The truncated response body is synthetic.
    later_pages = [
        top_page([], run_at=NEXT_WEEK),
        top_page('{"items": [', listener=2, run_at=NEXT_WEEK),
    ]
    for _ in range(2):
        report = run_top_lists_stream(
            spark, write_landing_file(tmp_path, TOP_PAGES, later_pages), output
        )
    assert rows(report.rows, "listener_id", "item_name") == [(2, "Ana")]
    assert published(spark, output, TOP_REJECTS, "listener_id") == [(2,)]

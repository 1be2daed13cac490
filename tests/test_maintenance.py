"""Tests for the output and idempotency of migrations and repairs."""

from datetime import date, timedelta

from playledger.functions.utc import to_uts, utc_now
from playledger.plans.loading.monthly_counts import (
    MONTHLY_COUNTS,
    rebuild_monthly_counts,
)
from playledger.plans.loading.staged import run_insert_ignore, run_staged_load
from playledger.plans.maintenance.broken_plays import (
    QUARANTINED_PLAYS,
    run_future_quarantine,
    run_hour_repair,
    run_track_repair,
)
from playledger.plans.maintenance.case_fold import run_case_fold
from playledger.plans.maintenance.compaction import run_compaction
from playledger.plans.maintenance.library_flag import run_flag_migration
from playledger.plans.maintenance.orphans import run_orphan_repair
from playledger.plans.maintenance.repair import run_repair
from playledger.plans.quality.gates import failed_checks, integrity_checks
from playledger.plans.runs import clone_warehouse
from playledger.plans.star import read_tracks_with_artists
from playledger.sources.schemas import (
    DIM_ARTIST,
    DIM_TRACK,
    FACT_PLAY,
    FACT_TOP,
    TRACK_LIBRARY,
    WAREHOUSE_TABLES,
)
from playledger.sources.store import Draft, Tables
from tests.support.builders import (
    NOON,
    RUN_AT,
    files_under,
    play,
    play_page,
    staged_row,
    top_page,
    track_entry,
)
from tests.support.results import published, read_published_plays, rows

SNAPSHOT_KEY = (1, date(2026, 6, 28), "short_term")


def read_warehouse_tables(spark, warehouse):
    return [published(spark, warehouse, table) for table in WAREHOUSE_TABLES]


def test_case_fold_keeps_most_played_variants_and_remaps_foreign_keys(spark, place):
    warehouse = place(
        dim_artist=[(1, "ana", "m", "p"), (2, "Ana", "", None)],
        dim_track=[
            (1, "song", "First", 1, "t"),
            (2, "Song", None, 2),
            (3, "Other", None, 1),
        ],
        fact_play=[
            (1, 1, 10, 1),
            (2, 1, 10, 2),
            (3, 1, 20, 2),
            (4, 1, 30, 2),
            (5, 2, 10, 1),
        ],
        fact_top=[
            (1, *SNAPSHOT_KEY, "track", 1, 1),
            (2, *SNAPSHOT_KEY, "artist", 1, None, 1),
        ],
        track_library=[(1, 1, True, RUN_AT), (1, 2, False, None), (2, 1, None, None)],
    )
    assert run_case_fold(spark, warehouse).status == "published"
    assert published(spark, warehouse, DIM_ARTIST) == [(2, "Ana", "m", "p")]
    tracks = published(spark, warehouse, DIM_TRACK)
    assert tracks == [(2, "Song", "First", 2, "t"), (3, "Other", None, 2, None)]
    plays = published(spark, warehouse, FACT_PLAY, "play_id", "track_id")
    assert plays == [(2, 2), (3, 2), (4, 2), (5, 2)]
    assert published(spark, warehouse, FACT_TOP, "track_id", "artist_id") == [
        (None, 2),
        (2, None),
    ]
    assert published(spark, warehouse, TRACK_LIBRARY) == [
        (1, 2, True, RUN_AT),
        (2, 2, None, None),
    ]


def test_case_fold_is_idempotent(spark, awkward):
    warehouse = clone_warehouse(spark, awkward)
    run_case_fold(spark, warehouse)
    first_result = read_warehouse_tables(spark, warehouse)
    run_case_fold(spark, warehouse)
    assert (
        read_warehouse_tables(spark, warehouse)
        == first_result
        != read_warehouse_tables(spark, awkward)
    )


def test_repair_defaults_to_dry_run_and_fills_only_missing_values(spark, place):
    names = "ABCDEFG"
    items = [
        play(uts, "SONG", name, value, value)
        for uts, value in [(3, "newer"), (2, "oldest"), (1, "")]
        for name in names
    ]
    raw = place(play_pages=[play_page(items)])
    artists = [
        (n, name.lower(), "kept" if n == 0 else "")
        for n, name in enumerate(f"{names}H")
    ]
    warehouse = place(
        dim_artist=artists, dim_track=[(1, "Song", None, 1), (2, "Song", None, 404)]
    )

    files_before = files_under(warehouse)
    dry_run_metrics = run_repair(spark, raw, warehouse).figures
    assert files_under(warehouse) == files_before
    assert (dry_run_metrics["objects_read"], dry_run_metrics["plays_read"]) == (1, 21)
    samples = dict.fromkeys(range(1, 6), "oldest")
    assert dry_run_metrics["dim_artist"] == {
        "holes": 7,
        "recoverable": 6,
        "filled": 0,
        "samples": samples,
    }

    assert (
        run_repair(spark, raw, warehouse, apply=True).figures["dim_artist"]["filled"]
        == 6
    )
    mbids = [mbid for _, _, mbid, _ in published(spark, warehouse, DIM_ARTIST)]
    assert mbids == ["kept", *["oldest"] * 6, ""]
    assert published(spark, warehouse, DIM_TRACK, "track_id", "album") == [
        (1, "oldest"),
        (2, None),
    ]
    assert run_repair(spark, raw, warehouse, apply=True).rows.isEmpty()


def test_flag_migration_defaults_existing_and_new_null_flags_to_false(spark, place):
    warehouse = place(track_library=[(1, 1, None, RUN_AT), (1, 2, True, None)])
    changed_counts = [
        rows(run_flag_migration(spark, warehouse).rows, "changed") for _ in range(2)
    ]
    assert changed_counts == [[(1,)], [(0,)]]
    assert published(spark, warehouse, TRACK_LIBRARY) == [
        (1, 1, False, RUN_AT),
        (1, 2, True, None),
    ]

    null_flag_df = Tables(spark, place(track_library=[(2, 1)])).read(TRACK_LIBRARY)
    for batch_df in (null_flag_df, null_flag_df.drop("in_library")):
        assert rows(Draft(spark, warehouse).append(TRACK_LIBRARY, batch_df)) == [
            (2, 1, False, None)
        ]


def test_orphan_repair_fills_null_references_from_raw_top_list(spark, place):
    raw = place(
        top_pages=[top_page([None, *[track_entry("Song", "Ana")] * 2], "track")]
    )
    existing_rows = [
        (n, *SNAPSHOT_KEY, "track", n, 404 if n == 3 else None) for n in (1, 2, 3)
    ]
    warehouse = place(fact_top=existing_rows)
    run_orphan_repair(spark, raw, warehouse)
    ((track_id,),) = rows(
        read_tracks_with_artists(Tables(spark, warehouse)), "track_id"
    )
    top_rows = published(spark, warehouse, FACT_TOP, "top_id", "track_id", "artist_id")
    assert top_rows == [(1, None, None), (2, track_id, None), (3, 404, None)]


def test_hour_repair_fixes_all_orphaned_and_mismatched_time_keys(spark, awkward):
    warehouse = clone_warehouse(spark, awkward)
    assert [run_hour_repair(spark, warehouse).rows.isEmpty() for _ in range(2)] == [
        False,
        True,
    ]
    failures = failed_checks(integrity_checks(Tables(spark, warehouse)))
    assert not {"play_time_orphan", "play_time_mismatch"} & set(failures)
    before = published(spark, awkward, FACT_PLAY)
    after = published(spark, warehouse, FACT_PLAY)
    assert [row[:-1] for row in after] == [row[:-1] for row in before]


def test_track_repair_restores_only_unambiguous_matches(spark, place):
    items = [play(1), play(1, "Lost", "Bo"), play(2), play(2, "Or this"), play(3)]
    uts_by_play_id = {2: 1, 3: 2, 4: 3, 5: 3, 6: 4}
    warehouse = place(
        dim_artist=[(1, "Ana")],
        dim_track=[(1, "Song", None, 1)],
        fact_play=[
            (1, 1, 1, 1),
            *((play_id, 1, uts, 404) for play_id, uts in uts_by_play_id.items()),
        ],
    )
    txn = Draft(spark, warehouse)
    rebuild_monthly_counts(txn)
    txn.publish()

    report = run_track_repair(spark, place(play_pages=[play_page(items)]), warehouse)

    outcomes = [outcome for _, outcome in rows(report.rows, "play_id", "outcome")]
    assert outcomes == [
        "restored",
        "ambiguous",
        "ambiguous",
        "ambiguous",
        "no_evidence",
    ]
    assert read_published_plays(spark, warehouse)[:3] == [
        (1, 1, "ana", "song"),
        (1, 1, "bo", "lost"),
        (1, 2, None, None),
    ]
    counts = published(spark, warehouse, MONTHLY_COUNTS, "artist_key", "plays")
    assert counts == [("ana", 1), ("bo", 1)]


def test_quarantining_future_plays_unblocks_incremental_load(spark, place):
    future_play = (10**6, 1, to_uts(utc_now() + timedelta(1)), None, None)
    warehouse = place(fact_play=[(1, 1, NOON), future_play])
    staging = place(staged_plays=[staged_row(1, "Ana", uts=NOON + 1)])
    assert run_staged_load(spark, staging, warehouse).status == "skipped"

    statuses = [run_future_quarantine(spark, warehouse).status for _ in range(2)]
    assert statuses == ["published", "skipped"]
    assert published(spark, warehouse, QUARANTINED_PLAYS) == [future_play]
    assert run_staged_load(spark, staging, warehouse).status == "published"
    _, (new_id,) = published(spark, warehouse, FACT_PLAY, "play_id")
    assert new_id > future_play[0]


def test_compaction_preserves_rows_and_reduces_folder_count(spark, awkward):
    warehouse = clone_warehouse(spark, awkward)
    run_insert_ignore(spark, awkward, warehouse)
    before = read_warehouse_tables(spark, warehouse)
    metrics = run_compaction(spark, warehouse).figures
    assert metrics["folders_after"] < metrics["folders_before"]
    assert read_warehouse_tables(spark, warehouse) == before
    assert run_compaction(spark, warehouse).status == "skipped"

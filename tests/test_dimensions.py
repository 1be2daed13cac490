"""Tests for the rules that merge incoming records into the dimension tables."""

from datetime import timedelta

from playledger.plans.loading.dimensions import (
    ARTISTS,
    TRACKS,
    insert_hours,
    merge_name_dimensions,
)
from playledger.plans.loading.staged import read_staged
from playledger.plans.loading.upserts import upsert_artists, upsert_tracks
from playledger.plans.loading.weekly import run_weekly_load
from playledger.plans.runs import clone_warehouse
from playledger.plans.star import read_tracks_with_artists
from playledger.sources.schemas import DIM_ARTIST, DIM_TIME, DIM_TRACK
from playledger.sources.store import Draft, Tables
from tests.support.builders import (
    NOON,
    RUN_AT,
    artist_entry,
    hour_row,
    staged_row,
    top_page,
)
from tests.support.results import published, rows

# Artist name -> (existing MBID, incoming MBIDs in arrival order, expected MBID).
MBID_CASES = {
    "a blank does not erase": ("x", ["", None], "x"),
    "an empty value does not block": ("", ["y"], "y"),
    "the stored value is preferred": ("x", ["y"], "x"),
    "the first value in order wins": (None, ["", "z", "y"], "z"),
    "nothing is known": ("", [None], ""),
}
# Same structure as MBID_CASES, for platform IDs.
PLATFORM_CASES = {
    "null does not erase": ("p", [None, None, None], "p"),
    "the newest wins": ("p", ["r", "q", None], "q"),
    "empty is a value": ("p", ["q", "", None], ""),
}


def test_upsert_keeps_first_non_empty_mbid(spark, place):
    existing = [
        (n, name, case[0], "p") for n, (name, case) in enumerate(MBID_CASES.items())
    ]
    incoming = [(name, mbid) for name, case in MBID_CASES.items() for mbid in case[1]]
    plays = [staged_row(n, name, mbid=mbid) for n, (name, mbid) in enumerate(incoming)]
    location = place(dim_artist=existing, staged_plays=reversed(plays))
    upsert_artists(read_staged(spark, location), location)
    expected = [
        (n, name, case[2], "p") for n, (name, case) in enumerate(MBID_CASES.items())
    ]
    assert published(spark, location, DIM_ARTIST) == expected


def test_weekly_load_keeps_latest_non_null_platform_id(spark, place, blank):
    cases = list(PLATFORM_CASES.items())
    pages = [
        top_page(
            [artist_entry(name, case[1][n]) for name, case in cases],
            run_at=RUN_AT + offset,
        )
        for n, offset in enumerate(map(timedelta, (0, 7, 14)))
    ]
    existing = [(n, name, "m", case[0]) for n, (name, case) in enumerate(cases)]
    location = place(dim_artist=existing)
    run_weekly_load(spark, place(top_pages=pages), blank(), location)
    expected = [(n, name, "m", case[2]) for n, (name, case) in enumerate(cases)]
    assert published(spark, location, DIM_ARTIST) == expected


def test_upsert_is_case_insensitive_and_keeps_first_spelling(spark, place):
    plays = [
        staged_row(1, "ÉCLAIR", mbid="m"),
        staged_row(3, "BO"),
        staged_row(2, "bO"),
        staged_row(4, "Bo "),
    ]
    location = place(dim_artist=[(9, "éclair"), (5, "Éclair")], staged_plays=plays)
    upsert_artists(read_staged(spark, location), location)
    artists = published(spark, location, DIM_ARTIST, "artist_name", "mbid")
    assert artists == [("Bo ", None), ("bO", None), ("Éclair", "m"), ("éclair", None)]


def test_tracks_are_deduplicated_by_artist_and_title(spark, place):
    plays = [
        staged_row(1, "ANA", "song", "First"),
        staged_row(2, "Bo", "SONG"),
        staged_row(3, "Bo", album="B"),
    ]
    existing = {"dim_artist": [(1, "Ana")], "dim_track": [(1, "Song", "", 1, "p")]}
    location = place(staged_plays=plays, **existing)
    upsert_tracks(read_staged(spark, location), location)
    tracks_df = read_tracks_with_artists(Tables(spark, location))
    assert rows(
        tracks_df, "artist_name", "track_name", "album", "platform_track_id"
    ) == [
        ("Ana", "Song", "First", "p"),
        ("Bo", "SONG", "B", None),
    ]


def test_new_surrogate_keys_do_not_collide_with_orphaned_foreign_keys(spark, place):
    location = place(
        staged_plays=[staged_row(1, "Ana")],
        dim_track=[(1, "Stray", None, 500_000)],
        fact_play=[(1, 1, NOON, 700_000)],
    )
    upsert_tracks(read_staged(spark, location), location)
    ((artist_id, track_id),) = rows(
        read_tracks_with_artists(Tables(spark, location)), "artist_id", "track_id"
    )
    assert artist_id > 500_000 and track_id > 700_000


def test_existing_rows_are_not_rewritten_when_none_change(spark, place):
    location = place(
        dim_artist=[(1, "Ana")],
        staged_plays=[staged_row(1, "ANA"), staged_row(2, "Bo")],
    )
    (existing_part,) = Tables(spark, location).parts(DIM_ARTIST)
    upsert_artists(read_staged(spark, location), location)
    assert existing_part in Tables(spark, location).parts(DIM_ARTIST)


def test_insert_hours_adds_only_missing_hours_and_is_idempotent(spark, place):
    plays = [
        staged_row(n, "Ana", uts=NOON + offset)
        for n, offset in enumerate((0, 3599, 7200))
    ]
    location = place(dim_time=[hour_row(4, NOON)], staged_plays=plays)
    txn = Draft(spark, location)
    for _ in range(2):
        insert_hours(txn, read_staged(spark, location))
    existing, inserted = rows(txn.read(DIM_TIME))
    assert (existing, inserted) == (
        hour_row(4, NOON),
        hour_row(inserted[0], NOON + 7200),
    )


def test_merge_is_invariant_to_batching_replay_and_partitioning(spark, awkward):
    def merge_batches(*batches):
        txn = Draft(spark, clone_warehouse(spark, awkward))
        for batch_df in batches:
            merge_name_dimensions(txn, batch_df, update=(ARTISTS, TRACKS)).save(txn)
            txn.publish()
        for table in (DIM_ARTIST, DIM_TRACK):
            id_name_pairs = rows(txn.read(table), *table.columns[:2])
            assert len(dict(id_name_pairs)) == len(id_name_pairs)
            assert set(published(spark, awkward, table, *table.columns[:2])) < set(
                id_name_pairs
            )
        return rows(read_tracks_with_artists(txn).drop("artist_id", "track_id"))

    plays_df = read_staged(spark, awkward)
    early_df = plays_df.where("stage_id < 150")
    late_df = plays_df.where("stage_id >= 150")
    assert merge_batches(plays_df) == merge_batches(
        early_df, late_df.repartition(5), plays_df
    )

"""Merging case variants shuffles only the plays it may change, apart from one count."""

from playledger.plans.maintenance import case_fold
from playledger.sources.schemas import FACT_PLAY
from playledger.sources.store import Draft
from tests.support.builders import NOON
from tests.support.results import rows
from tests.support.shuffles import recorded_shuffles


def test_remap_shuffles_full_fact_table_only_to_count_plays_per_second(
    strained_spark, place
):
    plays = [(play_id, 1, NOON + play_id, 1) for play_id in range(1000)]
    location = place(
        dim_artist=[(1, "Ana")],
        dim_track=[(1, "Song", "", 1), (2, "SONG", "", 1)],
        fact_play=[
            *plays,
            (1000, 1, NOON, 2),
            (1001, 2, NOON, 2),
            (1002, 1, NOON + 1, 1),
        ],
    )
    txn = Draft(strained_spark, location)
    artists_df = case_fold.get_artists_with_name_identity(txn)
    tracks_df = case_fold.rank_track_variants(
        artists_df, case_fold.get_tracks_with_play_counts(txn)
    )
    with recorded_shuffles(strained_spark) as shuffle_row_counts:
        changes_df = case_fold.remap_plays(txn, tracks_df)
    assert sum(row_count >= len(plays) for row_count in shuffle_row_counts) == 1
    actions = dict(rows(changes_df, "play_id", "action"))
    assert actions == {1000: "dropped", 1001: "moved", 1002: "dropped"}
    remaining = rows(txn.read(FACT_PLAY), "play_id", "track_id")
    assert remaining == [(play_id, 1) for play_id in [*range(1000), 1001]]

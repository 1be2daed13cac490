"""Check queries that have no SQL equivalent against exact brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import pairwise
from math import ceil

import pytest

from playledger.plans.analytics.estimates import (
    approx_heavy_artists,
    approx_listening_variety,
    approx_play_gap_quantiles,
)
from playledger.plans.analytics.flow import artist_flow_rank, count_artist_transitions
from playledger.plans.identity.spellings import artist_spelling_candidates
from playledger.sources.store import Tables
from tests.support import brute_force
from tests.support.builders import staged_row
from tests.support.results import rows, fetch_sql_rows

PLAYS_JOIN_SQL = (
    "fact_play JOIN dim_track USING (track_id) JOIN dim_artist USING (artist_id)"
)


@pytest.fixture(params=["medium_sample", "awkward"])
def location(request):
    return request.getfixturevalue(request.param)


def count_transitions(location) -> Counter:
    ordered_plays_sql = f"""
        SELECT listener_id, played_uts, artist_id FROM {PLAYS_JOIN_SQL} ORDER BY 1, 2, play_id
    """
    return Counter(
        (prev[2], curr[2])
        for prev, curr in pairwise(fetch_sql_rows(location, ordered_plays_sql))
        if prev[0] == curr[0] and curr[1] - prev[1] <= 1800 and prev[2] != curr[2]
    )


def test_variety_is_within_five_percent(spark, location):
    exact_counts_sql = f"""
        SELECT left(make_timestamp(played_uts * 1000000)::TEXT, width), count(*),
               count(DISTINCT listener_id), count(DISTINCT artist_id), count(DISTINCT track_id)
        FROM (SELECT *, unnest([4, 7]) AS width FROM {PLAYS_JOIN_SQL})
        GROUP BY 1 ORDER BY 1
    """
    estimates = rows(approx_listening_variety(spark, location).drop("grain"))
    for estimate, expected in zip(
        estimates, fetch_sql_rows(location, exact_counts_sql), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def assert_heavy_hitters_within_bounds(spark, location):
    exact_counts_sql = (
        "SELECT lower(artist_name), count(*) FROM staged_plays GROUP BY 1"
    )
    exact_counts = dict(fetch_sql_rows(location, exact_counts_sql))
    total = sum(exact_counts.values())
    estimates = rows(approx_heavy_artists(spark, location))
    assert {key for key in exact_counts if exact_counts[key] >= 0.005 * total} <= {
        row[0] for row in estimates
    }
    for key, play_count, total_rows in estimates:
        assert total_rows == total and exact_counts[key] >= 0.004 * total
        assert abs(play_count - exact_counts[key]) <= ceil(0.001 * total)


def test_heavy_hitters_are_within_error_bounds(spark, location):
    assert_heavy_hitters_within_bounds(spark, location)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, place):
    names = (
        ["Heavy"] * 500
        + [""] * 900
        + ["Light"] * 399
        + [f"Rare {n}" for n in range(98_201)]
    )
    plays = [staged_row(n, name) for n, name in enumerate(names)]
    assert_heavy_hitters_within_bounds(spark, place(staged_plays=plays))


def test_gap_quantiles_are_within_rank_error_bounds(spark, location):
    ordered_plays_sql = (
        "SELECT DISTINCT listener_id, played_uts FROM fact_play ORDER BY ALL"
    )
    gaps_by_year = defaultdict(list)
    for prev, curr in pairwise(fetch_sql_rows(location, ordered_plays_sql)):
        if prev[0] == curr[0]:
            gaps_by_year[datetime.fromtimestamp(curr[1], UTC).year].append(
                curr[1] - prev[1]
            )
    estimates = rows(approx_play_gap_quantiles(spark, location))
    assert [row[0] for row in estimates] == sorted(gaps_by_year)
    for year, count, max_gap, *quantiles in estimates:
        exact_gaps = sorted(gaps_by_year[year])
        assert (count, max_gap) == (len(exact_gaps), exact_gaps[-1])
        for probability, gap in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(exact_gaps, gap) + 1
            max_rank = bisect_right(exact_gaps, gap)
            tolerance = count / 500
            assert (
                min_rank <= max_rank
                and min_rank - tolerance - 1
                <= probability * count
                <= max_rank + tolerance + 1
            )


def test_flow_scores_match_twenty_pagerank_iterations(spark, location):
    weights = count_transitions(location)
    ranked = rows(artist_flow_rank(spark, location))
    assert {row[0]: row[1] for row in ranked} == pytest.approx(
        brute_force.pagerank(weights, 20)
    )
    in_weights = Counter(target for _, target in weights.elements())
    assert all(in_weight == in_weights[artist] for artist, _, in_weight in ranked)


def test_transition_counts_are_correct_when_skewed_hours_are_split(
    strained_spark, place
):
    plays = [(n * 7919, 1, 10 + n % 3 // 2 * n, n * n % 5) for n in range(600)]
    location = place(
        dim_artist=[(n, "Ana") for n in range(5)],
        dim_track=[(n, "Song", None, n) for n in range(5)],
        fact_play=plays,
    )
    actual = rows(count_artist_transitions(Tables(strained_spark, location)))
    assert actual == sorted(
        (*edge, weight) for edge, weight in count_transitions(location).items()
    )


def test_all_spelling_candidates_are_found(spark, medium_sample):
    keys_sql = "SELECT DISTINCT lower(artist_name) AS key FROM dim_artist WHERE length(key) >= 8"
    expected = brute_force.close_pairs(
        key for (key,) in fetch_sql_rows(medium_sample, keys_sql)
    )
    assert (
        rows(artist_spelling_candidates(spark, medium_sample).drop("same_mbid"))
        == expected
    )


def test_spelling_candidates_ignore_case_short_names_and_blank_mbids(spark, place):
    artists = [("Harbour Lights", ""), ("HARBOUR LIGHTS", "m"), ("Harbor Lights", "m")]
    artists += [("🎻 Quartet", ""), ("Quartett", ""), ("Quartet", "m"), ("", None)]
    location = place(
        dim_artist=[
            (n, *artist) for n, artist in enumerate([*artists, ("Quartets", "")])
        ]
    )
    assert rows(artist_spelling_candidates(spark, location)) == [
        ("harbor lights", "harbour lights", 1, True),
        ("quartets", "quartett", 1, False),
    ]

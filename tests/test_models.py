"""Tests for model accuracy on held-out data and recovery of known patterns in synthetic data."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from playledger.functions.utc import to_uts, utc_now
from playledger.plans.models.artist_matching import run_match_model
from playledger.plans.models.eras import taste_eras
from playledger.plans.models.habits import HABIT_PROFILES, run_habit_clustering
from playledger.plans.models.library_saves import library_save_model, run_save_model
from playledger.plans.models.top_membership import (
    build_artist_histories,
    run_membership_model,
    top_membership_model,
)
from playledger.sources.schemas import FACT_TOP
from playledger.sources.store import Tables
from tests.support.awkward import generate_edge_case_tables
from tests.support.brute_force import area_under_roc
from tests.support.builders import artist_entry, top_page
from tests.support.results import published, rows, run_sql


def collect_scores(scored_df, item_col):
    return {
        row[:2]: row[2] for row in rows(scored_df, "listener_id", item_col, "score")
    }


def test_artist_histories_match_brute_force_for_52_snapshots(spark, place):
    rng, start_date = Random(3), date(2025, 1, 5)
    snapshot_dates = [start_date + timedelta(7 * week) for week in range(52)]
    plays = [
        (start_date + timedelta(rng.randint(-99, 380)), rng.randint(1, 9))
        for _ in range(99)
    ]
    location = place(
        dim_artist=[(artist_id, "Ana") for artist_id in range(10)],
        dim_track=[(artist_id, "Song", None, artist_id) for artist_id in range(10)],
        fact_play=[
            (n, 1, to_uts(day), artist_id) for n, (day, artist_id) in enumerate(plays)
        ],
        fact_top=[
            (n, 1, day, "short_term", "artist", 1)
            for n, day in enumerate(snapshot_dates)
        ],
    )
    expected = [
        (
            as_of,
            artist_id,
            sum(a <= 28 for a in ages),
            sum(a <= 182 for a in ages),
            len(ages),
            min(ages),
        )
        for as_of in snapshot_dates
        for artist_id in range(10)
        if (
            ages := [
                (as_of - day).days
                for day, played_id in plays
                if played_id == artist_id and day < as_of
            ]
        )
    ]
    tables = Tables(spark, location)
    histories_df = build_artist_histories(tables, tables.read(FACT_TOP))
    assert rows(histories_df.drop("listener_id", "is_test")) == expected


@pytest.mark.parametrize("sample", ["small_sample", "medium_sample"])
def test_membership_model_auc_meets_recent_plays_baseline(spark, request, sample):
    report = run_membership_model(spark, request.getfixturevalue(sample))
    assert len(report.figures["weights"]) == 6
    scored_pdf = report.rows.toPandas()
    model_auc = area_under_roc(scored_pdf.score, scored_pdf.listed)
    baseline_auc = area_under_roc(scored_pdf.recent_plays, scored_pdf.listed)
    assert scored_pdf.score.between(0, 1).all() and model_auc >= baseline_auc - 0.01
    reported_aucs = report.figures["model_auc"], report.figures["baseline_auc"]
    assert reported_aucs == pytest.approx((model_auc, baseline_auc), abs=0.001)


def test_latest_snapshot_labels_do_not_leak_into_membership_scores(
    spark, strained_spark, awkward, place
):
    tables = generate_edge_case_tables()
    snapshot_keys = [
        row[1:5] for row in tables["fact_top"] if row[3:5] == ("short_term", "artist")
    ]
    latest_keys = {key[0]: key for key in sorted(snapshot_keys)}.values()
    masked_rows = [
        row[:6] if row[1:5] in latest_keys else row for row in tables["fact_top"]
    ]
    masked_df = top_membership_model(spark, place(**tables | {"fact_top": masked_rows}))
    assert masked_df.where("listed").isEmpty()
    expected = collect_scores(
        top_membership_model(strained_spark, awkward), "artist_id"
    )
    assert expected and collect_scores(masked_df, "artist_id") == pytest.approx(
        expected
    )


@pytest.mark.parametrize("sample", ["small_sample", "medium_sample"])
def test_save_model_auc_meets_play_count_baseline(spark, request, sample):
    report = run_save_model(spark, request.getfixturevalue(sample))
    assert list(map(len, report.figures["weights"])) == [5, 5]
    scored_pdf = report.rows.toPandas()
    two_class_groups = [
        group
        for _, group in scored_pdf.groupby("listener_id")
        if group.saved.nunique() == 2
    ]
    model_auc, baseline_auc = (
        np.mean(
            [
                area_under_roc(group[score_col], group.saved)
                for group in two_class_groups
            ]
        )
        for score_col in ("score", "plays")
    )
    assert scored_pdf.score.between(0, 1).all() and model_auc >= baseline_auc - 0.02
    reported_aucs = report.figures["model_auc"], report.figures["baseline_auc"]
    assert reported_aucs == pytest.approx((model_auc, baseline_auc), abs=0.001)


def test_listener_labels_do_not_leak_into_own_save_scores(spark, awkward, place):
    tables = generate_edge_case_tables()
    flipped_rows = [
        (*row[:2], not row[2]) if row[0] == 1 else row
        for row in tables["track_library"]
    ]
    before, after = (
        collect_scores(
            library_save_model(spark, location).where("listener_id = 1"), "track_id"
        )
        for location in (awkward, place(**tables | {"track_library": flipped_rows}))
    )
    assert before and after == pytest.approx(before)


def test_save_scores_default_to_half_without_training_data(spark, place):
    tables = generate_edge_case_tables()
    single_listener_rows = [row for row in tables["track_library"] if row[0] == 1]
    scored_df = library_save_model(
        spark, place(**tables | {"track_library": single_listener_rows})
    )
    assert set(collect_scores(scored_df, "track_id").values()) == {0.5}


def compute_centroid_distances(profiles, labels):
    """Return each profile's squared distance to its assigned centroid and to the nearest one."""
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    return distances[np.arange(len(assignments)), assignments], distances.min(axis=1)


@pytest.mark.parametrize("tables", ["medium_sample", "awkward"])
def test_habit_clusters_converge_and_meet_peak_daypart_baseline(
    spark, request, blank, tables
):
    location = request.getfixturevalue(tables)
    output = blank()
    share_exprs = ", ".join(
        f"avg((played_uts // 3600 % 24 = {hour})::INT)" for hour in range(24)
    )
    query = (
        f"SELECT {share_exprs} FROM fact_play GROUP BY listener_id ORDER BY listener_id"
    )
    profiles = run_sql(location, query).to_pandas().to_numpy()
    clustered_pdf = (
        run_habit_clustering(spark, location, output)
        .rows.toPandas()
        .sort_values("listener_id")
    )
    habits = clustered_pdf.habit.to_numpy()

    assigned_dist, nearest_dist = compute_centroid_distances(profiles, habits)
    baseline_dist, _ = compute_centroid_distances(
        profiles, profiles.reshape(-1, 4, 6).sum(2).argmax(1)
    )
    assert clustered_pdf.distance.to_numpy() == pytest.approx(assigned_dist, abs=1e-9)
    assert (
        np.isclose(assigned_dist, nearest_dist).mean() >= 0.99
        and assigned_dist.sum() <= baseline_dist.sum() + 1e-9
    )
    habit_profiles = published(spark, output, HABIT_PROFILES)
    assert [row[0] for row in habit_profiles] == [0, 1, 2, 3]
    for habit, size, centroid in habit_profiles:
        assert size == (habits == habit).sum()
        assert centroid == pytest.approx(profiles[habits == habit].mean(axis=0))


def test_eras_split_on_taste_changes_and_ignore_case_variants(spark, place):
    rng = Random(1)
    favourites = {2021: 1, 2022: 2, 2023: 3, 2031: 4}
    plays = [
        (1, to_uts(date(year, month, 1)) + second, rng.choice([favourite] * 3 + [4]))
        for year, favourite in favourites.items()
        for month in range(1, 13)
        for second in range(40)
    ]
    plays += [(2, to_uts(date(2024, 5, 6)), 4), (3, 0, None), (3, 0, 404)]
    location = place(
        dim_artist=list(enumerate(["Ana", "ANA", "Bo", "Cy"], 1)),
        dim_track=[(n, "Song", None, n) for n in range(1, 5)],
        fact_play=[(n, *row) for n, row in enumerate(plays)],
    )
    eras_df = taste_eras(spark, location, artists=1)
    assert rows(
        eras_df, "listener_id", "first_month", "last_month", "era_plays", "artist_name"
    ) == [
        (1, date(2021, 1, 1), date(2022, 12, 1), 960, "Ana"),
        (1, date(2023, 1, 1), date(2023, 12, 1), 480, "Bo"),
        (2, date(2024, 5, 1), date(2024, 5, 1), 1, "Cy"),
    ]


def test_eras_include_plays_up_to_current_time(spark, place):
    yesterday = utc_now().date() - timedelta(1)
    location = place(
        dim_artist=[(1, "Ana")],
        dim_track=[(1, "Song", None, 1)],
        fact_play=[(1, 1, to_uts(yesterday), 1)],
    )
    assert rows(taste_eras(spark, location), "last_month") == [
        (yesterday.replace(day=1),)
    ]


def test_match_model_generalizes_to_pairs_without_shared_ids(spark, place):
    rng = Random(2)
    to_cyrillic = str.maketrans("bdgklmnprstvaiou", "бдгклмнпрстваиоу")
    artists, tracks, expected_pairs = [], [], set()
    for index in range(300):
        name = "".join(
            rng.choice("bdgklmnprstv") + rng.choice("aiou") for _ in range(6)
        )
        variant = (
            name.translate(to_cyrillic) if index % 2 else f"The {name[:5]}{name[6:]}"
        )
        artists.append((index, name, f"mbid {index}"))
        if index < 150:
            mbid = (
                f"mbid {index}"
                if index >= 90
                else rng.choice(["", f"reissued {index}"])
            )
            artists.append((-1 - index, variant, mbid))
            tracks += [
                (artist_id, f"Hit {index}", None, artist_id)
                for artist_id in (index, -1 - index)
            ]
        if index < 90:
            expected_pairs.add(frozenset((name, variant)))
    expected_pairs.add(frozenset((name, f"{name}!")))
    hard_pairs = [
        ("The Neighbourhood", "The Neighborhood", 1),
        ("Girls' Generation", "소녀시대", 5),
    ]
    hard_pairs += [("Adele", "Adelle", 1), ("Thé Plökråñ", "The Plokran", 1)]
    for *spellings, track_count in hard_pairs:
        for spelling in spellings:
            artist_id = 1000 + len(artists)
            artists.append((artist_id, spelling))
            tracks += [
                (10 * artist_id + n, f"{spellings} {n}", None, artist_id)
                for n in range(track_count)
            ]
    hard_pairs = {frozenset(pair[:2]) for pair in hard_pairs}
    expected_pairs |= hard_pairs
    page = top_page([artist_entry(f"{name}!"), artist_entry(""), None])
    location = place(dim_artist=artists, dim_track=tracks, top_pages=[page])

    report = run_match_model(spark, location, location)

    predicted_pairs = set(map(frozenset, rows(report.rows, "left_name", "right_name")))
    assert len(predicted_pairs & expected_pairs) >= 0.9 * max(
        len(expected_pairs), len(predicted_pairs)
    )
    assert hard_pairs <= predicted_pairs and report.figures["recall"] >= 0.95

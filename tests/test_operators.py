"""Tests comparing the generic operators with brute-force results on small, skewed datasets."""

from collections import defaultdict
from itertools import accumulate, pairwise
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from playledger.operators import joins, similar_texts
from playledger.operators.change_points import detect_change_points
from playledger.operators.classification import compute_roc_auc, fit_logistic
from playledger.operators.components import label_connected_components
from playledger.operators.identifiers import assign_missing_ids
from playledger.operators.joins import fact_lookup, lookup
from playledger.operators.kmeans import kmeans
from playledger.operators.pagerank import pagerank
from playledger.operators.ranking import rank_by_count
from playledger.operators.sequences import consecutive_pairs, with_order_blocks
from playledger.operators.skew import find_hot_keys
from tests.support import brute_force
from tests.support.results import rows
from tests.support.shuffles import recorded_shuffles, collect_shuffle_row_counts


@pytest.fixture
def frame(spark):
    return lambda data, *columns: spark.createDataFrame(
        pd.DataFrame(data, columns=columns)
    )


@pytest.fixture
def skewed(strained_spark):
    """Return facts with key 0 in a third of the rows, and a lookup table missing half the keys."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 1000 END AS key"
    )
    facts_df = strained_spark.range(9000).selectExpr("id", key_expr)
    return facts_df, strained_spark.range(500).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookups_match_plain_join(skewed, how):
    facts_df, lookup_df = skewed
    expected = rows(facts_df.join(lookup_df, "key", how))
    assert rows(lookup(facts_df, lookup_df, "key", how)) == expected
    assert rows(fact_lookup(facts_df, lookup_df, "key", "id", how)) == expected


def test_hot_key_is_detected_and_spread_across_partitions(
    strained_spark, skewed, request
):
    facts_df, lookup_df = skewed
    assert rows(lookup_df.where(find_hot_keys(facts_df, ["key"]).matches), "key") == [
        (0,)
    ]

    coalesce_conf = "spark.sql.adaptive.coalescePartitions.enabled"
    strained_spark.conf.set(coalesce_conf, "false")
    request.addfinalizer(lambda: strained_spark.conf.unset(coalesce_conf))
    partition_sizes_df = (
        fact_lookup(facts_df, lookup_df, "key", "id", "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(rows(partition_sizes_df, "count"))[0] < 9000 / 5


def test_aqe_skew_join_applies_to_lookup_but_not_plain_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    facts_df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 = 0, id, 0) AS key"
    )
    min_ids_df = facts_df.groupBy("key").agg(F.min("id").alias("first"))

    def uses_skew_join(joined_df) -> bool:
        totals_df = (
            joined_df.groupBy("key")
            .agg(expr("sum(id - first) AS total"))
            .where("total > 0")
        )
        totals_df.collect()
        totals_df.explain()
        return "skew=true" in capsys.readouterr().out

    assert uses_skew_join(lookup(facts_df, min_ids_df, "key")) and not uses_skew_join(
        facts_df.join(min_ids_df, "key")
    )


def test_assigned_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(50_000).selectExpr("id AS key", "if(id < 10, id, NULL) AS id")
    results = [
        rows(assign_missing_ids(keys_df.repartition(n), "id", ["key"], above=99))
        for n in (1, 7)
    ]
    assert results[0] == results[1]
    ids = [row_id for _, row_id in results[0]]
    assert (
        ids[:10] == list(range(10)) and min(ids[10:]) > 99 and len(set(ids)) == len(ids)
    )


def test_ranks_and_running_totals_are_correct_across_blocks(frame):
    rng = Random(1)
    items = rng.sample(range(-200_000, 200_000), 300)
    items += [rng.randrange(-(2**63), 2**63) for _ in range(100)]
    items += [
        sign * 2**bits + offset
        for sign in (1, -1)
        for bits in (36, 60)
        for offset in (-1, 0, 1)
    ]
    counts = [(rng.choice("aab"), item, rng.randint(1, 4)) for item in items]
    expected = []
    for group in "ab":
        ordered = sorted(
            (row for row in counts if row[0] == group), key=lambda r: (-r[2], r[1])
        )
        running_totals = list(accumulate(row[2] for row in ordered))
        expected += [
            (*row, n + 1, running_totals[n], running_totals[-1])
            for n, row in enumerate(ordered)
        ]
    ranked_df = rank_by_count(
        frame(counts, "team", "item", "plays"), ["team"], "plays", "item"
    )
    assert rows(ranked_df) == sorted(expected)


def test_consecutive_pairs_span_block_boundaries(frame):
    rng = Random(2)
    values = sorted((rng.choice("aaab"), rng.randrange(10_000)) for _ in range(200))
    expected = [
        (*row, next_row[1])
        for row, next_row in pairwise(values)
        if row[0] == next_row[0]
    ]
    input_df = frame([*values, ("alone", 1)], "team", "value")
    fixed_blocks_df = input_df.withColumn("block", expr("value div 100"))
    for blocked_df in (fixed_blocks_df, with_order_blocks(input_df, ["team", "value"])):
        assert (
            rows(consecutive_pairs(blocked_df, "team", ["block"], "value")) == expected
        )


def test_components_converge_on_long_chains_and_large_groups(frame):
    nodes = Random(3).sample(range(-1000, 1000), 400)
    chain = nodes[:130]
    clique = nodes[130:390]
    isolated_nodes = nodes[390:]
    links = [
        (node, link_key) for n, node in enumerate(chain) for link_key in (n, n + 1)
    ]
    links += [(node, -1) for node in clique]
    labelled_df = label_connected_components(
        frame(nodes, "id"), "id", frame(links, "id", "tie"), "label"
    )
    components = [chain, clique, *([node] for node in isolated_nodes)]
    assert rows(labelled_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


def test_components_salt_hot_link_key(skewed, monkeypatch):
    hot_key_counts = []
    original_join = joins.salted_join

    def spy_salted_join(links_df, min_labels_df, hot_keys, *args):
        hot_key_counts.append(len(hot_keys.hashes))
        return original_join(links_df, min_labels_df, hot_keys, *args)

    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    links_df = skewed[0].where("key IS NOT NULL")
    min_node_by_key = {}
    expected = [
        (node, min_node_by_key.setdefault(key, node)) for node, key in rows(links_df)
    ]
    assert (
        rows(label_connected_components(links_df.select("id"), "id", links_df, "label"))
        == expected
    )
    assert hot_key_counts == [1]


def test_pagerank_handles_hub_dangling_and_unreachable_nodes(strained_spark):
    rng = Random(4)
    weights = {(0, target): rng.randint(1, 9) for target in range(1, 15)}
    weights |= {(rng.randrange(-3, 8), rng.randrange(12)): 2 for _ in range(25)}
    edges_pdf = pd.DataFrame([(*edge, weight) for edge, weight in weights.items()])
    edges_df = strained_spark.createDataFrame(edges_pdf, ["source", "target", "weight"])
    ranked_df = pagerank(edges_df, iterations=6, damping=0.85)
    assert dict(rows(ranked_df, "node", "score")) == pytest.approx(
        brute_force.pagerank(weights, 6)
    )


@pytest.mark.parametrize("hub_links", [0, 300])
def test_pagerank_does_not_reshuffle_edges_per_iteration(strained_spark, hub_links):
    weights = {(a, b): 1 + a * b % 5 for a in range(45) for b in range(45) if a != b}
    weights |= {(0, 45 + target): 1 for target in range(hub_links)}
    edges_pdf = pd.DataFrame([(*edge, weight) for edge, weight in weights.items()])
    edges_df = strained_spark.createDataFrame(edges_pdf, ["source", "target", "weight"])
    large_shuffle_counts = []
    for iterations in (1, 6):
        with recorded_shuffles(strained_spark) as shuffle_sizes:
            ranked_df = pagerank(edges_df, iterations, damping=0.85)
        large_shuffle_counts.append(
            sum(
                size >= len(weights)
                for size in shuffle_sizes + collect_shuffle_row_counts(ranked_df)
            )
        )
    assert large_shuffle_counts[0] == large_shuffle_counts[1]
    assert dict(rows(ranked_df, "node", "score")) == pytest.approx(
        brute_force.pagerank(weights, 6)
    )


def test_consecutive_pairs_shuffles_input_once(spark):
    input_df = spark.range(0, 1000, 1, 10).selectExpr(
        "id % 2 AS team", "id % 100 AS block", "id"
    )
    input_df = input_df.withColumn("value", expr("block * 1000 + id"))
    pairs_df = consecutive_pairs(input_df, "team", ["block"], "value")
    assert sum(collect_shuffle_row_counts(pairs_df)) <= 1100 and pairs_df.count() == 998


@pytest.mark.parametrize("small_side", [similar_texts.SMALL_SIDE, 1])
def test_finds_all_pairs_within_two_edits_in_skewed_buckets(
    frame, monkeypatch, small_side
):
    monkeypatch.setattr(similar_texts, "SMALL_SIDE", small_side)
    rng = Random(5)
    suffixes = {"".join(rng.choices("aб🎻", k=rng.randrange(10))) for _ in range(160)}
    texts = sorted(suffixes) + [
        f"the royal orchestra {suffix}" for suffix in sorted(suffixes)[::2]
    ]
    pairs_df = similar_texts.find_pairs_within_two_edits(
        frame(list(enumerate(sorted(texts))), "id", "text")
    )
    assert rows(
        pairs_df, "left_text", "right_text", "distance"
    ) == brute_force.close_pairs(texts)


def test_kmeans_recovers_separated_clusters_from_degenerate_initialization(frame):
    corners = [(0.0, 0.0), (0.0, 9.0), (9.0, 0.0)]
    points = [
        (n, [x + offset / 10, y], 0)
        for n, (x, y) in enumerate(corners)
        for offset in (-1, 0, 1)
    ]
    clustered_df = kmeans(
        frame(points, "corner", "point", "cluster"), clusters=3, width=2, tolerance=0
    )
    corners_by_cluster = defaultdict(set)
    for corner, cluster, distance in rows(
        clustered_df, "corner", "cluster", "distance"
    ):
        corners_by_cluster[cluster].add(corner)
        assert distance < 0.011
    assert sorted(map(sorted, corners_by_cluster.values())) == [[0], [1], [2]]


def test_detects_change_points_only_at_distribution_shifts(frame):
    rng = Random(6)
    distributions = {
        1: [(9, 1, 1)] * 8 + [(1, 9, 1)] * 10 + [(1, 1, 9)] * 6,
        2: [(5, 3, 1)] * 24,
    }
    distributions[3] = [(9, 1, 1), (1, 1, 9)]
    counts = [
        (series, step, item, 10 * weight + rng.randint(-3, 3))
        for series, steps in distributions.items()
        for step, weights in enumerate(steps)
        for item, weight in enumerate(weights)
    ]
    segment_starts_df = detect_change_points(
        frame(counts, "series", "step", "item", "count"), 3, evidence=4.0
    )
    assert rows(segment_starts_df) == [(1, 0), (1, 8), (1, 18), (2, 0), (3, 0)]


def test_logistic_regression_fit_and_roc_auc(frame):
    rng = Random(7)
    train_df = frame(
        [(x / 9, rng.random() < x / 9) for x in [*range(10)] * 30], "x", "label"
    )
    assert fit_logistic(train_df.where("label"), ["x"], "label") is None
    scored_df = train_df.withColumn(
        "score", fit_logistic(train_df, ["x"], "label").probability()
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.label.mean(), abs=0.001)
    expected_auc = brute_force.area_under_roc(scored_pdf.x, scored_pdf.label)
    assert rows(compute_roc_auc(scored_df, ["x", "score"], "label")) == [
        pytest.approx((expected_auc, expected_auc))
    ]

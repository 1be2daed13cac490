"""Tests that decontamination finds benchmark items at any offset and keeps clean documents."""

from collections import Counter

import numpy as np
import pytest

from playledger.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from playledger.llm.simhash import HammingIndex, fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_words,
    text,
)
from tests.support.results import rows


def benchmark(spark, items):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def best_window_score(document: list[str], item: list[str]) -> float:
    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    item_shingles = count_shingles(item)
    starts = range(max(len(document) - len(item), 0) + 1)
    windows = (count_shingles(document[start : start + len(item)]) for start in starts)
    return max(
        2 * (window & item_shingles).total() / (window.total() + item_shingles.total())
        for window in windows
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 14, 19])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    simhashes = rng.integers(0, 2**64, 200, np.uint64)
    flip_mask = rng.permuted(
        np.arange(64) < radius + np.arange(200)[:, None] % 2, axis=1
    )
    probes = simhashes ^ np.packbits(flip_mask).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ simhashes) <= radius)
    assert np.array_equal(HammingIndex(simhashes, radius).near(probes), expected)


def test_sliding_fingerprints_match_per_window_computation():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**63, 50)
    weights = rng.integers(1, 65, 50)
    starts = np.array([0, 1, 4, 30, 43])
    zero_offset = np.array([0])
    expected = [
        fingerprints(hashes[start:], weights[start:], zero_offset, 7)[0]
        for start in starts
    ]
    assert fingerprints(hashes, weights, starts, 7).tolist() == expected


def test_matches_agree_with_brute_force_window_scan(spark):
    items = [generate_words(item_id, 14 + 3 * item_id) for item_id in range(20)]
    documents = []
    for doc_id in range(100):
        injected = list(items[doc_id % 20])
        for edit in range(doc_id // 20):
            injected[(7 * doc_id + 13 * edit) % len(injected)] = "changed"
        documents.append(
            [
                *generate_words(100 + doc_id, doc_id % 7),
                *injected,
                *generate_words(300, doc_id % 3),
            ]
        )
    corpus = make_corpus(spark, enumerate(map(" ".join, documents)))
    benchmark_items = benchmark(spark, enumerate(map(" ".join, items)))
    actual, unpruned = (
        collect_by_id(find_contamination(corpus, benchmark_items, settings), "matches")
        for settings in (
            MatchSettings(index_bytes=50_000),
            MatchSettings(every_window=True),
        )
    )
    assert actual == unpruned
    exact_scores = [
        best_window_score(words, items[doc_id % 20])
        for doc_id, words in enumerate(documents)
    ]
    for doc_id, similarity in enumerate(exact_scores):
        assert actual[doc_id] or similarity < 0.9
        for match in actual[doc_id]:
            assert (
                match.item_id == doc_id % 20 and 0.75 <= match.similarity <= similarity
            )
    assert sum(map(len, actual.values())) >= 0.95 * sum(
        score >= 0.75 for score in exact_scores
    )


def test_multiple_fingerprints_improve_recall_at_threshold(spark):
    # Changing one word alters 5 of an item's 20 shingles, giving a similarity of exactly 0.75.
    items = [generate_words(item_id, 24) for item_id in range(1000)]
    edited = make_corpus(
        spark,
        enumerate(" ".join([*item[:12], "changed", *item[13:]]) for item in items),
    )
    benchmark_items = benchmark(spark, enumerate(map(" ".join, items)))
    missed_with_single, missed_with_multiple = (
        drop_contaminated(edited, benchmark_items, settings).count()
        for settings in (MatchSettings(fingerprints=1), MatchSettings())
    )
    assert missed_with_single > 40 and missed_with_multiple <= 3


def test_matches_despite_case_punctuation_and_length_but_ignores_shared_instructions(
    spark,
):
    instruction = text(1, 60)
    chinese = "今天的天气非常好我们一起去公园散步吧"
    items = [
        (item_id, f"{instruction} {text(10 + item_id, 8)}") for item_id in range(20)
    ]
    items += [(30, text(2, 20)), (30, text(2, 20)), (31, chinese)]
    items += [(32, "One!"), (33, None), (34, "")]
    texts = [
        f"{instruction} {text(99, 8)}",
        f"{text(3, 200_000)} {',\n'.join(generate_words(2, 20)).upper()}! {text(2, 20)}",
        f"他说：{chinese}。",
        " ".join(generate_words(2, 20)[:17]),
        items[4][1],
        "one more",
    ]
    documents = make_corpus(spark, [*enumerate(texts), *enumerate(EDGE_CASE_TEXTS, 10)])
    actual = rows(
        find_contamination(documents, benchmark(spark, items)), "doc_id", "matches"
    )
    positions = [
        (doc_id, match.item_id, match.word)
        for doc_id, matches in actual
        for match in matches
    ]
    assert len(actual) == len(texts) + len(EDGE_CASE_TEXTS)
    assert positions == [
        (1, 30, 200_000),
        (2, 31, 2),
        (3, 30, 0),
        (4, 4, 0),
        (13, 32, 0),
    ]


def test_filters_rows_with_duplicate_or_null_ids_independently(spark):
    item = text(1, 20)
    documents = make_corpus(
        spark, [(1, item), (1, item), (1, "clean"), (None, item), (None, None)]
    )
    cleaned = drop_contaminated(documents, benchmark(spark, [(None, item)]))
    assert cleaned.columns == documents.columns
    assert rows(cleaned, "doc_id", "text") == [(None, None), (1, "clean")]


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    records = [(1, text(1, 20))]
    assert rows(
        find_contamination(make_corpus(spark, records), benchmark(spark, []))
    ) == [(1, [])]
    assert (
        rows(find_contamination(make_corpus(spark, []), benchmark(spark, records)))
        == []
    )

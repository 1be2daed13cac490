"""Tests that the Jaccard join produces the same groups as a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from playledger.llm import jaccard_join, selection, shingle_census
from playledger.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from playledger.llm.prefix_signatures import PrefixScheme
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    reference_components,
    generate_words,
    text,
)
from tests.support.results import rows


def brute_force_groups(texts: list[str | None]) -> list[tuple]:
    tokenized = [(doc_text or "").encode().lower().split() for doc_text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]
    roots = reference_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def variants(seed: int, num_words: int, num_variants: int, max_edits: int) -> list[str]:
    rng, texts = random.Random(seed), []
    for i in range(num_variants):
        edited = generate_words(seed, num_words)
        for _ in range(rng.randint(0, max_edits)):
            edited[rng.randrange(num_words)] = f"edit{i % 40}"
        texts.append(" ".join(edited[rng.randint(0, 2 * max_edits) :]))
    return texts


@pytest.mark.parametrize("percent", [50, 75, 100])
@pytest.mark.parametrize("bounds", [(), (3,), (2, 5), (0, 0, 4)])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(percent, bounds):
    scheme = PrefixScheme(percent, bounds)
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 70), *range(70, 700, 9)]:
        tokens = rng.integers(-(2**63), 2**63, union_size)
        frequencies = np.sort(rng.integers(0, 8, union_size))[::-1]
        overlap = scheme.least_overlap(union_size)
        split = rng.integers(overlap, union_size + 1)
        left, right = (
            dict(zip(*scheme.signatures(tokens[indices], frequencies[indices])))
            for indices in (np.r_[:split], np.r_[:overlap, split:union_size])
        )
        assert any(
            min(left[signature], right[signature]) >= overlap
            for signature in left.keys() & right
        )


def test_indexes_frequent_tokens_in_combinations_and_rare_tokens_individually():
    tokens = np.random.default_rng(0).integers(0, 2**63, 200)
    singles, pairs, triples = (
        set(PrefixScheme().signatures(tokens, np.full(200, frequency))[0])
        for frequency in (0, 100, 10_000)
    )
    assert len(singles) == 51 < len(pairs) < 1000 and 51 < len(triples) < 1000
    assert not (singles & pairs or singles & triples or pairs & triples)


@pytest.mark.parametrize("filtered", [-1, selection.MAX_FILTERED_KEYS])
def test_groups_match_brute_force_without_key_broadcast(
    strained_spark, monkeypatch, filtered
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(selection, "MAX_FILTERED_KEYS", filtered)
    monkeypatch.setattr(shingle_census, "BLOCK_BYTES", 3000)
    chain_words = generate_words(1, 400)
    shared_prefix = text(2, 64)
    long_text = text(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 330, 7)),
        *(
            f"{shared_prefix} {text(100 + suffix_length, suffix_length)}"
            for suffix_length in range(3, 40)
        ),
        *variants(4, 150, 90, 9),
        *variants(5, 30, 40, 2),
        *(text(6, 10), text(6, 12), text(7, 12), text(7, 15)),
        *("two\nwords", "TWÖ WORDS", "twö words", long_text, f"{long_text} end"),
    ]
    random.Random(0).shuffle(texts)
    documents = make_corpus(strained_spark, enumerate(texts))
    actual = find_near_duplicate_groups(documents, scheme=PrefixScheme(75, (4, 40)))
    assert rows(actual) == brute_force_groups(texts)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_merges = jaccard_join._merges

    def spy_merges(pairs, *args):
        pair_counts.append(
            pairs.selectExpr("node", "one.node AS partner").distinct().count()
        )
        return original_merges(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_merges", spy_merges)
    texts = [f"{variant} own{i}" for i, variant in enumerate(variants(1, 200, 800, 1))]
    assert set(
        rows(
            find_near_duplicate_groups(make_corpus(spark, enumerate(texts))),
            "component_id",
        )
    ) == {(0,)}
    assert sum(pair_counts) < 30 * len(texts)


def test_treats_duplicate_ids_as_one_document_and_keeps_null_ids(spark):
    duplicate, other = text(1, 30), text(2, 30)
    expected = [
        (None, duplicate),
        (1, duplicate),
        (1, duplicate),
        (3, other),
        (3, text(3, 30)),
        (4, None),
        (5, None),
    ]
    documents = make_corpus(
        spark, [*expected, (2, duplicate), (2, duplicate), (9, duplicate.upper())]
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert [doc_id for (doc_id,) in rows(deduplicated, "doc_id")] == [
        doc_id for doc_id, _ in expected
    ]


def test_duplicate_id_uses_same_text_for_shingle_count_and_matching(spark):
    records = [(i // 2, text(i, 40 + i)) for i in range(12)]
    near_duplicates = [
        (100 + i, f"{doc_text} more") for i, (_, doc_text) in enumerate(records)
    ]
    actual = rows(
        find_near_duplicate_groups(make_corpus(spark, records + near_duplicates))
    )
    matched = sorted(
        (root, size - 1) for doc_id, size, root in actual if doc_id != root
    )
    assert matched == [(doc_id, size) for doc_id, size, _ in actual[:6]]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []

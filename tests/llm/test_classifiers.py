"""Tests that the quality and toxicity classifiers train on a bounded sample and generalize."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm.quality import fit_embeddings, score_quality, train_quality
from playledger.llm.toxicity import score_toxicity, train_toxicity
from playledger.llm.training import SampleLimits, collect_labelled_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_words,
    text,
)


def good_or_junk(number: int) -> str:
    words = generate_words(number, 20 + number % 90)
    if number % 2:
        return " ".join(words)
    # Synthetic low-quality text: all caps, excess symbols or repeated words.
    noise_fns = [
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w}$$$",
        lambda w: f"{w} {w} {w} {w}",
    ]
    return " ".join(map(noise_fns[number % 3], words))


def rude_or_clean(number: int) -> str:
    # "Grumbl" is a synthetic toxic term whose suffix varies between documents.
    toxic_words = [
        f"Grumbl{suffix}" for suffix in generate_words(-number, 2 * (number % 2))
    ]
    return " ".join([*generate_words(number, 20 + number % 90), *toxic_words])


def labels(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id long, label int")


CLASSIFIERS = pytest.mark.parametrize(
    "train, score, write",
    [
        (train_quality, score_quality, good_or_junk),
        (train_toxicity, score_toxicity, rude_or_clean),
    ],
)


@CLASSIFIERS
def test_classifies_unseen_documents_and_scores_edge_cases(spark, train, score, write):
    edge_cases = [*enumerate(EDGE_CASE_TEXTS, 1000), (None, "no id"), (1, write(1))]
    documents = make_corpus(
        spark, [*((doc_id, write(doc_id)) for doc_id in range(400)), *edge_cases]
    )
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(200)),
        (1000, 0),
        (300, None),
        (None, 1),
    ]
    scored = score(documents, train(documents, labels(spark, label_rows), "label"))
    scores = collect_by_id(scored, "score")
    assert (
        sum((scores[doc_id] >= 0.5) == doc_id % 2 for doc_id in range(200, 400)) >= 196
    )
    assert all(0 <= value <= 1 for value in scores.values())
    assert scores[1000] == scores[1001] and scored.count() == 400 + len(edge_cases)

    repartitioned = documents.repartition(5)
    rescored = score(
        repartitioned, train(repartitioned, labels(spark, label_rows[::-1]), "label")
    )
    assert collect_by_id(rescored, "score") == pytest.approx(scores)


@CLASSIFIERS
def test_scoring_does_not_truncate_long_texts(spark, train, score, write):
    documents = make_corpus(spark, ((doc_id, write(doc_id)) for doc_id in range(100)))
    train_labels = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(100)])
    prefix = text(0, 200_000)
    suffixes = [" ".join(map(write, range(label, 3000, 2))) for label in (0, 1)]
    long_documents = make_corpus(
        spark, enumerate(f"{prefix} {suffix}" for suffix in suffixes)
    )
    scores = collect_by_id(
        score(long_documents, train(documents, train_labels, "label")), "score"
    )
    assert scores[0] < scores[1]


@CLASSIFIERS
def test_scores_default_to_one_half_without_labels(spark, train, score, write):
    model = train(make_corpus(spark, []), labels(spark, []), "label")
    scored = score(make_corpus(spark, [(1, write(1)), (2, None)]), model)
    assert collect_by_id(scored, "score") == {1: 0.5, 2: 0.5}
    assert score(make_corpus(spark, []), model).collect() == []


def test_sample_respects_row_and_size_limits_without_truncating(spark):
    documents = make_corpus(
        spark, [*((doc_id, "x" * 99) for doc_id in range(100)), (100, "x" * 5000)]
    )
    train_labels = labels(spark, [(doc_id, 1) for doc_id in range(101)])
    row_limited, _ = collect_labelled_sample(
        documents, train_labels, "label", SampleLimits(7, 10_000)
    )
    size_limited, _ = collect_labelled_sample(
        documents, train_labels, "label", SampleLimits(100, 2000)
    )
    assert (row_limited.to_pylist(), size_limited.to_pylist()) == (
        ["x" * 99] * 7,
        ["x" * 99] * 20,
    )


def test_fit_peak_memory_is_small_multiple_of_sample_size():
    texts = pa.array(map(good_or_junk, range(3000)))
    tracemalloc.start()
    try:
        vectors, _ = fit_embeddings(texts, np.arange(3000) % 2, epochs=1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes - vectors.nbytes < 8 * texts.nbytes

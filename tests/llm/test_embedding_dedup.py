"""Tests for index-based embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from playledger.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from tests.llm.support import CONFLICTING_COLUMNS, reference_components
from tests.support.results import rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_vectors_df(spark, records):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def run_vector_dedup(spark, embeddings, labels, settings=IndexSettings()):
    records = zip(range(len(embeddings)), embeddings.tolist(), labels.tolist())
    return rows(
        find_near_duplicate_vectors(make_vectors_df(spark, records), settings=settings)
    )


def brute_force_dedup(embeddings, labels):
    normalized = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    roots = reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(2500, 64))
    embeddings = np.vstack([base, base + rng.normal(0, 0.19, base.shape)])
    labels = np.zeros(len(embeddings), int)
    actual_degrees = np.array(
        run_vector_dedup(spark, embeddings, labels, IndexSettings(list_size=16))
    )[:, 1]
    exact_degrees = np.array(brute_force_dedup(embeddings, labels))[:, 1]
    assert (actual_degrees <= exact_degrees).all() and 1000 < exact_degrees.sum() < 4500
    assert actual_degrees.sum() >= 0.98 * exact_degrees.sum()


def test_tiling_skewed_inverted_list_preserves_exact_counts(strained_spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + rng.normal(0, 0.1, (300, 16))
    arc = np.pad(
        [[math.cos(i / 6), math.sin(i / 6)] for i in range(30)], [(0, 0), (0, 14)]
    )
    embeddings = rng.permutation(
        np.vstack([cluster, cluster[:40], 3 * cluster[:5], arc, arc])
    )
    labels = (np.arange(len(embeddings)) % 9 == 0).astype(int)
    settings = IndexSettings(recall=1.1, tile_members=40, tile_queries=90)
    assert run_vector_dedup(
        strained_spark, embeddings, labels, settings
    ) == brute_force_dedup(embeddings, labels)


def test_invalid_vectors_do_not_match_even_exact_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    records = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    records += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    records += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (3, [1.0, 2.0], 2),
    ]
    records += [(4, [1.0, 2.0, 0.0], 1), (5, [1.0, 2.0, 0.1], 1), (6, [-1.0, -2.0], 1)]
    assert rows(find_near_duplicate_vectors(make_vectors_df(spark, records))) == [
        *(
            (1, 1, 1, True),
            (2, 1, 1, False),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (5, 1, 4, False),
        ),
        *(
            (singleton_id, 0, singleton_id, True)
            for singleton_id in (6, *range(10, 22), 30, 31)
        ),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []

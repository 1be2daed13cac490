"""Broadcast, Bloom filter and shuffle strategies select the same rows."""

import pytest
from pyspark.sql.functions import col, expr, lit

from playledger.llm import selection
from playledger.llm.columns import document_key
from playledger.llm.selection import filter_by_keys, flag_bloom_candidates
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support.results import rows

PAIRS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "other"),
    (None, "one"),
    (None, None),
]
LIMITS = {"broadcast": (100, 100), "filter": (-1, 100), "shuffle": (-1, -1)}


@pytest.fixture(params=LIMITS)
def documents(request, strained_spark, monkeypatch):
    for name, limit in zip(
        ("MAX_BROADCAST_KEYS", "MAX_FILTERED_KEYS"), LIMITS[request.param]
    ):
        monkeypatch.setattr(selection, name, limit)
    conflicting_columns = dict.fromkeys(["suspect", "bitmap", "_listed"], lit("extra"))
    return make_corpus(strained_spark, PAIRS).withColumns(conflicting_columns)


def test_semi_and_anti_joins_split_rows_by_key(documents):
    is_selected = col("text").eqNullSafe("one")
    keys_df = documents.where(is_selected).select(document_key())
    for how, predicate in (("left_semi", is_selected), ("left_anti", ~is_selected)):
        actual_df = filter_by_keys(documents, document_key(), keys_df, how)
        assert (actual_df.dtypes, rows(actual_df)) == (
            documents.dtypes,
            rows(documents.where(predicate)),
        )


def test_filter_by_keys_handles_narrower_key_type_and_empty_keys(documents):
    key = col("doc_id").cast("int")
    ids_df = documents.sparkSession.range(3, 5)
    assert rows(filter_by_keys(documents, key, ids_df, "left_semi"), "doc_id") == [
        (3,),
        (3,),
        (3,),
        (4,),
    ]
    assert filter_by_keys(documents, key, ids_df.limit(0), "left_anti").count() == len(
        PAIRS
    )


@pytest.mark.parametrize(
    "most_bytes, least, most", [(2**20, 0.0, 0.03), (2**14, 0.2, 0.4)]
)
def test_undersized_bloom_filter_adds_only_false_positives(
    spark, monkeypatch, most_bytes, least, most
):
    monkeypatch.setattr(selection, "MAX_FILTER_BYTES", most_bytes)
    flagged_df = flag_bloom_candidates(
        spark.range(150_000).toDF("key"), spark.range(50_000).toDF("key"), 50_000
    )
    pass_rates = dict(
        rows(flagged_df.groupBy(expr("key < 50000")).agg(expr("avg(int(suspect))")))
    )
    assert pass_rates[True] == 1 and least < pass_rates[False] < most

"""Tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playledger.llm import queries
from playledger.llm.tokenizer_files import read_tokenizer
from playledger.plans.plain_sql import plain_sql
from playledger.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus, text
from tests.support.results import rows


def column_by_id(location: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{location}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def sha256(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


@pytest.mark.parametrize("query", [queries.jaccard_groups, queries.deduplicated_lines])
def test_query_matches_reference_sql(spark, medium_sample, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_sample}/documents.parquet").create_view("documents")
        expected = conn.sql(plain_sql(query))
        actual = query(spark, medium_sample)
        assert (actual.columns, rows(actual)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


@pytest.mark.parametrize(
    "query, label, accuracy",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, medium_sample, query, label, accuracy
):
    true_labels = column_by_id(medium_sample, "labels", label)
    result = query(spark, medium_sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    eval_rows = [row for row in result if row.held_out and row.doc_id in true_labels]
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in eval_rows
    ) >= accuracy * len(eval_rows)


def test_token_digests_match_reference_tokenizer(spark, small_sample):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER_FILE))
    texts = column_by_id(small_sample, "documents", "text")
    encoded = {
        doc_id: tokenizer.encode(doc_text).ids
        for doc_id, doc_text in sorted(texts.items())
    }
    assert rows(queries.bpe_digests(spark, small_sample)) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in encoded.items()
    ]
    token_counts = collect_by_id(
        queries.token_record_digests(spark, small_sample), "n_tokens"
    )
    assert token_counts == {doc_id: len(ids) + 1 for doc_id, ids in encoded.items()}


def test_flags_only_documents_containing_benchmark_items(spark, medium_sample):
    items = [
        item.casefold()
        for item in column_by_id(medium_sample, "benchmark", "text").values()
    ]
    texts = column_by_id(medium_sample, "documents", "text")
    expected = {
        doc_id: any(item in doc_text.casefold() for item in items)
        for doc_id, doc_text in texts.items()
    }
    assert (
        collect_by_id(
            queries.benchmark_contamination(spark, medium_sample), "contaminated"
        )
        == expected
    )
    assert any(expected.values())


def test_scan_queries_summarise_their_findings(spark, tmp_path):
    # The token below is a fake credential used only for testing.
    notices = "CC BY-NC, under the MIT license. CC0 1.0 Universal"
    texts = [f"é token='9f3a7c1e0b5d28469f3a'. {notices}", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    pattern_spans = "assign:2:29,hex:9:29"
    assert rows(queries.secret_spans(spark, str(tmp_path))) == [
        (1, 1, 0, 1, sha256(pattern_spans), f"{pattern_spans},entropy_hex:9:29"),
        (2, 0, 0, 0, sha256(""), ""),
    ]
    assert rows(queries.license_labels(spark, str(tmp_path))) == [
        (1, 14, 2, 3, 6, "cc-by-nc,mit", "cc-by-nc,cc0,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def with_metadata(spark, pairs):
    return make_corpus(spark, pairs).selectExpr(
        "*",
        "'site' AS source",
        "string(NULL) AS lang",
        "bigint(length(text)) AS n_chars",
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    item = text(500, 30)
    high_quality = {doc_id: text(doc_id, 60) for doc_id in range(60)}
    # Synthetic low-quality documents.
    low_quality = {
        doc_id: text(doc_id, 60).upper().replace(" ", "!!! ")
        for doc_id in range(100, 130)
    }
    with_footer = {
        doc_id: f"{text(doc_id, 60)}\n{text(600, 9)}" for doc_id in range(200, 206)
    }
    to_drop = {300: text(600, 9), 301: high_quality[1], 302: f"{high_quality[2]} mine"}
    to_drop[303] = f"{text(7000, 40)} {item}"
    docs = with_metadata(
        spark, (high_quality | low_quality | with_footer | to_drop).items()
    )
    labelled_ids = [*high_quality, *low_quality]
    labels = pa.table(
        {
            "doc_id": labelled_ids,
            "quality": [int(doc_id in high_quality) for doc_id in labelled_ids],
        }
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    dropped_ids, expected_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage_input, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in set(rows(stage_input, "doc_id"))
                - set(rows(docs, "doc_id"))
            }
        )
    assert dropped_ids == [set(low_quality), {300}, {301, 302}, {303}, set()]
    assert collect_by_id(stage_input, "n_chars")[200] == len(text(200, 60))
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER_FILE))
    assert collect_by_id(docs, "ids")[200] == tokenizer.encode(text(200, 60)).ids


def test_keeps_one_intact_copy_of_heavily_duplicated_text(spark, tmp_path):
    duplicate_text = f"{text(1, 30)}\n{text(2, 30)}"
    footer = text(3, 9)
    texts = [duplicate_text] * 20 + [text(seed, 60) for seed in range(100, 140)]
    docs = with_metadata(
        spark, enumerate(f"{doc_text}\n{footer}" for doc_text in texts)
    )
    for stage in (
        corpus_pipeline.deduplicate_lines,
        corpus_pipeline.deduplicate_documents,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert rows(docs, "doc_id", "text") == [
        (0, duplicate_text),
        *enumerate(texts[20:], 20),
    ]


@pytest.mark.parametrize(
    "pairs", [[], [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]]
)
def test_empty_and_edge_case_inputs_pass_through_without_labels_or_benchmark(
    spark, tmp_path, pairs
):
    with_metadata(spark, pairs).write.parquet(str(tmp_path / "documents.parquet"))
    empty_column = pa.array([], pa.int64())
    pq.write_table(
        pa.table({"doc_id": empty_column, "quality": empty_column}),
        tmp_path / "labels.parquet",
    )
    items = pa.table({"item_id": empty_column, "text": empty_column.cast(pa.string())})
    pq.write_table(items, tmp_path / "benchmark.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == len(pairs)

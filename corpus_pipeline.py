"""From raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous one. Results are materialized as Parquet in the
shared scratch directory, so losing an executor only reruns tasks of the current stage.
``sf_dir`` contains the tables ``documents``, ``labels`` and ``benchmark``.

In every stage, texts are never truncated, empty input produces empty output, and duplicate rows
are kept or dropped together. All stages but the last preserve the input columns, whatever their
names; nulls in columns that a stage does not use have no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from playledger.llm import bpe
from playledger.llm.boilerplate import drop_boilerplate
from playledger.llm.decontamination import drop_contaminated
from playledger.llm.jaccard_join import drop_near_duplicates
from playledger.llm.quality import filter_by_quality, train_quality
from playledger.llm.queries import (
    QUALITY_THRESHOLD,
    TOKENIZER_FILE,
    read_table,
    training_labels,
)
from playledger.llm.tokenizer_files import read_tokenizer
from playledger.sizing import repartition_if_small
from playledger.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-scoring documents.

    Null text is scored as empty. A score of exactly 0.5 passes. Without labels, all rows are kept.
    """
    model = train_quality(docs, training_labels(spark, sf_dir))
    return filter_by_quality(
        repartition_if_small(docs, "doc_id"), model, QUALITY_THRESHOLD
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``.

    Documents containing only boilerplate are dropped. Documents with no boilerplate (including null
    or empty text) or a null source are unchanged. Duplicates count as one page, so a frequently
    duplicated text is not mistaken for boilerplate, and the next stage keeps one copy.
    """
    row_without_text = struct("*").withField("text", lit("")).alias("row")
    packed = docs.select("doc_id", "source", "text", row_without_text)
    cleaned = drop_boilerplate(packed, col("source"), copies_once=True)
    row = col("row").withField("text", col("text"))
    updated_row = row.withField(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
    return (
        cleaned.where((col("n_dropped") == 0) | col("text").rlike(r"\S"))
        .select(when(col("n_dropped") > 0, updated_row).otherwise(row).alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each group of exact and near duplicates.

    Texts without words and rows with a null doc_id are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, token count, token ids and the SHA-256 of the decoded text."""
    return bpe.round_trip(docs, read_tokenizer(TOKENIZER_FILE)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents at ``sf_dir``, and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

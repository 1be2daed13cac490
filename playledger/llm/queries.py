"""Queries that run each corpus operator on a full table with production parameters.

``location`` contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from playledger.llm import bpe
from playledger.llm.boilerplate import drop_boilerplate
from playledger.llm.decontamination import find_contamination
from playledger.llm.embedding_dedup import find_near_duplicate_vectors
from playledger.llm.jaccard_join import find_near_duplicate_groups
from playledger.llm.license_scan import scan_licenses
from playledger.llm.quality import score_quality, train_quality
from playledger.llm.secret_scan import RULES, scan_secrets
from playledger.llm.token_records import read_records, write_records
from playledger.llm.tokenizer_files import read_tokenizer
from playledger.llm.toxicity import score_toxicity, train_toxicity
from playledger.llm.training import held_out
from playledger.sizing import repartition_if_small
from playledger.sources.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``location``."""
    return spark.read.parquet(f"{location}/{table_name}.parquet")


def _read_documents(spark: SparkSession, location: str) -> DataFrame:
    return repartition_if_small(read_table(spark, location, "documents"), "doc_id")


def training_labels(spark: SparkSession, location: str) -> DataFrame:
    """Return the labels of the training split, excluding held-out documents."""
    return read_table(spark, location, "labels").where(~held_out())


def _to_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out().alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's probability of high quality. Training excludes the held-out third."""
    documents = read_table(spark, location, "documents")
    model = train_quality(documents, training_labels(spark, location))
    return _to_predictions(
        score_quality(repartition_if_small(documents, "doc_id"), model),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's probability of being toxic. Training excludes the held-out third."""
    documents = read_table(spark, location, "documents")
    model = train_toxicity(documents, training_labels(spark, location))
    return _to_predictions(
        score_toxicity(repartition_if_small(documents, "doc_id"), model),
        TOXICITY_THRESHOLD,
    )


def jaccard_groups(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document to a near-duplicate group (five-word shingles, Jaccard >= 0.75)."""
    return find_near_duplicate_groups(read_table(spark, location, "documents"))


def embedding_groups(spark: SparkSession, location: str) -> DataFrame:
    """Find each vector's near-duplicate links and group (same label, cosine similarity >= 0.98)."""
    return find_near_duplicate_vectors(read_table(spark, location, "embeddings"))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    benchmark = read_table(spark, location, "benchmark")
    return find_contamination(_read_documents(spark, location), benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "array_join(cast(matches.item_id AS array<string>), ',') AS items",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
    )


def license_labels(spark: SparkSession, location: str) -> DataFrame:
    """Return the licenses detected in each document.

    The ``base`` columns cover exact phrase matches; ``labels`` also includes template matches.
    """
    return scan_licenses(_read_documents(spark, location)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def bpe_digests(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, location), read_tokenizer(TOKENIZER_FILE)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_record_digests(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as token records to a scratch folder, then read and summarize them."""
    output_path = scratch_folder(spark, "token-records")
    documents = read_table(spark, location, "documents")
    write_records(documents, read_tokenizer(TOKENIZER_FILE), output_path, EOS_TOKEN_ID)
    return read_records(spark, output_path).selectExpr(
        "doc_id", "start", "bigint(size(ids)) AS n_tokens", "ids_crc32"
    )


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest of rule matches."""
    rule_kinds = [rule.kind for rule in RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return scan_secrets(_read_documents(spark, location)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Remove boilerplate lines, identified per source, from each document."""
    cleaned_df = drop_boilerplate(
        read_table(spark, location, "documents"), col("source")
    )
    return cleaned_df.select("doc_id", "source", "n_lines", "n_dropped", "text")

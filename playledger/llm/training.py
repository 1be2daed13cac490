"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from playledger.llm.tasks import sanitize_text


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes of text to collect for training."""

    documents: int = 10_000
    text_bytes: int = 12 * 2**20


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of ids that no model may train on."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts and their binary ``label_col`` values in a deterministic random order.

    Documents are sampled in id hash order until ``limits`` is reached, skipping any larger than a
    tenth of the byte limit. Labels other than 0 and 1, and labels with no matching document, are
    ignored. If a document has multiple labels, the maximum is used.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    order_by = (xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        documents.groupBy("doc_id")
        .agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1).alias("size"))
        .where(col("size") <= limits.text_bytes // 10)
        .join(valid_labels, "doc_id")
        .orderBy(*order_by)
        .limit(limits.documents)
        .select(
            "doc_id",
            "label",
            F.sum("size").over(Window.orderBy(*order_by)).alias("running"),
        )
        .where(col("running") <= limits.text_bytes)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = texts.withColumn("text", sanitize_text()).toArrow()
    sample = sample.sort_by([("running", "ascending"), ("text", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy()

"""Document frequencies of a corpus's shingles, shuffling about five bytes per shingle.

One row per shingle would shuffle several times the corpus size. Instead, each task pre-aggregates a
block of texts and emits one row of arrays per bucket. A shingle repeated within a block is shuffled
as a single count, so frequent shingles do not skew the buckets.

A shingle's key is its bucket plus 32 more hash bits. Colliding shingles are counted as one, which
can only overestimate frequencies and shared-shingle counts; both are used as upper bounds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, shiftrightunsigned

from playledger.llm.ragged import RaggedArray, run_start_mask
from playledger.llm.tasks import slice_texts
from playledger.llm.words import hash_words, shingles, split_words
from playledger.sizing import parallelism
from playledger.sources.scratch import materialize

BLOCK_BYTES = 4 * 2**20
# Bytes of input text per bucket. Bounds the memory of the task that aggregates a bucket.
BUCKET_BYTES = 16 * 2**20

_PARTIAL_COUNTS_SCHEMA = (
    "bucket long, lone array<int>, owner_steps array<long>, repeated array<int>, "
    "counts array<long>, nodes array<long>, sizes array<long>, shared array<long>"
)
_BUCKET_COUNTS_SCHEMA = "is_shingle boolean, key long, size long, count long"


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased.
    """
    word_ids, words = split_words(pc.ascii_lower(texts))
    hashes = shingles(word_ids.look_up(hash_words(words)), width)
    return hashes.with_values(hashes.values.view(np.int64)).counted()[0]


@dataclass(frozen=True)
class ShingleStats:
    """Shingle statistics for a corpus.

    ``texts`` has one row per ``node``, with the ``size`` of its shingle set and the number of
    shingles ``shared`` with any other text. ``frequent`` has the ``key`` and ``frequency`` of each
    shingle that is not rare.
    """

    texts: DataFrame
    frequent: DataFrame
    buckets: int

    def key_of(self, hash_col: str) -> Column:
        """Return the aggregation key for the shingle hash in ``hash_col``."""
        bucket = shiftrightunsigned(hash_col, 32) % self.buckets
        return shiftleft(bucket, 32).bitwiseOR(col(hash_col).bitwiseAND(0xFFFFFFFF))


def _find_repeated_keys(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of entries whose key totals more than 1, those keys sorted, and their totals."""
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    totals = np.add.reduceat(counts[order], starts)
    is_repeated = np.empty(len(keys), bool)
    is_repeated[order] = np.repeat(totals > 1, np.diff(starts, append=len(keys)))
    return is_repeated, keys[order[starts[totals > 1]]], totals[totals > 1]


def _compute_partial_counts(
    nodes: np.ndarray, shingle_sets: RaggedArray, n_buckets: int
) -> pa.RecordBatch:
    """Pre-aggregate one block. Singleton shingles are stored with their delta-encoded text ids."""
    keys = (
        shingle_sets.values >> 32 & 0xFFFFFFFF
    ) % n_buckets << 32 | shingle_sets.values & 0xFFFFFFFF
    is_repeated, repeated_keys, counts = _find_repeated_keys(
        keys, np.ones(len(keys), np.int64)
    )
    key_buckets = (keys >> 32).astype(np.min_scalar_type(n_buckets))
    singleton_indices = np.flatnonzero(~is_repeated)
    singleton_indices = singleton_indices[
        np.argsort(key_buckets[singleton_indices], kind="stable")
    ]
    node_buckets = (nodes[0] + np.arange(len(nodes))) % n_buckets
    node_order = np.argsort(node_buckets)
    singleton_buckets = key_buckets[singleton_indices]
    repeated_buckets = repeated_keys >> 32
    node_buckets = node_buckets[node_order]
    used_buckets = np.unique(
        np.concatenate(
            [
                singleton_buckets[run_start_mask(singleton_buckets)],
                repeated_buckets,
                node_buckets,
            ]
        )
    )

    text_ids = np.repeat(nodes, shingle_sets.lengths)[singleton_indices]
    id_deltas = np.where(
        run_start_mask(singleton_buckets), text_ids, np.diff(text_ids, prepend=0)
    )
    columns = {
        "lone": (keys[singleton_indices].astype(np.int32), singleton_buckets),
        "owner_steps": (id_deltas, singleton_buckets),
        "repeated": (repeated_keys.astype(np.int32), repeated_buckets),
        "counts": (counts, repeated_buckets),
        "nodes": (nodes[node_order], node_buckets),
        "sizes": (shingle_sets.lengths[node_order], node_buckets),
        "shared": (shingle_sets.where(is_repeated).lengths[node_order], node_buckets),
    }
    arrays = {
        name: RaggedArray.of_groups(*parts, used_buckets).to_arrow()
        for name, parts in columns.items()
    }
    return pa.record_batch({"bucket": used_buckets, **arrays})


def _build_count_rows(is_shingle: bool, keys: np.ndarray, sizes, counts) -> pa.Table:
    columns = {"is_shingle": is_shingle, "key": keys, "size": sizes, "count": counts}
    return pa.table(
        {name: np.full(len(keys), values) for name, values in columns.items()}
    )


def _merge_partial_counts(parcels: pa.Table) -> pa.Table:
    """Merge one bucket's partial counts into repeated-shingle totals and per-text shared counts."""
    names = [name for name in parcels.column_names if name != "bucket"]
    arrays = {
        name: RaggedArray.of_arrow(parcels[name].combine_chunks()) for name in names
    }
    flattened = {name: array.values for name, array in arrays.items()}
    id_deltas = arrays["owner_steps"]
    prefix_sums = np.cumulative_sum(id_deltas.values, include_initial=True)
    text_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[id_deltas.offsets[:-1]], id_deltas.lengths
    )
    is_repeated, repeated_keys, totals = _find_repeated_keys(
        np.concatenate([flattened["lone"], flattened["repeated"]]),
        np.concatenate([np.ones(len(text_ids), np.int64), flattened["counts"]]),
    )
    overlapping_ids, shared_counts = np.unique(
        text_ids[is_repeated[: len(text_ids)]], return_counts=True
    )
    keys = parcels["bucket"][0].as_py() << 32 | repeated_keys.view(np.uint32).astype(
        np.int64
    )
    return pa.concat_tables(
        [
            _build_count_rows(True, keys, 0, totals),
            _build_count_rows(False, overlapping_ids, 0, shared_counts),
            _build_count_rows(
                False, flattened["nodes"], flattened["sizes"], flattened["shared"]
            ),
        ]
    )


def compute_shingle_stats(
    texts_df: DataFrame, text_bytes: int, width: int, max_rare_frequency: int
) -> ShingleStats:
    """Count all ``width``-word shingles in (id, text) rows whose text totals ``text_bytes``.

    A shingle is rare if it occurs in at most ``max_rare_frequency`` texts.
    """
    n_buckets = max(2 * parallelism(texts_df), text_bytes // BUCKET_BYTES + 1)

    def aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], BLOCK_BYTES):
                shingle_sets = build_shingle_sets(batch["text"][row_slice], width)
                yield _compute_partial_counts(
                    batch["id"][row_slice].to_numpy(), shingle_sets, n_buckets
                )

    # Sort so that a retried task produces the same blocks and its partial counts stay consistent.
    counts_df = materialize(
        texts_df.select("id", "text")
        .sortWithinPartitions("id")
        .mapInArrow(aggregate_blocks, _PARTIAL_COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_merge_partial_counts, _BUCKET_COUNTS_SCHEMA)
        .where(f"NOT is_shingle OR count > {max_rare_frequency}")
        .groupBy("is_shingle", "key")
        .agg(F.max("size").alias("size"), F.sum("count").alias("count"))
    )
    return ShingleStats(
        counts_df.where("NOT is_shingle").selectExpr(
            "key AS node", "size", "count AS shared"
        ),
        counts_df.where("is_shingle").selectExpr("key", "count AS frequency"),
        n_buckets,
    )

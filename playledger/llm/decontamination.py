"""Detect benchmark contamination in documents using sliding-window SimHash.

For each distinct item length, a window of that length slides over the document one word at a time.
Hamming indexes return candidate items whose fingerprint is within the radius of the window's, and
candidates are verified by exact weighted shingle similarity. Windows that share too few shingles
with the benchmark to reach the threshold are pruned before fingerprinting, which saves time without
affecting recall.

Similarity is the weighted Dice coefficient: twice the shared weight over the sum of both weights.
Shingles are weighted by inverse item frequency, so instructions common to many items do not cause
false positives.
"""

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from playledger.llm.columns import document_key
from playledger.llm.ragged import RaggedArray, find_matching_indices, run_start_mask
from playledger.llm.selection import filter_by_keys
from playledger.llm.simhash import HammingIndex, fingerprints
from playledger.llm.tasks import apply_text_kernel
from playledger.llm.words import WordCache, hash_words, shingles, to_buckets
from playledger.operators.joins import lookup
from playledger.sources.scratch import materialize

FULL_WEIGHT = 64
_PREFILTER_BITS = 22
_WINDOW_BATCH_SIZE = 256
# Index memory usage per item fingerprint and per shingle, at the default radius.
_FINGERPRINT_BYTES, _SHINGLE_BYTES = 3300, 40
# In scripts written without spaces, each character is treated as a word.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_WORD_PATTERN = regex.compile(
    rf"(?V1){_UNSPACED_SCRIPTS}|[[\p{{L}}\p{{N}}\p{{M}}]--{_UNSPACED_SCRIPTS}]+"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "word": pa.int64(),
        "distance": pa.int32(),
        "similarity": pa.float64(),
    }
)
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, word: long, distance: int, similarity: double>>"
)


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds and the size limit for a broadcast index.

    A window at the ``similarity`` threshold differs from its item in about 15 of 64 bits, and falls
    within ``radius`` about 90% of the time. Only one of the independent ``fingerprints`` needs to
    be within the radius, so using three misses about 0.1% of such windows and never an exact match.
    Setting ``every_window`` disables pruning and fingerprints all windows, which returns the same
    matches but is much slower.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    radius: int = 19
    fingerprints: int = 3
    index_bytes: int = 64 * 2**20
    every_window: bool = False


class _Shingler:
    """Hashes alphanumeric word shingles, ignoring differences in case, punctuation and spacing."""

    def __init__(self, width: int):
        self.width = width

    @cached_property
    def _hash_words(self) -> WordCache:
        def hash_chunk(chunk: str) -> bytes:
            normalized = unicodedata.normalize("NFKC", chunk).casefold()
            return hash_words(_WORD_PATTERN.findall(normalized)).tobytes()

        return WordCache(hash_chunk, np.uint64)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        # Vectorised ASCII cleanup leaves far fewer distinct words to normalise individually.
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(texts), "[[:punct:]]+", " "
        )
        hashes = shingles(self._hash_words(normalized), self.width)
        return hashes.with_values(hashes.values.view(np.int64))


def _weighted_shingle_counts(hashes: np.ndarray, weights: np.ndarray) -> Counter:
    counts = Counter()
    for shingle, weight in zip(hashes.tolist(), weights.tolist()):
        counts[shingle] += weight
    return counts


def _prefilter_buckets(hashes: np.ndarray) -> np.ndarray:
    return to_buckets(hashes.view(np.uint64), _PREFILTER_BITS)


class BenchmarkIndex:
    """A search index over benchmark items, built from their item_id, shingles and weights."""

    def __init__(self, items: pa.Table, settings: MatchSettings):
        self.settings = settings
        self.shingler = _Shingler(settings.shingle_words)
        self.ids = items["item_id"].to_pylist()
        self.hashes = hashes = RaggedArray.of_arrow(items["shingles"].combine_chunks())
        self.weights = weights = RaggedArray.of_arrow(items["weights"].combine_chunks())
        self.by_size = {}
        for size in np.unique(hashes.lengths).tolist():
            item_rows = np.flatnonzero(hashes.lengths == size)
            min_item_weight = min(weights[item].sum() for item in item_rows)
            indexes = [
                self._index(item_rows, size, seed)
                for seed in range(settings.fingerprints)
            ]
            self.by_size[size] = item_rows, min_item_weight, indexes
        entries = np.stack(
            [hashes.values, weights.values, hashes.lengths[hashes.owners]]
        )
        self.known, self.known_weights, self.known_sizes = np.unique(
            entries, axis=1
        ).copy()
        self.marks = np.zeros(2**_PREFILTER_BITS, bool)
        self.marks[_prefilter_buckets(self.known)] = True

    def _index(self, items: np.ndarray, size: int, seed: int) -> HammingIndex:
        starts = np.zeros(1, np.int64)
        simhashes = [
            fingerprints(self.hashes[i], self.weights[i], starts, size, seed)
            for i in items
        ]
        return HammingIndex(np.concatenate(simhashes), self.settings.radius)

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return the best-matching window for every benchmark item found in each text."""
        hashes = self.shingler(texts)
        prefiltered = hashes.where(self.marks[_prefilter_buckets(hashes.values)])
        positions, _ = find_matching_indices(self.known, prefiltered.values)
        matches_by_row = [[] for _ in range(len(texts))]
        rows = (
            hashes.owners
            if self.settings.every_window
            else prefiltered.owners[positions]
        )
        for row in np.unique(rows):
            matches_by_row[row] = self._matches_in(hashes[row])
        return pa.array(matches_by_row, pa.list_(_MATCH_ARROW_TYPE))

    def _matches_in(self, hashes: np.ndarray) -> list[tuple]:
        positions, entries = find_matching_indices(self.known, hashes)
        matched_weights = np.zeros(len(hashes), np.int64)
        matched_weights[positions] = self.known_weights[entries]
        weights = np.where(matched_weights > 0, matched_weights, FULL_WEIGHT)
        best_matches = {}
        sizes = (
            self.known_sizes
            if self.settings.every_window
            else self.known_sizes[entries]
        )
        for size in np.unique(sizes).tolist():
            for item, start, distance in self._candidates(
                hashes, weights, matched_weights, size
            ):
                best_similarity = (
                    best_matches[item][-1] if item in best_matches else 0.0
                )
                if best_similarity == 1.0:
                    continue
                window = _weighted_shingle_counts(
                    hashes[start : start + size], weights[start : start + size]
                )
                target = _weighted_shingle_counts(self.hashes[item], self.weights[item])
                similarity = (
                    2 * (window & target).total() / (window.total() + target.total())
                )
                if (
                    similarity >= self.settings.similarity
                    and similarity > best_similarity
                ):
                    best_matches[item] = self.ids[item], start, distance, similarity
        return list(best_matches.values())

    def _candidates(
        self,
        hashes: np.ndarray,
        weights: np.ndarray,
        matched_weights: np.ndarray,
        size: int,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (item, window start, min Hamming distance) for candidates of ``size`` shingles."""
        item_rows, min_item_weight, indexes = self.by_size[size]
        width = min(size, len(hashes))
        prefix_sums = np.cumulative_sum(
            [matched_weights, weights], axis=1, include_initial=True
        )
        max_overlap, window_weights = prefix_sums[:, width:] - prefix_sums[:, :-width]
        upper_bound = 2 * max_overlap / (window_weights + min_item_weight)
        candidate_starts = np.flatnonzero(
            (upper_bound >= self.settings.similarity) | self.settings.every_window
        )
        for offset in range(0, len(candidate_starts), _WINDOW_BATCH_SIZE):
            starts = candidate_starts[offset : offset + _WINDOW_BATCH_SIZE]
            hits_by_seed = []
            for seed, index in enumerate(indexes):
                simhashes = fingerprints(hashes, weights, starts, width, seed)
                windows, items = index.near(simhashes)
                distances = np.bitwise_count(simhashes[windows] ^ index.prints[items])
                hits_by_seed.append(
                    np.stack([item_rows[items], starts[windows], distances])
                )
            hits = np.hstack(hits_by_seed)
            hits = hits[:, np.lexsort(hits[::-1])]
            yield from zip(
                *hits[:, run_start_mask(hits[0]) | run_start_mask(hits[1])].tolist()
            )


def _build_weighted_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each item's ordered shingles, weighted by inverse frequency across distinct texts."""
    spark = benchmark.sparkSession
    shingler = _Shingler(width)
    hashes = apply_text_kernel(
        spark, lambda texts: shingler(texts).to_arrow(), "array<long>"
    )
    item_shingles = materialize(
        benchmark.select(col("item_id").cast("long"), "text")
        .distinct()
        .select("item_id", xxhash64("text").alias("wording"), posexplode(hashes))
    )
    weight = ceil(FULL_WEIGHT / count_distinct("wording")).alias("weight")
    return (
        lookup(item_shingles, item_shingles.groupBy("col").agg(weight), "col")
        .groupBy("item_id", "wording")
        .agg(sort_array(collect_list(struct("pos", "col", "weight"))).alias("parts"))
        .selectExpr(
            "item_id", "wording", "parts.col AS shingles", "parts.weight AS weights"
        )
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Scan the documents once for each block of items that fits in ``settings.index_bytes``."""
    items = materialize(_build_weighted_items(benchmark, settings.shingle_words))
    item_bytes = _FINGERPRINT_BYTES * settings.fingerprints + _SHINGLE_BYTES * F.size(
        "shingles"
    )
    total_bytes = items.agg(F.sum(item_bytes)).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / settings.index_bytes)

    def scan_block(block: int) -> DataFrame:
        block_items = items.where(
            pmod(xxhash64("item_id", "wording"), lit(n_blocks)) == block
        )
        index = BenchmarkIndex(block_items.toArrow(), settings)
        matches = apply_text_kernel(
            documents.sparkSession, index.matches, _MATCHES_SCHEMA
        )
        return documents.select(document_key(), "text").select(
            "document", inline(matches)
        )

    return reduce(DataFrame.union, map(scan_block, range(n_blocks)))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Find the ``benchmark`` items (item_id, text) in each document, without shuffling its text.

    Returns doc_id and ``matches`` for every input row, including duplicates. Matches are sorted by
    item_id and contain the zero-based ``word`` offset, Hamming ``distance`` and ``similarity`` of
    the item's best window; ties go to the earliest window. A document shorter than an item is
    treated as one window. An item shorter than a shingle matches only a document of exactly those
    words. Null and empty texts never match, null ids are treated like any other id, and other
    columns are ignored. Texts are never truncated. Empty input produces empty output, and an empty
    benchmark produces no matches.
    """
    match = struct(*_MATCH_ARROW_TYPE.names)
    matches_by_doc = (
        _find_matches(documents, benchmark, settings)
        .groupBy("document")
        .agg(sort_array(collect_set(match)).alias("matches"))
    )
    return lookup(
        documents.select(document_key()), matches_by_doc, "document", "left"
    ).select("document.doc_id", coalesce("matches", array()).alias("matches"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, preserving all columns."""
    contaminated_keys = (
        _find_matches(documents, benchmark, settings).select("document").distinct()
    )
    return filter_by_keys(documents, document_key(), contaminated_keys, "left_anti")

"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Collapse exact duplicates and count all shingles in the remaining texts.
2. Prune texts with too few shared shingles to match. Index the rest by the signatures of their
   frequency-ordered prefixes (see :mod:`playledger.llm.prefix_signatures`).
3. Treat texts that share a signature as candidates, and verify them on their full shingle sets.

The output is connected components, so pairs that are already connected need no verification. Each
signature first compares one pivot with its other texts, which connects n near-duplicates in about n
comparisons. Only candidates still in different components are then verified pairwise.
"""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
)

from playledger.llm.copies import group_exact_duplicates, deduplicate_by_id
from playledger.llm.prefix_signatures import PrefixScheme
from playledger.llm.ragged import RaggedArray
from playledger.llm.selection import filter_by_keys
from playledger.llm.shingle_census import (
    ShingleStats,
    build_shingle_sets,
    compute_shingle_stats,
)
from playledger.llm.tasks import apply_text_kernel, slice_by_size, sanitize_text
from playledger.operators.components import find_component_roots
from playledger.operators.joins import lookup
from playledger.sources.scratch import materialize

SHINGLE_WORDS = 5

# Pivot selection alternates between two orderings: the lowest id connects near-duplicates in a star
# graph, while the smallest set best matches texts that only extend a common passage.
_PIVOT_ORDERS = (("node",), ("size", "node"))
_POSTING_COLUMNS = ("size", "node", "reach", "component")


def _meets_jaccard_threshold(
    overlap: str, left_size: str, right_size: str, percent: int
) -> Column:
    return expr(
        f"{overlap} * {100 + percent}L >= {percent}L * ({left_size} + {right_size})"
    )


def _build_postings(
    sets: DataFrame, stats: ShingleStats, scheme: PrefixScheme
) -> DataFrame:
    """Return one row per signature of each set, with its node, size and reach (overlap bound)."""
    shingles = sets.select("node", posexplode("shingles")).withColumn(
        "key", stats.key_of("col")
    )
    frequent_shingles = (
        lookup(shingles.drop("col"), stats.frequent, "key")
        .groupBy("node")
        .agg(collect_list(struct("pos", "frequency")).alias("frequent"))
    )

    def compute_signatures(
        tokens: np.ndarray, positions: np.ndarray, counts: np.ndarray
    ) -> tuple:
        frequencies = np.zeros(len(tokens), np.int64)
        frequencies[positions] = counts
        return scheme.signatures(tokens, frequencies)

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["shingles"].value_lengths().to_numpy()
            for rows in slice_by_size(sizes * np.int64(8)):
                list_columns = (
                    RaggedArray.of_arrow(column[rows]) for column in batch.columns[1:]
                )
                signatures, overlap_bounds = zip(
                    *map(compute_signatures, *list_columns)
                )
                counts = list(map(len, signatures))
                yield pa.record_batch(
                    {
                        "signature": np.concatenate(signatures),
                        "node": np.repeat(batch["node"][rows].to_numpy(), counts),
                        "size": np.repeat(sizes[rows], counts),
                        "reach": np.concatenate(overlap_bounds).astype(np.int32),
                    }
                )

    return (
        sets.join(frequent_shingles, "node", "left")
        .select("node", "shingles", "frequent.pos", "frequent.frequency")
        .mapInArrow(generate_postings, "signature long, node long, size int, reach int")
    )


def _find_unresolved_signatures(
    postings: DataFrame, order: tuple[str, ...], percent: int
) -> DataFrame:
    """Return signatures that may still link two components, with a pair count bound and a pivot.

    In a matching pair, the smaller set's overlap bound is high enough to match a set of its own
    size, so only such postings (``leaders``) can start a pair. ``roster`` is a hash of their nodes.
    """
    is_leader = _meets_jaccard_threshold("reach", "size", "size", percent)
    ranked_posting = struct(
        struct(*order).alias("rank"), struct(*_POSTING_COLUMNS).alias("entry")
    )
    return (
        postings.groupBy("signature", "component")
        .agg(
            count("*").cast("double").alias("members"),
            count_if(is_leader).alias("leaders"),
            bit_xor(when(is_leader, xxhash64("node"))).alias("roster"),
            F.min(when(is_leader, col("size"))).alias("smallest"),
            F.min(when(is_leader, ranked_posting)).alias("pivot"),
        )
        .groupBy("signature")
        .agg(
            expr("sum(leaders) * sum(members) - sum(leaders * members) AS pairs"),
            bit_xor("roster").alias("roster"),
            F.min("smallest").alias("smallest"),
            F.min("pivot")["entry"].alias("one"),
        )
        .where("pairs > 0")
    )


def _merge_signatures(postings: DataFrame) -> DataFrame:
    """Merge signatures that have the same leaders, such as those from one shared passage.

    The merged signature yields the same candidate pairs, without duplicates.
    """
    grouped = postings.groupBy(
        col("roster").alias("signature"), "size", "node", "component"
    )
    return grouped.agg(F.max("reach").alias("reach"))


def _cross_group_candidate_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each leader with the larger postings that share its signature in other components."""
    component_bounds = postings.groupBy("signature", "component").agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("reach").alias("furthest"),
    )
    leaders = postings.where(_meets_jaccard_threshold("reach", "size", "size", percent))
    candidate_components = (
        lookup(
            leaders.select("signature", struct(*_POSTING_COLUMNS).alias("one")),
            component_bounds,
            "signature",
        )
        .where("component != one.component AND largest >= one.size")
        .where(
            _meets_jaccard_threshold(
                "least(furthest, one.reach)", "smallest", "one.size", percent
            )
        )
    )
    pairs = lookup(candidate_components, postings, ["signature", "component"])
    return pairs.where("size > one.size OR (size = one.size AND node > one.node)")


def _merges(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verify postings against the candidate in ``one``; return each merged component's new root."""
    candidates = (
        pairs.where("component != one.component")
        .where(
            _meets_jaccard_threshold(
                "least(reach, one.reach)", "size", "one.size", percent
            )
        )
        .selectExpr(
            "node",
            "component",
            "one.node AS partner",
            "one.component AS other_component",
        )
        .distinct()
    )
    set_pairs = lookup(
        lookup(candidates, sets, "node"), sets.toDF("partner", "others"), "partner"
    )
    overlap = "size(array_intersect(shingles, others))"
    links = set_pairs.where(
        _meets_jaccard_threshold(overlap, "size(shingles)", "size(others)", percent)
    )
    return find_component_roots(links.select("component", "other_component")).toDF(
        "component", "root"
    )


def _relabel_components(rows: DataFrame, merges: DataFrame) -> DataFrame:
    with_roots = lookup(rows, merges, "component", "left")
    return with_roots.withColumn("component", coalesce("root", "component")).drop(
        "root"
    )


def _assign_components(sets: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Assign each node in ``sets`` to its connected component.

    Pivot passes repeat until the unresolved pair count is at most the initial posting count, or two
    passes fail to halve it. All remaining candidate pairs are then verified.
    """
    postings = materialize(postings).withColumn("component", col("node"))
    components = sets.select("node", col("node").alias("component"))
    pair_budget, pair_counts = postings.count(), []
    for order in cycle(_PIVOT_ORDERS):
        signatures = materialize(_find_unresolved_signatures(postings, order, percent))
        num_pairs = signatures.agg(F.sum("pairs")).first()[0]
        if not num_pairs:
            return components
        unresolved = lookup(postings, signatures.drop("pairs"), "signature")
        unresolved = unresolved.where(
            _meets_jaccard_threshold("reach", "size", "smallest", percent)
        )
        if pair_counts and (
            num_pairs <= pair_budget
            or (len(pair_counts) > 1 and num_pairs > pair_counts[-2] / 2)
        ):
            break
        pair_counts.append(num_pairs)
        merges = materialize(_merges(unresolved, sets, percent))
        components = _relabel_components(components, merges)
        postings = materialize(
            _relabel_components(
                _merge_signatures(unresolved.where("node != one.node")), merges
            )
        )
    remaining_pairs = _cross_group_candidate_pairs(
        materialize(_merge_signatures(unresolved)), percent
    )
    return _relabel_components(components, _merges(remaining_pairs, sets, percent))


def find_near_duplicate_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    scheme: PrefixScheme = PrefixScheme(),
) -> DataFrame:
    """Return each document's doc_id, n_shingles and component_id (the lowest id in its component).

    Each document is represented by the distinct ``width``-word shingles of its full text, as 64-bit
    hashes. Two documents are linked if their Jaccard similarity is at least ``scheme.percent``
    percent. A text with fewer than ``width`` words has one shingle. A null, empty or blank text has
    none and is never linked, even to its exact duplicates.

    Rows are deduplicated deterministically by doc_id, and rows with a null doc_id are dropped.
    Other columns are ignored. Empty input returns an empty result.
    """
    texts = documents.select(
        col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    exact_groups = group_exact_duplicates(texts, ["text"], octet_length("text"))
    text_bytes = (
        exact_groups.members.where("id = node").agg(F.sum("size")).first()[0] or 0
    )
    stats = compute_shingle_stats(
        exact_groups.originals, text_bytes, width, min(scheme.class_bounds, default=1)
    )

    candidates = stats.texts.where(
        f"size > 0 AND 100 * shared >= {scheme.percent} * size"
    )
    shingles = apply_text_kernel(
        documents.sparkSession,
        lambda batch: build_shingle_sets(batch, width).to_arrow(),
        "array<long>",
    )
    candidate_texts = filter_by_keys(
        texts, col("id"), candidates.select("node"), "left_semi"
    )
    sets = deduplicate_by_id(candidate_texts, ["text"]).select("id", shingles)
    sets = materialize(sets.toDF("node", "shingles"))
    components = _assign_components(
        sets, _build_postings(sets, stats, scheme), scheme.percent
    )
    nodes = stats.texts.join(components, "node", "left")
    return lookup(exact_groups.members.select("id", "node"), nodes, "node").selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "if(size = 0, id, coalesce(component, node)) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    scheme: PrefixScheme = PrefixScheme(),
) -> DataFrame:
    """Keep the rows with the lowest doc_id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved, and rows with a null doc_id are kept.
    """
    duplicates = find_near_duplicate_groups(documents, width, scheme).where(
        "doc_id != component_id"
    )
    return filter_by_keys(
        documents, col("doc_id"), duplicates.select("doc_id"), "left_anti"
    )

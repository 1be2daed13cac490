"""Near-duplicate vector detection using product quantisation and exact cosine verification.

Exact duplicates are collapsed into one weighted vector. Each vector is a member of one inverted
list and a query in the lists it probes. Oversized lists are split into bounded tiles. Each tile
returns only link counts and a spanning forest, so no duplicate group is expanded into all its pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from playledger.llm.copies import group_exact_duplicates
from playledger.llm.quantization import VectorIndex
from playledger.llm.ragged import RaggedArray, concat_ranges
from playledger.llm.tasks import share, slice_by_size
from playledger.operators.components import find_component_roots
from playledger.operators.joins import lookup
from playledger.sources.scratch import materialize

_VALID_VECTOR_FILTER = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)
_INVERTED_LIST_KEY = ["label", "dimensions", "list"]


@dataclass(frozen=True)
class IndexSettings:
    """Settings for fitting and searching the vector index.

    The index is fitted on at most ``sample_size`` vectors, with enough inverted lists that the
    largest label has about ``list_size`` vectors per list. The probe count is tuned to achieve
    ``recall`` for neighbours exactly at the threshold; recall is higher for closer neighbours.
    """

    sample_size: int = 10_000
    list_size: int = 128
    subspaces: int = 16
    recall: float = 0.995
    tile_members: int = 1024
    tile_queries: int = 2048


def _normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalise vectors in float64, then truncate or zero-pad them to ``dimensions``."""
    rows = RaggedArray.of_arrow(vectors)
    values = rows.values.astype(np.float64)
    row_indices = rows.owners
    values /= np.maximum.reduceat(np.abs(values), rows.offsets[:-1])[row_indices]
    values /= np.sqrt(rows.with_values(values**2).sums())[row_indices]
    lengths = np.minimum(rows.lengths, dimensions)
    matrix = np.zeros((len(rows), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        concat_ranges(rows.offsets[:-1], lengths)
    ]
    return matrix


def _normalize_to_float32(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return _normalize_vectors(vectors, dimensions).astype(np.float32)


def _fit_index(
    vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> tuple[VectorIndex, int]:
    """Fit the index and return it with its dimensionality, taken from the largest group."""
    group_counts = vectors.groupBy("label", "dimensions").count()
    total, largest_group = group_counts.agg(
        F.sum("count"), F.max(struct("count", "dimensions"))
    ).first()
    if not total:
        return (
            VectorIndex.fit(
                np.ones((1, 1), np.float32), 1, 1, min_cosine, settings.recall
            ),
            1,
        )
    sample_key = pmod(xxhash64("node"), lit(total))
    oversampled = vectors.where(sample_key < 2 * settings.sample_size).orderBy(
        sample_key, "node"
    )
    sample = (
        oversampled.limit(settings.sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    group_size, dimensions = largest_group
    num_lists = group_size / settings.list_size
    sample = _normalize_to_float32(sample.combine_chunks(), dimensions)
    return (
        VectorIndex.fit(
            sample, num_lists, settings.subspaces, min_cosine, settings.recall
        ),
        dimensions,
    )


def _encode_vectors(vectors: DataFrame, index: Broadcast, index_dim: int) -> DataFrame:
    """Add each vector's ``probes``, PQ ``codes`` and quantisation ``error``."""

    def to_list_array(matrix: np.ndarray) -> pa.ListArray:
        return RaggedArray.of_lengths(
            matrix.ravel(), np.full(len(matrix), matrix.shape[1])
        ).to_arrow()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_size(np.ones(len(batch), int), 1024):
                probes, codes, errors = index.value.encode(
                    _normalize_to_float32(batch[rows], index_dim)
                )
                fields = [
                    to_list_array(probes),
                    to_list_array(codes.astype(np.int8)),
                    pa.array(errors),
                ]
                yield pa.StructArray.from_arrays(fields, ["probes", "codes", "error"])

    index_entry = arrow_udf(
        encode, "probes array<int>, codes array<byte>, error float"
    )("embedding")
    return vectors.withColumn("entry", index_entry).select(*vectors.columns, "entry.*")


def _assign_tiles(encoded: DataFrame, settings: IndexSettings) -> DataFrame:
    """Replicate vectors so that each member-query pair of a list falls in exactly one tile."""
    oversized_lists = (
        encoded.select(
            "label", "dimensions", posexplode("probes").alias("place", "list")
        )
        .groupBy(*_INVERTED_LIST_KEY)
        .agg(
            expr(
                f"ceil(count_if(place = 0) / {settings.tile_members}) AS member_parts"
            ),
            expr(f"ceil(count(*) / {settings.tile_queries}) AS query_parts"),
        )
        .where("member_parts > 1 OR query_parts > 1")
    )
    list_assignments = (
        encoded.selectExpr(
            "*", "posexplode(array_prepend(probes, probes[0])) AS (place, list)"
        )
        .withColumn("is_member", expr("place = 0"))
        .drop("place", "probes")
    )

    def explode_salts(num_salts: str, use_single_salt: str) -> Column:
        num_salts = f"greatest({num_salts}, 1)"
        hashed_salt = f"array(pmod(xxhash64(node), {num_salts}))"
        return expr(
            f"explode(if({use_single_salt}, {hashed_salt}, sequence(0L, {num_salts} - 1)))"
        )

    return (
        lookup(
            list_assignments, materialize(oversized_lists), _INVERTED_LIST_KEY, "left"
        )
        .withColumn("member_parts", explode_salts("member_parts", "is_member"))
        .withColumn("query_parts", explode_salts("query_parts", "NOT is_member"))
    )


def _find_local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given the edges."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _search_tile(
    tile: pa.Table, index: VectorIndex, index_dim: int, min_cosine: float
) -> pa.Table:
    """Return the node, weighted link count and local component root of each linked row in a tile.

    To avoid double counting, a pair is counted only when the query has the lower id.
    """
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    is_member = tile["is_member"].to_numpy()
    vectors = tile["embedding"].combine_chunks()
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    codes = tile["codes"].combine_chunks().flatten().to_numpy().view(np.uint8)
    is_candidate = index.may_be_near(
        _normalize_to_float32(vectors, index_dim)[queries],
        tile["list"][0].as_py(),
        codes.reshape(len(tile), -1)[members],
        tile["error"].to_numpy()[members],
    )
    is_candidate &= nodes[queries, None] < nodes[members]
    query_mask = is_candidate.any(axis=1)
    member_mask = is_candidate.any(axis=0)
    queries = queries[query_mask]
    members = members[member_mask]
    unit_vectors = _normalize_vectors(vectors, tile["dimensions"][0].as_py())
    cosines = unit_vectors[queries] @ unit_vectors[members].T
    rows, columns = np.nonzero(
        is_candidate[query_mask][:, member_mask] & (cosines >= min_cosine)
    )
    src, dst = queries[rows], members[columns]
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, weights[dst])
    np.add.at(link_counts, dst, weights[src])
    unique_nodes, local_ids = np.unique(nodes, return_inverse=True)
    roots = unique_nodes[
        _find_local_roots(local_ids[src], local_ids[dst], len(unique_nodes))[local_ids]
    ]
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link vectors with the same label whose cosine similarity is at least ``min_cosine``.

    Expects columns vec_id, embedding and label. Returns one row per vec_id with n_links (the number
    of directly linked vectors), component_id (the lowest id in its connected component) and kept
    (whether vec_id equals component_id). The index may miss links, as controlled by
    ``settings.recall``, but produces no false positives.

    A vector is never linked if it is null, empty or all zeros, contains a null or non-finite value,
    or has a null label. Vectors of different dimensionality are not linked. Rows are deduplicated
    deterministically by vec_id, and rows with a null vec_id are dropped. Other columns are ignored.
    Empty input returns an empty result.
    """
    sanitized = vectors.selectExpr(
        "bigint(vec_id) AS id",
        "label",
        f"if({_VALID_VECTOR_FILTER}, embedding, NULL) AS embedding",
    )
    exact_groups = group_exact_duplicates(
        sanitized, ["label", "embedding"], array_size("embedding")
    )
    weights = (
        exact_groups.members.where("size > 0")
        .groupBy("node")
        .agg(count("*").alias("weight"))
    )
    valid_vectors = exact_groups.originals.where("embedding IS NOT NULL").selectExpr(
        "id AS node", "label", "size(embedding) AS dimensions", "embedding"
    )
    index, index_dim = _fit_index(valid_vectors, min_cosine, settings)
    broadcast_index = share(vectors.sparkSession, index)

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, broadcast_index.value, index_dim, min_cosine)

    weighted_vectors = valid_vectors.dropDuplicates(["node"]).join(weights, "node")
    tile_results = materialize(
        _assign_tiles(
            materialize(_encode_vectors(weighted_vectors, broadcast_index, index_dim)),
            settings,
        )
        .groupBy(*_INVERTED_LIST_KEY, "member_parts", "query_parts")
        .applyInArrow(search, "node long, links long, root long")
    )
    nodes = weights.join(
        tile_results.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).join(find_component_roots(tile_results.select("node", "root")), "node", "left")
    return (
        lookup(exact_groups.members.select("id", "node"), nodes, "node", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(weight - 1, 0) + coalesce(links, 0) AS n_links",
            "if(weight IS NULL, id, coalesce(root, node)) AS component_id",
        )
        .withColumn("kept", expr("vec_id = component_id"))
    )

"""Similarity self-join: find all pairs of texts within edit distance 2 without a cross join.

Candidate generation extends the partition scheme of Li et al., "Pass-Join" (2011). Split the
shorter text of a pair into ``NUM_SEGMENTS`` segments. Two edits affect at most two segments, so
after removing those, the prefix, middle and suffix appear unchanged in the other text: the prefix
at its start, the suffix at its end, and the middle shifted by at most one position. Texts with the
same signature share a bucket.

Many texts can share a signature, for instance those with a long common prefix. Such oversized
buckets are split instead of joined. The removed segments must also be within two edits, so the same
scheme is applied to these remainders, which shrink to a third of their length at each level. The
result is exact: no pairs are dropped and bucket sizes are not capped.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from playledger.operators.joins import lookup
from playledger.sizing import repartition_if_small
from playledger.sources.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 6
# Join a bucket once one side has at most this many rows, keeping the pair count linear in its size.
SMALL_SIDE = 32

# Possible offsets of the middle part, keyed by the length difference between the two texts.
_SHIFTS = {0: (-1, 0, 1), 1: (0, 1), 2: (1,)}


def _segment_splits_sql(first_level: bool) -> str:
    """Build SQL enumerating a remainder's splits: two segments, length difference and shift."""

    def splits_array_sql(shifts: dict[int, tuple[int, ...]]) -> str:
        splits = [
            f"struct({i}, {j}, {length_diff}, {shift})"
            for i, j in combinations(range(NUM_SEGMENTS), 2)
            for length_diff in shifts
            for shift in (shifts[length_diff] if j > i + 1 else (0,))
        ]
        return f"array({', '.join(splits)})"

    when_clauses = " ".join(
        f"WHEN {length_diff} THEN {splits_array_sql({length_diff: _SHIFTS[length_diff]})}"
        for length_diff in _SHIFTS
    )
    longer_splits = (
        splits_array_sql(_SHIFTS) if first_level else f"CASE extra {when_clauses} END"
    )
    return f"inline(if(is_longer, {longer_splits}, {splits_array_sql({0: (0,)})})) AS (one, two, extra, shift)"


def _refine_buckets(rows: DataFrame, first_level: bool) -> DataFrame:
    """Explode to one row per signature, with a refined ``bucket`` and the remainder in ``rest``."""

    def segment_start_sql(segment: str) -> str:
        return f"int(({segment}) * (length(rest) - extra) div {NUM_SEGMENTS})"

    def substring_sql(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    signature_parts = (
        f"{substring_sql('0', 'a')}, {substring_sql('b', 'c')}, substr(rest, d + 1)"
    )
    return (
        rows.selectExpr(
            "id", "is_longer", "bucket", "rest", _segment_splits_sql(first_level)
        )
        .selectExpr(
            "*",
            f"{segment_start_sql('one')} AS a",
            f"{segment_start_sql('one + 1')} + shift AS b",
            f"{segment_start_sql('two')} + shift AS c",
            f"{segment_start_sql('two + 1')} + extra AS d",
        )
        .where("length(rest) >= extra AND a <= b AND c <= d")
        .selectExpr(
            "id",
            "is_longer",
            "extra",
            f"xxhash64(bucket, length(rest) - extra, one, two, {signature_parts}) AS bucket",
            f"concat({substring_sql('a', 'b')}, {substring_sql('c', 'd')}) AS rest",
        )
    )


def _candidates(texts: DataFrame) -> DataFrame:
    """Return candidate id pairs, a superset of the pairs within two edits."""
    rows = texts.selectExpr(
        "id", "explode(array(false, true)) AS is_longer", "0L AS bucket", "text AS rest"
    )
    pairs = None
    while pairs is None or not rows.isEmpty():
        rows = _refine_buckets(
            repartition_if_small(rows, "id"), first_level=pairs is None
        )
        shared_buckets = (
            rows.groupBy("bucket")
            .agg(
                expr(
                    "least(count_if(is_longer), count_if(NOT is_longer)) AS smaller_side"
                ),
                expr("min(id) != max(id) AS is_shared"),
            )
            .where("smaller_side > 0 AND is_shared")
        )
        is_oversized = (
            f"smaller_side > {SMALL_SIDE} AND length(rest) - extra > {MAX_EDITS}"
        )
        rows = materialize(lookup(rows, shared_buckets, "bucket").drop("is_shared"))
        joinable_rows = rows.where(f"NOT ({is_oversized})")
        shorter_side = joinable_rows.where("NOT is_longer").selectExpr(
            "bucket", "id AS other"
        )
        new_pairs = lookup(
            joinable_rows.where("is_longer"), shorter_side, "bucket"
        ).select("id", "other")
        pairs = new_pairs if pairs is None else pairs.union(new_pairs)
        rows = rows.where(is_oversized)
    ordered_pairs = pairs.selectExpr(
        "least(id, other) AS left_id", "greatest(id, other) AS right_id"
    )
    return ordered_pairs.where("left_id != right_id").distinct()


def find_pairs_within_two_edits(texts: DataFrame) -> DataFrame:
    """Find all pairs of the distinct ``texts`` (``id``, ``text``) at Levenshtein distance 1 or 2.

    Returns the ids (``left_id`` < ``right_id``), both texts and the ``distance`` in code points.
    """
    texts = materialize(texts)
    pairs = _candidates(texts)
    for side in ("left", "right"):
        side_texts = texts.selectExpr(f"id AS {side}_id", f"text AS {side}_text")
        pairs = lookup(pairs, side_texts, f"{side}_id")
    distance = levenshtein("left_text", "right_text", MAX_EDITS)
    return pairs.withColumn("distance", distance).where("distance > 0")

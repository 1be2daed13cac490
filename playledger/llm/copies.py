"""Exact deduplication by content hash."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from playledger.llm.selection import filter_by_keys
from playledger.operators.joins import lookup
from playledger.operators.ranking import first_per_group
from playledger.sources.scratch import materialize


@dataclass(frozen=True)
class DuplicateGroups:
    """Rows grouped by identical content.

    ``members`` has one row per ``id``, with its ``digest``, ``size`` and ``node``: the canonical
    (lowest) id with the same content. ``originals`` contains the input rows for the canonical ids;
    duplicate input rows with the same canonical id are preserved.
    """

    members: DataFrame
    originals: DataFrame


def _content_digest(content_cols: Sequence[str]) -> Column:
    return struct(
        *(xxhash64(lit(half), *content_cols).alias(half) for half in ("high", "low"))
    )


def deduplicate_by_id(df: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Keep one row per ``id``, choosing the lowest digest as in :func:`group_exact_duplicates`."""
    return first_per_group(df, ["id"], [_content_digest(content_cols)])


def group_exact_duplicates(
    df: DataFrame, content_cols: Sequence[str], size: Column
) -> DuplicateGroups:
    """Group rows with a non-null ``id`` by a 128-bit digest of ``content_cols``.

    Only digests are shuffled. If rows with the same id differ, the lowest digest is used.
    """
    df = df.where("id IS NOT NULL")
    digest = _content_digest(content_cols).alias("digest")
    hashed_rows = materialize(df.select("id", digest, size.alias("size")))
    digest_per_id = hashed_rows.groupBy("id").agg(
        F.min(struct("digest", "size")).alias("first")
    )
    digest_per_id = digest_per_id.select("id", "first.*")
    canonical_ids = digest_per_id.groupBy("digest").agg(F.min("id").alias("node"))
    members = materialize(lookup(digest_per_id, canonical_ids, "digest"))
    duplicates = lookup(
        hashed_rows, members.where("id = node"), ["id", "digest"], "left_anti"
    )
    drop_keys = duplicates.select(struct("id", "digest"))
    return DuplicateGroups(
        members, filter_by_keys(df, struct("id", digest), drop_keys, "left_anti")
    )

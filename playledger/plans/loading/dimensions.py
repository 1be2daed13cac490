"""Upsert mentions into the artist, track and time dimensions.

Merge rules for artists and tracks:

* The natural key is the case-insensitive name. Among stored case variants, the lowest id is used.
* The first spelling is retained.
* The first non-empty mbid or album is retained: blanks never erase a value or block a later one.
* The latest non-null platform id takes precedence, because the platform reissues ids.

Each rule is an aggregation, so a batch is reduced to one row per key before the dimension join.
Merges are idempotent, and splitting a batch into consecutive chunks gives the same result.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, min_by, struct, when

from playledger.functions.names import TRACK_KEY, filled, first_non_empty, last_non_null
from playledger.functions.utc import date_and_hour, date_parts
from playledger.operators.joins import fact_lookup, lookup, semi_join
from playledger.operators.ranking import first_per_group
from playledger.operators.screening import split_join_candidates, filter_join_candidates
from playledger.plans.loading.ids import with_new_ids
from playledger.plans.star import (
    read_keyed_artists,
    read_keyed_tracks,
    read_tracks_with_artists,
)
from playledger.session import concurrently
from playledger.sizing import is_small
from playledger.sources.schemas import DIM_ARTIST, DIM_TIME, DIM_TRACK
from playledger.sources.scratch import materialize
from playledger.sources.store import Draft, Tables
from playledger.sources.table import Table

HOUR_KEY = ["cal_date", "cal_hour"]


@dataclass(frozen=True)
class Dimension:
    """A dimension table keyed by name, and the role of each of its columns."""

    table: Table
    key: tuple[str, ...]
    id: str
    name: str
    detail: str
    platform_id: str


ARTISTS = Dimension(
    DIM_ARTIST,
    ("artist_key",),
    "artist_id",
    "artist_name",
    "mbid",
    "platform_artist_id",
)
TRACKS = Dimension(
    DIM_TRACK, tuple(TRACK_KEY), "track_id", "track_name", "album", "platform_track_id"
)


def read_keyed_dimension(tables: Tables, dimension: Dimension) -> DataFrame:
    """Read a dimension with its natural key. Tracks whose artist is missing have no key."""
    return (
        read_keyed_artists(tables)
        if dimension is ARTISTS
        else read_tracks_with_artists(tables)
    )


def get_merge_targets(
    tables: Tables, dimension: Dimension, batch: DataFrame | None = None
) -> DataFrame:
    """Return the merge target row for each existing key, excluding tracks with a missing artist.

    If ``batch`` is given, each table is first filtered to the names in it, so the join and sort
    scale with the batch size rather than the dimension size.
    """

    def filter_to_batch(df: DataFrame, key: str) -> DataFrame:
        return (
            df
            if batch is None
            else semi_join(filter_join_candidates(df, batch, [key]), batch, key)
        )

    candidates = filter_to_batch(read_keyed_artists(tables), "artist_key")
    if dimension is TRACKS:
        candidates = lookup(
            filter_to_batch(read_keyed_tracks(tables), "track_key"),
            candidates,
            "artist_id",
        )
    return first_per_group(candidates, dimension.key, [dimension.id])


def read_time_ids(tables: Tables) -> DataFrame:
    """Return the ``time_id`` for each date and hour in the time dimension."""
    return (
        tables.read(DIM_TIME).groupBy(*HOUR_KEY).agg(F.min("time_id").alias("time_id"))
    )


def _aggregate_mentions(
    dimension: Dimension, mentions: DataFrame, update: bool
) -> DataFrame:
    """Aggregate mentions to one row per key, with the name and any available attributes."""
    detail = dimension.detail
    platform_id = dimension.platform_id
    agg_exprs = {
        dimension.name: min_by(dimension.name, "seen"),
        detail: (
            first_non_empty(detail, "seen")
            if update
            else filled(min_by(detail, "seen"))
        ),
        platform_id: (
            last_non_null(platform_id, "seen")
            if update
            else min_by(platform_id, "seen")
        ),
    }
    return (
        mentions.dropna(subset=dimension.name)
        .groupBy(*dimension.key)
        .agg(
            *(
                expr.alias(name)
                for name, expr in agg_exprs.items()
                if name in mentions.columns
            )
        )
    )


def _reconcile(dimension: Dimension, source: DataFrame, target: DataFrame) -> DataFrame:
    """Merge each source row with its target row. Attributes absent from the source are unchanged."""
    name = dimension.name
    detail = dimension.detail
    platform_id = dimension.platform_id
    old_detail = filled(f"old.{detail}")
    old_platform_id = col(f"old.{platform_id}")
    new_detail = old_detail
    new_platform_id = old_platform_id
    if detail in source.columns:
        new_detail = coalesce(old_detail, detail)
    if platform_id in source.columns:
        new_platform_id = coalesce(platform_id, old_platform_id)
    is_unchanged = new_detail.eqNullSafe(old_detail) & new_platform_id.eqNullSafe(
        old_platform_id
    )
    action = (
        when(isnull("old"), "insert").when(is_unchanged, "keep").otherwise("update")
    )

    old_values = struct(name, detail, platform_id).alias("old")
    existing = target.select(*dimension.key, dimension.id, old_values)
    return source.join(existing, list(dimension.key), "left").select(
        *dimension.key,
        dimension.id,
        col(dimension.id).alias("stored_id"),
        coalesce(f"old.{name}", name).alias(name),
        new_detail.alias(detail),
        new_platform_id.alias(platform_id),
        action.alias("action"),
    )


@dataclass(frozen=True)
class Merge:
    """A dimension merge that has been computed but not yet written.

    ``outcome`` has one row per source key: its id, ``stored_id`` (null if the row is new), its
    values after the merge, and ``action``: ``insert``, ``update`` or ``keep``.
    """

    dimension: Dimension
    outcome: DataFrame
    update: bool

    def resolve(
        self, df: DataFrame, spread: str, scan: DataFrame | None = None
    ) -> DataFrame:
        """Look up each row's dimension id by natural key. A null key yields a null id.

        ``spread`` and ``scan`` are passed to :func:`fact_lookup`.
        """
        key = self.dimension.key
        ids = self.outcome.select(*key, self.dimension.id)
        return fact_lookup(df, ids, key, spread, "left", scan)

    def save(self, txn: Draft, parent: "Merge | None" = None) -> None:
        """Write the dimension, using ``parent`` to resolve the foreign key of new rows.

        Existing rows are rewritten only if at least one of them changes.
        """
        dimension = self.dimension
        table = self.dimension.table
        inserted = self.outcome.where("action = 'insert'")
        if parent:
            inserted = parent.resolve(inserted, spread=dimension.id)
        inserted = inserted.select(*table.columns)
        updated = self.outcome.where("action = 'update'")
        if not self.update or updated.isEmpty():
            txn.append(table, inserted)
            return
        update_cols = [dimension.detail, dimension.platform_id]
        changes = updated.select(dimension.id, struct(*update_cols).alias("new"))
        if not is_small(changes):
            changes = materialize(changes)
        candidates, unaffected = split_join_candidates(
            txn.read(table), changes, [dimension.id]
        )
        joined = candidates.join(changes, dimension.id, "left")
        merged = joined.withColumns(
            {name: coalesce(f"new.{name}", name) for name in update_cols}
        )
        txn.overwrite(
            table, merged.drop("new").unionByName(unaffected).unionByName(inserted)
        )


def merge_dimension(
    txn: Draft, dimension: Dimension, mentions: DataFrame, update: bool = True
) -> Merge:
    """Compute the merge of mentions into one dimension.

    If ``update`` is false, the merge is insert-only and new rows come from their first mention.
    """

    def assign_ids(df: DataFrame) -> DataFrame:
        return materialize(with_new_ids(txn, df, dimension.id, dimension.key))

    source = _aggregate_mentions(dimension, mentions, update)
    if is_small(txn.read(dimension.table)):
        outcome = _reconcile(dimension, source, get_merge_targets(txn, dimension))
        return Merge(dimension, assign_ids(outcome), update)
    # Most keys already exist in a large dimension, so shuffle only the new ones to assign ids.
    source = materialize(source)
    outcome = materialize(
        _reconcile(dimension, source, get_merge_targets(txn, dimension, source))
    )
    has_id = isnotnull(dimension.id)
    return Merge(
        dimension,
        outcome.where(has_id).union(assign_ids(outcome.where(~has_id))),
        update,
    )


@dataclass(frozen=True)
class DimensionMerges:
    """The artist and track merges for one batch of mentions."""

    artists: Merge
    tracks: Merge

    def save(self, txn: Draft) -> None:
        """Write both dimensions."""
        concurrently(
            txn.spark,
            lambda: self.artists.save(txn),
            lambda: self.tracks.save(txn, parent=self.artists),
        )


def merge_name_dimensions(
    txn: Draft, mentions: DataFrame, update: Collection[Dimension]
) -> DimensionMerges:
    """Compute the artist and track merges. Dimensions not in ``update`` are insert-only."""
    return DimensionMerges(
        *concurrently(
            txn.spark,
            lambda: merge_dimension(txn, ARTISTS, mentions, ARTISTS in update),
            lambda: merge_dimension(txn, TRACKS, mentions, TRACKS in update),
        )
    )


def insert_hours(txn: Draft, plays: DataFrame) -> DataFrame:
    """Insert missing hours and return every hour in ``plays`` with ``stored_id`` (null if new)."""
    play_hours = plays.withColumns(date_and_hour()).select(*HOUR_KEY).distinct()
    joined = play_hours.join(read_time_ids(txn), HOUR_KEY, "left").selectExpr(
        "*", "time_id AS stored_id"
    )
    hours = materialize(with_new_ids(txn, joined, "time_id", HOUR_KEY))
    hours = hours.withColumns(date_parts("cal_date"))
    txn.append(DIM_TIME, hours.where("stored_id IS NULL"))
    return hours


def with_time_id(plays: DataFrame, hours: DataFrame) -> DataFrame:
    """Add the ``time_id`` of each play's hour. The lookup table is small: 8,760 rows per year."""
    ids = hours.select(*HOUR_KEY, "time_id")
    return plays.withColumns(date_and_hour()).join(ids, HOUR_KEY, "left")

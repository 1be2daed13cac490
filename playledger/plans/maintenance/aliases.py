"""Alias migration: merge artists that are transitively linked by names and ids.

Name matching cannot link different spellings or alphabets, but a shared mbid or platform id can.
The merge from :mod:`playledger.plans.maintenance.case_fold` is applied to these wider groups. Every
name in a group is then stored as an alias, so later loads do not recreate a merged spelling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playledger.functions.names import name_key
from playledger.operators.components import label_connected_components
from playledger.operators.joins import lookup
from playledger.plans.loading.staged import run_insert_ignore
from playledger.plans.maintenance.case_fold import fold, variants
from playledger.plans.runs import (
    RunReport,
    job,
    clone_warehouse,
    begin_warehouse_transaction,
)
from playledger.plans.star import read_keyed_artists, with_track_plays
from playledger.sources.schemas import ARTIST_ALIASES, DIM_TRACK
from playledger.sources.scratch import materialize
from playledger.sources.store import Draft, Tables


def _resolve_artist_identities(tables: Tables) -> DataFrame:
    """Return all artists with their ``identity``. Empty names match each other; empty ids do not."""
    artists = read_keyed_artists(tables)
    match_keys = "array(artist_key, nullif(mbid, ''), nullif(platform_artist_id, ''))"
    edges = artists.selectExpr(
        "artist_id", f"posexplode({match_keys}) AS (kind, value)"
    ).dropna()
    return materialize(
        label_connected_components(artists, "artist_id", edges, "identity")
    )


def _write_aliases(txn: Draft, artists: DataFrame) -> None:
    """Map each merged name, and all of its existing aliases, to the surviving artist."""
    txn.create(ARTIST_ALIASES)
    survivors = artists.selectExpr(
        "artist_id AS survivor_id", "artist_name AS survivor_name"
    )
    name_mapping = lookup(
        artists.select("artist_key", "survivor_id").distinct(), survivors, "survivor_id"
    )
    existing_aliases = txn.read(ARTIST_ALIASES).select(
        "alias_key", name_key("survivor_name").alias("artist_key")
    )
    aliases = existing_aliases.union(
        name_mapping.select("artist_key", "artist_key")
    ).distinct()
    txn.overwrite(ARTIST_ALIASES, lookup(aliases, name_mapping, "artist_key"))


def _artist_totals(tables: Tables, tracks_col: str, plays_col: str) -> DataFrame:
    by_artist = with_track_plays(tables.read(DIM_TRACK), tables).groupBy("artist_id")
    return by_artist.agg(count("*").alias(tracks_col), F.sum("plays").alias(plays_col))


@job
def run_alias_fold(spark: SparkSession, warehouse: str) -> RunReport:
    """Merge each group of linked artists into its most played artist in a single transaction.

    The report's rows are the surviving artists with their alias, track and play counts. Its
    ``totals`` detail gives each table's row counts before and after, and its merged group count.
    """
    txn = begin_warehouse_transaction(spark, warehouse)
    artists, tracks = variants(txn, _resolve_artist_identities(txn))
    totals = fold(txn, artists, tracks)
    _write_aliases(txn, artists)
    txn.publish()

    aliases = txn.read(ARTIST_ALIASES).groupBy(
        name_key("survivor_name").alias("artist_key")
    )
    survivors = (
        read_keyed_artists(txn)
        .join(aliases.agg(count("*").alias("aliases")), "artist_key")
        .join(_artist_totals(txn, "tracks", "plays"), "artist_id", "left")
        .select("artist_id", "artist_name", "aliases", "tracks", "plays")
    )
    return RunReport(survivors.fillna(0), details={"totals": totals})


def artist_alias_migration(spark: SparkSession, location: str) -> DataFrame:
    """Migrate a copy of the warehouse; return survivor totals before and after the staged load."""
    warehouse = clone_warehouse(spark, location)
    survivors = run_alias_fold(spark, warehouse).rows
    run_insert_ignore(spark, location, warehouse)
    totals_after_load = _artist_totals(
        Tables(spark, warehouse), "tracks_after_load", "plays_after_load"
    )
    return survivors.join(totals_after_load, "artist_id", "left").fillna(0)

"""Quarantine and artist alias rules from earlier jobs that every subsequent load must apply."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from playledger.functions.names import name_key
from playledger.operators.joins import lookup, anti_join
from playledger.sizing import is_small
from playledger.sources.schemas import ARTIST_ALIASES, QUARANTINED_PLAYS
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables


def drop_quarantined(tables: Tables, plays: DataFrame) -> DataFrame:
    """Drop plays whose listener and timestamp match a quarantined play."""
    if not tables.has(QUARANTINED_PLAYS):
        return plays
    return anti_join(
        plays, tables.read(QUARANTINED_PLAYS), ["listener_id", "played_uts"]
    )


def resolve_artist_aliases(tables: Tables, df: DataFrame) -> DataFrame:
    """Replace aliased artist names and keys with those of the surviving (canonical) artist."""
    if not tables.has(ARTIST_ALIASES):
        return df
    aliases = tables.read(ARTIST_ALIASES).where(
        col("alias_key") != name_key("survivor_name")
    )
    if not is_small(aliases):
        # Most names map to themselves. Once materialized, the remaining aliases may count as small.
        aliases = materialize(aliases)
    return (
        lookup(
            df.withColumn("alias_key", name_key("artist_name")),
            aliases,
            "alias_key",
            "left",
        )
        .withColumn("artist_name", coalesce("survivor_name", "artist_name"))
        .withColumn("artist_key", name_key("artist_name"))
        .select(*df.columns)
    )

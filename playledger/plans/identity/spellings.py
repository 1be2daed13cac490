"""Fuzzy-match artist names to find likely misspellings for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playledger.operators.joins import flag_matching, lookup
from playledger.operators.similar_texts import find_pairs_within_two_edits
from playledger.plans.star import read_keyed_artists
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables

# Shorter names are skipped because they are within two edits of too many unrelated names.
MIN_SPELLING_LENGTH = 8


def artist_spelling_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return all artist key pairs at edit distance 1 or 2, flagging those that share an mbid."""
    artists = read_keyed_artists(Tables(spark, location))
    artists = artists.where(f"length(artist_key) >= {MIN_SPELLING_LENGTH}")
    keys = artists.groupBy(col("artist_key").alias("text")).agg(
        F.min("artist_id").alias("id")
    )
    pairs = materialize(
        find_pairs_within_two_edits(keys).selectExpr(
            "least(left_text, right_text) AS left_key",
            "greatest(left_text, right_text) AS right_key",
            "distance",
        )
    )
    mbids = artists.where("mbid != ''").select("artist_key", "mbid").distinct()
    with_left_mbid = lookup(pairs, mbids.toDF("left_key", "mbid"), "left_key")
    same_mbid_pairs = lookup(
        with_left_mbid, mbids.toDF("right_key", "mbid"), ["right_key", "mbid"]
    )
    return flag_matching(pairs, same_mbid_pairs, ["left_key", "right_key"], "same_mbid")

"""Rank artists by PageRank over the graph of artist-to-artist play transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, struct, when

from playledger.functions.utc import SECONDS_PER_HOUR
from playledger.operators.pagerank import pagerank
from playledger.operators.ranking import id_block
from playledger.operators.sequences import consecutive_pairs
from playledger.operators.skew import find_hot_keys
from playledger.plans.analytics.habits import SESSION_GAP_SECONDS
from playledger.plans.star import read_plays, read_resolved_plays
from playledger.sources.store import Tables


def count_artist_transitions(
    tables: Tables, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count how often a play of ``target`` directly follows one of ``source``, across listeners.

    Each listener's plays are sorted in hourly blocks. A skewed hour, e.g. from a faulty client
    repeating the same timestamp, is split further by second and play id.
    """
    hour = expr(f"played_uts div {SECONDS_PER_HOUR}")
    hot_keys = find_hot_keys(
        read_plays(tables).withColumn("hour", hour), ["listener_id", "hour"]
    )
    sub_block = when(
        hot_keys.matches, struct("played_uts", id_block("play_id").alias("ids"))
    )
    plays = (
        read_resolved_plays(tables)
        .withColumns(
            {"hour": hour, "play": struct("played_uts", "play_id", "artist_id")}
        )
        .withColumn("part", sub_block)
    )
    return (
        consecutive_pairs(
            plays, "listener_id", ["hour", "part"] if hot_keys else ["hour"], "play"
        )
        .where(f"later.played_uts - earlier.played_uts <= {gap_seconds}")
        .selectExpr("earlier.artist_id AS source", "later.artist_id AS target")
        .where("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def artist_flow_rank(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's PageRank and inbound transition count, using in-session transitions."""
    scores = pagerank(
        count_artist_transitions(Tables(spark, location)), iterations=20, damping=0.85
    )
    return scores.withColumnRenamed("node", "artist_id")

"""Cluster records linked transitively by shared names and ids. Null and '' never match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, min_by

from playledger.operators.components import label_connected_components
from playledger.operators.joins import fact_lookup, lookup
from playledger.plans.star import count_plays, read_keyed_artists, read_keyed_tracks
from playledger.sources.schemas import FACT_PLAY
from playledger.sources.store import Tables


def cluster_artists(artists: DataFrame) -> DataFrame:
    """Add ``cluster_id`` to keyed artists: the lowest id connected by name, mbid or platform id."""
    match_keys = artists.selectExpr(
        "artist_id",
        "posexplode(array(artist_key, mbid, platform_artist_id)) AS (kind, value)",
    )
    return label_connected_components(
        artists, "artist_id", match_keys.where("value != ''"), "cluster_id"
    )


def artist_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's cluster of name variants, with its size and lowest-id member's name."""
    artists = cluster_artists(read_keyed_artists(Tables(spark, location)))
    clusters = artists.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        min_by("artist_name", "artist_id").alias("cluster_name"),
    )
    return lookup(artists, clusters, "cluster_id").select(
        "artist_id", *clusters.columns
    )


def track_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster tracks by recording and return each track's cluster with its size and play count.

    Tracks are linked by platform id, or by title within the same artist cluster. A play stored
    under several tracks of a cluster is counted once.
    """
    tables = Tables(spark, location)
    tracks = read_keyed_tracks(tables)
    artists = cluster_artists(read_keyed_artists(tables)).select(
        "artist_id", "cluster_id"
    )
    match_keys = lookup(tracks, artists, "artist_id", "left").selectExpr(
        "track_id",
        """stack(2, 'platform', platform_track_id,
                    string(coalesce(cluster_id, artist_id)), track_key) AS (scope, value)""",
    )
    members = label_connected_components(
        tracks.select("track_id"),
        "track_id",
        match_keys.where("value != ''"),
        "cluster_id",
    )
    plays = fact_lookup(tables.read(FACT_PLAY), members, "track_id", spread="play_id")
    distinct_plays = plays.select("cluster_id", "listener_id", "played_uts").distinct()
    clusters = (
        members.groupBy("cluster_id")
        .count()
        .join(count_plays(distinct_plays, "cluster_id"), "cluster_id", "left")
    )
    return lookup(members, clusters, "cluster_id").selectExpr(
        "track_id",
        "cluster_id",
        "count AS cluster_size",
        "coalesce(plays, 0) AS cluster_plays",
    )

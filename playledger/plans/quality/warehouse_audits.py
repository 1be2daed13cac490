"""Audits for issues that quality gates miss: overwritten values, missing plays and low coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, min_by, regexp_extract

from playledger.functions.names import filled
from playledger.functions.ranges import TIME_RANGES
from playledger.functions.utc import utc_month_start
from playledger.operators.joins import fact_lookup, flag_matching, lookup
from playledger.plans.maintenance.repair import get_repair_source_plays
from playledger.plans.marks import get_high_watermarks
from playledger.plans.star import (
    read_keyed_artists,
    read_keyed_tracks,
    read_snapshot_items,
    filter_plays_by_listeners,
    with_track_plays,
)
from playledger.sources.pages import raw_plays
from playledger.sources.schemas import (
    DIM_ARTIST,
    DIM_TRACK,
    FACT_PLAY,
    FACT_TOP,
    ITEM_KINDS,
    PLAY_PAGES,
)
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables


def attribute_overwrite_audit(spark: SparkSession, location: str) -> DataFrame:
    """Compare each stored artist mbid with all raw history values for that artist name.

    An overwrite changes no counts or keys, so it can only be detected against the raw layer.
    ``status`` is ``lost`` (blank), ``intact`` (the oldest raw value), ``replaced`` (another raw
    value) or ``unsupported`` (no matching raw value).
    """
    tables = Tables(spark, location)
    raw_mbids = materialize(
        get_repair_source_plays(raw_plays(tables.read(PLAY_PAGES)))
        .where("artist_mbid != ''")
        .groupBy("artist_key", col("artist_mbid").alias("mbid"))
        .agg(F.min("age").alias("age"))
    )
    mbid_history = raw_mbids.groupBy("artist_key").agg(
        min_by("mbid", "age").alias("oldest_mbid"), count("*").alias("raw_values")
    )
    artists = lookup(read_keyed_artists(tables), mbid_history, "artist_key")
    return flag_matching(
        artists, raw_mbids, ["artist_key", "mbid"], "supported"
    ).selectExpr(
        "artist_id",
        "mbid AS stored_mbid",
        "oldest_mbid",
        "raw_values",
        """CASE WHEN coalesce(mbid, '') = '' THEN 'lost'
                WHEN mbid = oldest_mbid THEN 'intact'
                WHEN supported THEN 'replaced' ELSE 'unsupported' END AS status""",
    )


def raw_to_fact_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct play timestamps in the raw layer, fact table or both, by listener and month.

    Only listeners with raw pages are included. ``raw_only_below_mark`` counts raw-only timestamps
    below the high watermark, which daily runs will never load.
    """
    tables = Tables(spark, location)
    pages = tables.read(PLAY_PAGES)
    key_cols = ["listener_id", "played_uts"]
    plays_with_watermark = fact_lookup(
        raw_plays(pages),
        get_high_watermarks(tables),
        "listener_id",
        "object_key",
        "left",
        scan=pages,
    )
    raw = plays_with_watermark.selectExpr(
        *key_cols, "true AS in_raw", "false AS in_fact", "mark"
    )
    facts = filter_plays_by_listeners(tables.read(FACT_PLAY), pages).selectExpr(
        *key_cols, "false", "true", "NULL"
    )
    return (
        raw.union(facts)
        .groupBy(*key_cols)
        .agg(*(F.max(name).alias(name) for name in ("in_raw", "in_fact", "mark")))
        .groupBy("listener_id", utc_month_start().alias("month_start"))
        .agg(
            expr("count_if(in_raw AND in_fact) AS in_both"),
            expr("count_if(NOT in_fact) AS raw_only"),
            expr("count_if(NOT in_raw) AS fact_only"),
            expr("count_if(NOT in_fact AND played_uts < mark) AS raw_only_below_mark"),
        )
    )


def snapshot_slot_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check that each snapshot's six lists exist and have no rank gaps or unresolved items."""
    tables = Tables(spark, location)
    snapshot_key = ["listener_id", "snapshot_date"]
    list_key = [*snapshot_key, "time_range", "item_kind"]
    slots = tables.read(FACT_TOP)
    expected_lists = (
        slots.select(*snapshot_key)
        .distinct()
        .withColumn("time_range", explode(lit(list(TIME_RANGES))))
        .withColumn("item_kind", explode(lit(list(ITEM_KINDS))))
    )
    artists = tables.read(DIM_ARTIST).selectExpr(
        "'artist' AS item_kind", "artist_id AS item_id"
    )
    tracks = tables.read(DIM_TRACK).selectExpr(
        "'track' AS item_kind", "track_id AS item_id"
    )
    items = artists.unionByName(tracks).withColumn("stored", lit(True))
    list_stats = (
        lookup(read_snapshot_items(tables), items, ["item_kind", "item_id"], "left")
        .groupBy(*list_key)
        .agg(
            expr("count(*) AS slots"),
            expr("max(list_pos) AS last_pos"),
            expr(
                "greatest(max(list_pos), 0) - count(DISTINCT if(list_pos > 0, list_pos, NULL))"
            ).alias("holes"),
            expr("count_if(stored IS NULL) AS unresolved"),
        )
    )
    return (
        expected_lists.join(list_stats, list_key, "left")
        .fillna(0, ["slots", "last_pos", "holes", "unresolved"])
        .selectExpr("*", "slots > 0 AND holes = 0 AND unresolved = 0 AS sound")
    )


def source_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Count artists and tracks that are played, ranked, both or neither, with enrichment counts."""
    tables = Tables(spark, location)
    tracks = flag_matching(
        tables.read(DIM_TRACK), tables.read(FACT_PLAY), "track_id", "played"
    )
    artists = flag_matching(
        tables.read(DIM_ARTIST), tracks.where("played"), "artist_id", "played"
    )
    items = artists.selectExpr(
        "'artist' AS item_kind",
        "artist_id AS item_id",
        "played",
        "platform_artist_id AS platform_id",
        "mbid AS detail",
    ).union(
        tracks.selectExpr("'track'", "track_id", "played", "platform_track_id", "album")
    )
    presence_sql = """
        CASE WHEN played AND ranked THEN 'both' WHEN played THEN 'plays_only'
             WHEN ranked THEN 'top_only' ELSE 'neither' END AS presence
    """
    return (
        flag_matching(
            items, read_snapshot_items(tables), ["item_kind", "item_id"], "ranked"
        )
        .groupBy("item_kind", expr(presence_sql))
        .agg(
            count("*").alias("members"),
            count(filled("platform_id")).alias("with_platform_id"),
            count(filled("detail")).alias("with_detail"),
        )
    )


def version_suffix_report(spark: SparkSession, location: str) -> DataFrame:
    """List remasters, live versions and radio edits alongside their unsuffixed base tracks.

    Name-based keys intentionally treat these as separate tracks. This report measures the impact
    without merging them.
    """
    tables = Tables(spark, location)
    tracks = with_track_plays(read_keyed_tracks(tables), tables)
    suffix_pattern = r"(?s)\A(.*) - (.*)\z"
    version_sql = """
        CASE WHEN contains(suffix, 'remaster') THEN 'remaster'
             WHEN suffix = 'live' OR startswith(suffix, 'live ') THEN 'live'
             WHEN suffix = 'radio edit' THEN 'radio_edit' END
    """
    versions = (
        tracks.withColumn("base", regexp_extract("track_key", suffix_pattern, 1))
        .withColumn("suffix", regexp_extract("track_key", suffix_pattern, 2))
        .withColumn("version", expr(version_sql))
        .where("version IS NOT NULL")
    )
    base_tracks = tracks.groupBy("artist_id", col("track_key").alias("base")).agg(
        F.min("track_id").alias("base_track_id"),
        min_by("plays", "track_id").alias("base_plays"),
    )
    return lookup(versions, base_tracks, ["artist_id", "base"], "left").select(
        "track_id", "version", "base_track_id", "plays", "base_plays"
    )

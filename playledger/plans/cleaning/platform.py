"""Clean the platform's weekly extracts: top lists and library pages.

Nothing is deduplicated here. The cleaned datasets include the collection date and a page index,
so they can be loaded days later without reading the raw area.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, explode, expr, transform

from playledger.functions.names import name_key
from playledger.sources.pages import IS_PAGE, IS_REJECTED, library_rows, top_rows
from playledger.sources.raw_area import read_pages
from playledger.sources.schemas import (
    LIBRARY_PAGE_INDEX,
    LIBRARY_PAGES,
    LIBRARY_REJECTS,
    SAVED_TRACKS,
    TOP_ARTISTS,
    TOP_PAGE_INDEX,
    TOP_PAGES,
    TOP_REJECTS,
    TOP_TRACKS,
)
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Draft, Tables

TOP_ROUTES = {
    TOP_ARTISTS: "item IS NOT NULL AND item_kind = 'artist'",
    TOP_TRACKS: "item IS NOT NULL AND item_kind = 'track'",
    TOP_PAGE_INDEX: IS_PAGE,
    TOP_REJECTS: IS_REJECTED,
}
LIBRARY_ROUTES = {
    SAVED_TRACKS: "item.track IS NOT NULL",
    LIBRARY_PAGE_INDEX: IS_PAGE,
    LIBRARY_REJECTS: IS_REJECTED,
}


def clean_top_pages(raw: str, cleaned: Draft, since: datetime | None = None) -> None:
    """Overwrite top artists, top tracks, their page index and their rejects."""
    pages = read_pages(cleaned.spark, raw, TOP_PAGES, since)
    cleaned.distribute(top_rows(pages), TOP_ROUTES)


def clean_library_pages(
    raw: str, cleaned: Draft, since: datetime | None = None
) -> None:
    """Overwrite saved tracks, their page index and their rejects."""
    pages = read_pages(cleaned.spark, raw, LIBRARY_PAGES, since)
    cleaned.distribute(library_rows(pages), LIBRARY_ROUTES)


def union_top_entries(cleaned: Tables) -> DataFrame:
    """Union top tracks and top artists. Track columns are null in artist rows."""
    return cleaned.read(TOP_TRACKS).unionByName(
        cleaned.read(TOP_ARTISTS), allowMissingColumns=True
    )


def top_pages_cleaning(spark: SparkSession, location: str) -> DataFrame:
    """Flatten all top lists into ranked rows with their time range and collection date."""
    txn = Draft(spark, scratch_folder(spark, "cleaned"))
    clean_top_pages(location, txn)
    txn.publish()
    return union_top_entries(txn).selectExpr(
        "object_key",
        "item_pos AS list_pos",
        "listener_id",
        "collected_on",
        "time_range",
        "item_kind",
        "artist_name",
        "platform_artist_id",
        "track_name",
        "album",
        "platform_track_id",
    )


def library_pages_cleaning(spark: SparkSession, location: str) -> DataFrame:
    """Flatten all library pages into saved tracks with the time each was saved."""
    txn = Draft(spark, scratch_folder(spark, "cleaned"))
    clean_library_pages(location, txn)
    txn.publish()
    return txn.read(SAVED_TRACKS).select(
        "object_key",
        "item_pos",
        "listener_id",
        "run_at",
        "track_name",
        "artist_name",
        "platform_track_id",
        "added_at",
    )


def guest_artist_credits(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the collaborations that loads drop by keeping only a track's first artist.

    For each credited artist, count distinct lead tracks, guest tracks and collaborators.
    Collaborators are derived once per distinct lineup, regardless of how many tracks and listeners
    share it; artists are never paired across entries.
    """
    raw = Tables(spark, location)
    top_tracks = top_rows(raw.read(TOP_PAGES).where("item_kind = 'track'")).select(
        "item.*"
    )
    saved_tracks = library_rows(raw.read(LIBRARY_PAGES)).select("item.track.*")
    lineups = materialize(
        top_tracks.unionByName(saved_tracks)
        .where("id IS NOT NULL")
        .select("id", transform("artists.name", name_key).alias("line_up"))
        .distinct()
    )
    credits = lineups.selectExpr(
        "*", "posexplode(line_up) AS (place, artist_key)"
    ).where("artist_key IS NOT NULL")
    track_counts = (
        credits.selectExpr("artist_key", "id", "place = 0 AS leads")
        .distinct()
        .groupBy("artist_key")
        .agg(
            expr("count_if(leads) AS lead_tracks"),
            expr("count_if(!leads) AS guest_tracks"),
        )
    )
    partner_counts = (
        lineups.where("size(line_up) > 1")
        .select("line_up")
        .distinct()
        .withColumn("artist_key", explode("line_up"))
        .withColumn("partner", explode("line_up"))
        .where("partner != artist_key")
        .groupBy("artist_key")
        .agg(count_distinct("partner").alias("partners"))
    )
    return track_counts.join(partner_counts, "artist_key", "left").fillna(
        {"partners": 0}
    )

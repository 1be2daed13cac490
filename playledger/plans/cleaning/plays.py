"""Clean history pages and account for the dropped records.

Pages of a run overlap when new plays arrive during pagination. Plays are deduplicated within each
run by timestamp and exact title, keeping the first in page order regardless of artist.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct, to_json

from playledger.functions.names import name_key
from playledger.functions.utc import utc_time
from playledger.operators.joins import lookup
from playledger.operators.ranking import first_per_group
from playledger.plans.runs import RunReport, job
from playledger.sources.pages import (
    IS_PAGE,
    IS_PLAY,
    IS_REJECTED,
    IS_UNREADABLE,
    play_rows,
    raw_plays,
)
from playledger.sources.schemas import (
    CLEANED_PLAYS,
    DROPPED_ITEMS,
    PLAY_PAGES,
    PLAY_REJECTS,
    PLAY_RUN_KEY,
)
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Draft, Tables

PLAY_ROUTES = {CLEANED_PLAYS: IS_PLAY, PLAY_REJECTS: IS_UNREADABLE}

_PLAY_DEDUP_KEY = ["played_uts", *PLAY_RUN_KEY, "track_name"]
_PAGE_ORDER = ["page_no", "item_pos", "object_key"]


def clean(rows: DataFrame) -> DataFrame:
    """Return deduplicated plays with ``played_at``, plus unreadable pages, from ``play_rows``."""
    unreadable_page_key = expr(f"if({IS_PLAY}, NULL, object_key)")
    filtered = rows.where(f"{IS_PLAY} OR {IS_UNREADABLE}")
    deduplicated = first_per_group(
        filtered, [*_PLAY_DEDUP_KEY, unreadable_page_key], _PAGE_ORDER
    )
    return deduplicated.withColumn("played_at", utc_time())


def clean_play_pages(raw: str, cleaned: Draft) -> None:
    """Overwrite the cleaned plays and rejected pages from all history pages."""
    pages = Tables(cleaned.spark, raw).read(PLAY_PAGES)
    cleaned.distribute(clean(play_rows(pages)), PLAY_ROUTES)


def find_discarded_duplicates(plays: DataFrame) -> DataFrame:
    """Return the plays dropped as duplicates, with the retained play's artist as ``kept_artist``."""
    duplicate_groups = (
        plays.groupBy(*_PLAY_DEDUP_KEY)
        .agg(
            F.min(struct(*_PAGE_ORDER, "artist_name")).alias("kept"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    return (
        lookup(plays, duplicate_groups, _PLAY_DEDUP_KEY)
        .where("object_key != kept.object_key OR item_pos != kept.item_pos")
        .selectExpr(*plays.columns, "kept.artist_name AS kept_artist")
    )


@job
def run_item_accounting(spark: SparkSession, raw: str, cleaned: str) -> RunReport:
    """Write every unreadable page and dropped item with its reason, and count them per run."""
    rows = materialize(
        play_rows(Tables(spark, raw).read(PLAY_PAGES)).drop(
            "album", "track_mbid", "artist_mbid"
        )
    )
    duplicates = find_discarded_duplicates(rows.where(IS_PLAY)).withColumns(
        {
            "reason": lit("duplicate"),
            "content": to_json(struct("played_uts", "track_name", "artist_name")),
        }
    )
    txn = Draft(spark, cleaned)
    txn.overwrite(
        DROPPED_ITEMS,
        rows.where(IS_REJECTED).unionByName(duplicates.drop("kept_artist")),
    )
    txn.publish()

    input_rows = rows.selectExpr(
        *PLAY_RUN_KEY, f"if({IS_PAGE}, 'page', 'item') AS reason"
    )
    metrics = {
        "pages": "page",
        "unreadable_pages": "unreadable_page",
        "items": "item",
        "undated": "undated",
        "bad_instant": "bad_instant",
        "duplicates": "duplicate",
    }
    return RunReport(
        input_rows.unionByName(txn.read(DROPPED_ITEMS).select(*PLAY_RUN_KEY, "reason"))
        .groupBy(*PLAY_RUN_KEY)
        .agg(
            *(
                expr(f"count_if(reason = '{reason}') AS {name}")
                for name, reason in metrics.items()
            )
        )
        .selectExpr("*", "items - undated - bad_instant - duplicates AS kept")
    )


def play_pages_cleaning(spark: SparkSession, location: str) -> DataFrame:
    """Flatten, cast and deduplicate all history pages, and read the cleaned plays back."""
    txn = Draft(spark, scratch_folder(spark, "cleaned"))
    clean_play_pages(location, txn)
    txn.publish()
    return txn.read(CLEANED_PLAYS).select(
        "object_key",
        "item_pos",
        "listener_id",
        "played_uts",
        "played_at",
        "track_name",
        "artist_name",
        "album",
        "track_mbid",
        "artist_mbid",
    )


def play_item_accounting(spark: SparkSession, location: str) -> DataFrame:
    """Count each run's raw items by outcome: kept, undated, invalid timestamp or duplicate."""
    return run_item_accounting(spark, location, scratch_folder(spark, "cleaned")).rows


def title_dedupe_losses(spark: SparkSession, location: str) -> DataFrame:
    """Return real plays lost to deduplication: same timestamp and title, but a different artist."""
    plays = raw_plays(Tables(spark, location).read(PLAY_PAGES))
    return (
        find_discarded_duplicates(
            materialize(plays.select(*_PLAY_DEDUP_KEY, *_PAGE_ORDER, "artist_name"))
        )
        .where(name_key("artist_name") != name_key("kept_artist"))
        .selectExpr(
            "object_key",
            "item_pos",
            "listener_id",
            "played_uts",
            "track_name",
            "kept_artist",
            "artist_name AS lost_artist",
        )
    )

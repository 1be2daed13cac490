"""Streaming upsert of each listener's latest computed top lists as pages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from playledger.operators.merging import merge_into
from playledger.operators.ranking import first_per_group
from playledger.plans.runs import Audit, RunReport, job
from playledger.session import concurrently
from playledger.sources.pages import decode_top_pages
from playledger.sources.schemas import ITEM_KINDS, TOP_LIST_KEY, TOP_PAGES, TOP_REJECTS
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Draft
from playledger.sources.table import Table
from playledger.streaming.drain import run_available_now, listener_shard, append_rejects

# Each list is a single page, so it is stored as a single row: an update replaces the whole list,
# and an empty list still keeps its collection date.
CURRENT_LISTS = Table(
    "current_top_lists",
    (
        *(field for field in TOP_PAGES.fields if not field.startswith("body")),
        "entries array<struct<item_name:string,platform_id:string>> NOT NULL",
    ),
    period=listener_shard,
)


def _get_latest_lists(lists: DataFrame) -> DataFrame:
    """Deduplicate by list key, keeping the earliest run on the latest collection date."""
    return first_per_group(
        lists, TOP_LIST_KEY, [desc("collected_on"), "run_at", "object_key"]
    )


def _merge_batch(draft: Draft, batch: DataFrame) -> None:
    pages = materialize(
        decode_top_pages(batch).selectExpr(
            "* EXCEPT (body, items)",
            """transform(items, item -> nvl2(
                item, struct(item.name AS item_name, item.id AS platform_id), NULL
            )) AS entries""",
            "if(items IS NULL, body, NULL) AS content",
        )
    )
    valid_pages = pages.where(isnotnull("entries") & col("item_kind").isin(*ITEM_KINDS))
    updates = valid_pages.select(*CURRENT_LISTS.columns)
    rejected_pages = pages.where("entries IS NULL").selectExpr(
        "*", "0 AS item_pos", "'unreadable_page' AS reason"
    )
    concurrently(
        draft.spark,
        lambda: merge_into(
            draft, CURRENT_LISTS, updates, TOP_LIST_KEY, _get_latest_lists
        ),
        lambda: append_rejects(draft, TOP_REJECTS, rejected_pages),
    )


@job
def run_top_lists_stream(
    spark: SparkSession,
    raw: str,
    output: str,
    files_per_batch: int | None = None,
    audit: Audit | None = None,
) -> RunReport:
    """Incrementally update the current lists and report one row per entry, with its position."""
    tables = (CURRENT_LISTS, TOP_REJECTS)
    store = run_available_now(
        spark, raw, TOP_PAGES, output, tables, _merge_batch, files_per_batch, audit
    )
    return RunReport(
        store.read(CURRENT_LISTS)
        .selectExpr(
            *TOP_LIST_KEY, "collected_on", "posexplode(entries) AS (offset, entry)"
        )
        .where("entry IS NOT NULL")
        .selectExpr(*TOP_LIST_KEY, "offset + 1 AS list_pos", "collected_on", "entry.*")
    )


def stream_current_top_lists(spark: SparkSession, location: str) -> DataFrame:
    """Stream all top pages and return the entries of each listener's current lists."""
    return run_top_lists_stream(spark, location, scratch_folder(spark, "live")).rows

"""The daily job as three separate steps that share only the ``staged_plays`` table.

After a failed load, :func:`run_staged_load` and :func:`run_plays_gate` can be retried from that
table without the raw pages.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from playledger.functions.utc import resolve_report_time
from playledger.operators.sequences import with_order_blocks
from playledger.plans.cleaning.plays import clean
from playledger.plans.loading.staged import run_staged_load
from playledger.plans.quality.gates import count_missing_plays, run_plays_gate
from playledger.plans.runs import RunFailed, RunReport, job, log, clone_warehouse
from playledger.plans.star import count_plays
from playledger.sizing import parallelism
from playledger.sources.pages import IS_PLAY, IS_UNREADABLE, play_rows
from playledger.sources.raw_area import read_pages
from playledger.sources.schemas import FACT_PLAY, PLAY_PAGES, PLAY_REJECTS, STAGED_PLAYS
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Draft, Tables

# Runs load in chronological order, and within a run the newest play comes first.
_LOAD_ORDER = ["run_at", "listener_id", "age", "page_no", "item_pos", "object_key"]
_IDS_PER_BLOCK = 2**32
_BLOCKS_USED_PROPERTY = "blocks.staged_plays"


def _read_incremental_pages(
    spark: SparkSession, raw: str, since: datetime | None = None
) -> DataFrame:
    return read_pages(spark, raw, PLAY_PAGES, since).where("run_kind = 'incremental'")


@job
def run_play_staging(
    spark: SparkSession,
    raw: str,
    staged: str,
    since: datetime | None = None,
    landing: str | None = None,
) -> RunReport:
    """Clean the incremental pages and overwrite ``staged_plays`` with their plays, in load order.

    Unreadable pages are written to the rejects table and counted. Runs before ``since`` are not
    read. If ``landing`` is set, the plays are also appended to that directory for streaming
    consumers. ``stage_id`` values increase monotonically across calls.
    """
    txn = Draft(spark, staged)
    cleaned = clean(play_rows(_read_incremental_pages(spark, raw, since)))
    rows = with_order_blocks(cleaned.withColumn("age", -col("played_uts")), _LOAD_ORDER)
    row_num = row_number().over(Window.partitionBy("block").orderBy(*_LOAD_ORDER))
    block_offset = txn.properties.get(_BLOCKS_USED_PROPERTY, 0)
    txn.properties[_BLOCKS_USED_PROPERTY] = block_offset + parallelism(rows)
    numbered = rows.withColumn(
        "stage_id", (col("block") + block_offset) * _IDS_PER_BLOCK + row_num
    )
    txn.overwrite(STAGED_PLAYS, numbered.where(IS_PLAY))
    txn.overwrite(PLAY_REJECTS, rows.where(IS_UNREADABLE))
    txn.publish()
    if landing:
        txn.read(STAGED_PLAYS).write.parquet(
            f"{landing}/{STAGED_PLAYS.name}.parquet", "append"
        )
    metrics = {"unreadable_pages": txn.read(PLAY_REJECTS).count()}
    return RunReport(txn.read(STAGED_PLAYS), figures=metrics)


def daily_load_from_cleaned(spark: SparkSession, location: str) -> DataFrame:
    """Stage, load and validate on a warehouse clone, and return play counts per listener."""
    staged = scratch_folder(spark, "cleaned")
    warehouse = clone_warehouse(spark, location)
    cleaned = run_play_staging(spark, location, staged).rows
    inserted = run_staged_load(spark, staged, warehouse).rows
    try:
        run_plays_gate(spark, staged, warehouse, resolve_report_time())
    except RunFailed as exc:
        log.warning("the load stands, with %s", exc)

    tables = Tables(spark, warehouse)
    counts = {
        "cleaned_plays": count_plays(cleaned, "listener_id"),
        "plays_added": count_plays(inserted, "listener_id"),
        "fact_rows": count_plays(tables.read(FACT_PLAY), "listener_id"),
        "still_missing": count_missing_plays(tables, cleaned)
        .groupBy("listener_id")
        .sum("plays"),
    }
    listeners = (
        _read_incremental_pages(spark, location).select("listener_id").distinct()
    )
    for name, df in counts.items():
        listeners = listeners.join(df.toDF("listener_id", name), "listener_id", "left")
    return listeners.fillna(0)

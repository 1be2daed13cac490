"""Backfill snapshot rows that are missing their artist or track id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from playledger.functions.names import TRACK_KEY
from playledger.operators.joins import lookup
from playledger.plans.admission import resolve_artist_aliases
from playledger.plans.loading.dimensions import merge_name_dimensions
from playledger.plans.loading.weekly import get_candidate_slots, with_item_ids
from playledger.plans.quality.gates import NO_ITEM
from playledger.plans.runs import (
    RunReport,
    job,
    clone_warehouse,
    begin_warehouse_transaction,
)
from playledger.session import concurrently
from playledger.sources.pages import top_rows
from playledger.sources.schemas import FACT_TOP, TOP_PAGES, TOP_SLOT_KEY
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables


@job
def run_orphan_repair(spark: SparkSession, raw: str, warehouse: str) -> RunReport:
    """Backfill each slot's missing item id from the same position in the raw top list.

    Names missing from the dimensions are inserted. The report has one row per orphaned slot, with
    a ``recovered`` flag and the recovered name keys.
    """
    txn = begin_warehouse_transaction(spark, warehouse)
    slots = txn.read(FACT_TOP)
    entries = top_rows(Tables(spark, raw).read(TOP_PAGES)).drop("item", "content")
    candidates = get_candidate_slots(resolve_artist_aliases(txn, entries))
    orphans = materialize(
        lookup(
            slots.where(NO_ITEM).select("top_id", *TOP_SLOT_KEY),
            candidates,
            TOP_SLOT_KEY,
            "left",
        )
    )
    recovered = orphans.where("artist_key IS NOT NULL")
    dimensions = merge_name_dimensions(txn, recovered, update=())
    recovered_ids = with_item_ids(recovered, dimensions).selectExpr(
        "top_id", "struct(artist_id, track_id) AS found"
    )
    repaired = slots.join(recovered_ids, "top_id", "left").withColumns(
        {name: coalesce(f"found.{name}", name) for name in ("artist_id", "track_id")}
    )
    concurrently(
        spark, lambda: dimensions.save(txn), lambda: txn.overwrite(FACT_TOP, repaired)
    )
    txn.publish()
    outcomes = orphans.selectExpr(
        "top_id", "artist_key IS NOT NULL AS recovered", *TRACK_KEY
    )
    return RunReport(outcomes)


def snapshot_orphan_repair(spark: SparkSession, location: str) -> DataFrame:
    """Repair snapshots in a clone of the warehouse and return each orphaned slot's outcome."""
    return run_orphan_repair(spark, location, clone_warehouse(spark, location)).rows

"""Table compaction: every load adds a folder to each table, and reads slow as they accumulate."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.compaction import compact, get_uncompacted_parts
from playledger.plans.loading.bootstrap import profile_tables
from playledger.plans.runs import RunReport, job, clone_warehouse
from playledger.session import concurrently
from playledger.sources.schemas import WAREHOUSE_TABLES
from playledger.sources.store import Draft, Tables


def _count_folders(tables: Tables) -> int:
    return sum(len(tables.parts(table)) for table in WAREHOUSE_TABLES)


@job
def run_compaction(spark: SparkSession, warehouse: str) -> RunReport:
    """Compact the folders written since the last compaction into a few sorted files.

    Rows are unchanged, and earlier versions remain readable. A fact table stored as a plain file
    is partitioned by year and sorted by time. The report's rows profile the resulting tables.
    """
    txn = Draft(spark, warehouse)
    folders_before = _count_folders(txn)
    tables_to_compact = [
        table for table in WAREHOUSE_TABLES if get_uncompacted_parts(txn, table)
    ]
    if tables_to_compact:
        concurrently(
            spark, *(partial(compact, txn, table) for table in tables_to_compact)
        )
        txn.publish()
    metrics = {"folders_before": folders_before, "folders_after": _count_folders(txn)}
    return RunReport(
        profile_tables(txn), published=bool(tables_to_compact), figures=metrics
    )


def warehouse_compaction(spark: SparkSession, location: str) -> DataFrame:
    """Compact a copy of the warehouse and return a profile of the resulting tables."""
    return run_compaction(spark, clone_warehouse(spark, location)).rows

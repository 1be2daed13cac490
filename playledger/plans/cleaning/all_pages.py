"""Clean the pages of both sources without loading them into the warehouse."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from playledger.plans.cleaning.platform import (
    LIBRARY_ROUTES,
    TOP_ROUTES,
    clean_library_pages,
    clean_top_pages,
)
from playledger.plans.cleaning.plays import PLAY_ROUTES, clean_play_pages
from playledger.plans.runs import RunReport, job
from playledger.session import concurrently
from playledger.sources.store import Draft


@job
def run_cleaning(spark: SparkSession, raw: str, cleaned: str) -> RunReport:
    """Overwrite all cleaned datasets from all raw pages and report each dataset's row count."""
    txn = Draft(spark, cleaned)
    steps = (clean_play_pages, clean_top_pages, clean_library_pages)
    concurrently(spark, *(partial(step, raw, txn) for step in steps))
    txn.publish()
    counts = (
        txn.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in (*PLAY_ROUTES, *TOP_ROUTES, *LIBRARY_ROUTES)
    )
    return RunReport(reduce(DataFrame.union, counts))

"""Recovery drills that fail a load just before it publishes, restart it, and record what readers see.

They run the real jobs on a copy of the warehouse, to verify on a team's own data and storage that a
failed load is invisible to readers and needs no cleanup.
"""

from collections.abc import Callable, Mapping
from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from playledger.plans.loading.staged import run_staged_load
from playledger.plans.loading.weekly import run_weekly_load, run_weekly_resume
from playledger.plans.runs import Audit, RunReport, clone_warehouse
from playledger.plans.star import read_saved_library_rows
from playledger.sources.schemas import FACT_PLAY, FACT_TOP
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Draft, Tables
from playledger.sources.table import Table


class SimulatedLoadFailure(RuntimeError):
    """Raised by a recovery drill to abort a load."""


def stop_load(draft: Draft) -> None:
    """Audit hook that always raises, aborting the load before it publishes."""
    raise SimulatedLoadFailure(f"stopped before publishing version {draft.version + 1}")


def _simulate_restart(
    spark: SparkSession,
    warehouse: str,
    start: Callable[[Audit], RunReport],
    restart: Callable[[], RunReport],
) -> dict[str, Tables]:
    """Start and abort a load, restart it twice, and return a reader's view at each stage.

    Each completed load logs its status, which is ``skipped`` for a rerun with no new plays.
    """
    views = {"before": Tables(spark, warehouse)}
    with suppress(SimulatedLoadFailure):
        start(stop_load)
    views["after_stop"] = Tables(spark, warehouse)
    for attempt in ("restart", "rerun"):
        restart()
        views[f"after_{attempt}"] = Tables(spark, warehouse)
    return views


def _union_stage_rows(views: Mapping[str, Tables], table: Table) -> DataFrame:
    stage_dfs = (
        view.read(table).withColumn("moment", lit(stage))
        for stage, view in views.items()
    )
    return reduce(DataFrame.unionByName, stage_dfs)


def _counts_by_stage(views: Mapping[str, Tables], prefix: str) -> list[Column]:
    return [
        expr(f"count_if(moment = '{stage}') AS {prefix}_{stage}") for stage in views
    ]


def daily_load_restart(spark: SparkSession, location: str) -> DataFrame:
    """Abort and restart the staged load; return each listener's plays and watermarks by stage."""
    warehouse = clone_warehouse(spark, location)
    views = _simulate_restart(
        spark,
        warehouse,
        start=lambda audit: run_staged_load(spark, location, warehouse, audit),
        restart=lambda: run_staged_load(spark, location, warehouse),
    )
    watermark_exprs = [
        expr(f"max(if(moment = '{stage}', played_uts, NULL)) AS mark_{stage}")
        for stage in ("after_stop", "after_restart")
    ]
    by_listener = _union_stage_rows(views, FACT_PLAY).groupBy("listener_id")
    return by_listener.agg(*_counts_by_stage(views, "plays"), *watermark_exprs)


def weekly_load_restart(spark: SparkSession, location: str) -> DataFrame:
    """Abort the weekly job and restart it from its cleaned datasets.

    Returns one row per listener and snapshot date, with the slot count at each stage and the
    number of saved tracks after the failure.
    """
    cleaned = scratch_folder(spark, "cleaned")
    warehouse = clone_warehouse(spark, location)
    views = _simulate_restart(
        spark,
        warehouse,
        start=lambda audit: run_weekly_load(
            spark, location, cleaned, warehouse, audit=audit
        ),
        restart=lambda: run_weekly_resume(spark, cleaned, warehouse),
    )
    saved_counts = (
        read_saved_library_rows(views["after_stop"]).groupBy("listener_id").count()
    )
    return (
        _union_stage_rows(views, FACT_TOP)
        .groupBy("listener_id", "snapshot_date")
        .agg(*_counts_by_stage(views, "slots"))
        .join(
            saved_counts.withColumnRenamed("count", "saved_after_stop"),
            "listener_id",
            "left",
        )
        .fillna({"saved_after_stop": 0})
    )

"""Plan incremental loads from each listener's high watermark.

Loading only plays above the watermark is cheap, but has two drawbacks: late-arriving plays are
never fetched, and a future-dated play blocks the listener's loads until its timestamp has passed.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest

from playledger.functions.names import PLAY_KEY, name_key_columns
from playledger.functions.utc import resolve_report_time, to_uts
from playledger.operators.joins import salted_lookup
from playledger.plans.marks import get_high_watermarks
from playledger.sources.schemas import STAGED_PLAYS
from playledger.sources.store import Tables


def high_water_plan(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each listener's watermark, fetch start time, and whether to load, skip or backfill."""
    tables = Tables(spark, location)
    # The join infers this filter. Applying it to both branches lets them share one fact table scan.
    watermarks = get_high_watermarks(tables).where("listener_id IS NOT NULL")
    staged = tables.read(STAGED_PLAYS)
    pending = staged.select("stage_id", "listener_id", "played_uts").distinct()
    return (
        salted_lookup(
            pending,
            watermarks,
            "listener_id",
            spread="stage_id",
            scan=staged,
            how="left",
        )
        .unionByName(watermarks, allowMissingColumns=True)
        .groupBy("listener_id", "mark")
        .agg(
            expr("count_if(played_uts <= mark) AS old_rows"),
            expr("count(stage_id) - count_if(played_uts <= mark) AS new_rows"),
        )
        .selectExpr(
            "listener_id",
            "mark",
            "mark + 1 AS fetch_from",
            "new_rows",
            "old_rows",
            """CASE WHEN mark IS NULL THEN 'needs_backfill'
                    WHEN new_rows = 0 THEN 'skip' ELSE 'load' END AS status""",
            f"coalesce(mark > {to_uts(resolve_report_time(as_of))}, false) AS frozen",
        )
    )


def run_by_run_catch_up(spark: SparkSession, location: str) -> DataFrame:
    """Return staged and loaded play counts for each backlog run, as if applied in order.

    No loop over runs is needed: the watermark before a run is the listener's maximum timestamp
    across the fact table and all earlier runs.
    """
    tables = Tables(spark, location)
    run_key = ["listener_id", "run_at"]
    staged = tables.read(STAGED_PLAYS)
    prior_runs_window = (
        Window.partitionBy("listener_id")
        .orderBy("run_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        staged.groupBy(*run_key)
        .agg(F.max("played_uts").alias("newest"))
        .join(get_high_watermarks(tables), "listener_id")
        .withColumn(
            "mark_before", greatest("mark", F.max("newest").over(prior_runs_window))
        )
        .withColumn("mark_after", greatest("mark_before", "newest"))
    )
    candidates = (
        staged.withColumns(name_key_columns()).select("run_at", *PLAY_KEY).distinct()
    )
    return (
        salted_lookup(candidates, runs, run_key, spread="played_uts", scan=staged)
        .groupBy(*run_key, "mark_before", "mark_after")
        .agg(
            count("*").alias("offered"),
            expr("count_if(played_uts > mark_before) AS loaded"),
        )
        .selectExpr(
            *run_key,
            "mark_before",
            "offered",
            "loaded",
            "mark_after",
            "if(loaded = 0, 'skipped', 'loaded') AS status",
        )
    )

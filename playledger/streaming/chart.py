"""Streaming artist chart over sliding 28-day windows, across all listeners."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, year

from playledger.functions.utc import utc_week_start
from playledger.operators.ranking import top_n_per_group
from playledger.plans.analytics.charts import (
    CHART_LENGTH,
    CHART_WEEKS,
    sliding_window_counts,
)
from playledger.plans.runs import Audit, RunReport, job
from playledger.plans.star import count_plays
from playledger.sources.schemas import STAGED_PLAYS
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Draft
from playledger.sources.table import Table
from playledger.streaming.drain import run_available_now
from playledger.streaming.ledger import record_new_plays, dedup_state_table

_COUNT = ("artist_key string NOT NULL", "plays bigint NOT NULL")

ARTIST_CHART = Table(
    "artist_chart", ("window_start date NOT NULL", "chart_rank int NOT NULL", *_COUNT)
)
# Each batch appends its counts as deltas; a week's total is the sum of its deltas.
WEEKLY_GAINS = Table(
    "weekly_artist_gains",
    ("week_start date NOT NULL", *_COUNT),
    period=partial(year, "week_start"),
)
_DEDUP_STATE = dedup_state_table(ARTIST_CHART)


def _update_chart(draft: Draft, staged: DataFrame) -> None:
    """Count new plays by week and re-rank only the windows overlapping that range of weeks."""
    new_plays = record_new_plays(draft, _DEDUP_STATE, staged).withColumn(
        "week_start", utc_week_start()
    )
    deltas = draft.append(
        WEEKLY_GAINS, count_plays(new_plays, "week_start", "artist_key")
    )
    first_week, last_week = deltas.selectExpr(
        "min(week_start)", "max(week_start)"
    ).first()
    if first_week is None:
        return
    window_overlap = timedelta(weeks=CHART_WEEKS - 1)
    scan_start = first_week - window_overlap
    scan_end = last_week + window_overlap
    is_affected = col("window_start").between(scan_start, last_week)

    weekly_deltas = draft.read(WEEKLY_GAINS, range(scan_start.year, scan_end.year + 1))
    counts = sliding_window_counts(
        weekly_deltas.where(col("week_start").between(scan_start, scan_end)),
        "artist_key",
    )
    order = [desc("plays"), "artist_key"]
    ranked = top_n_per_group(
        counts.where(is_affected), ["window_start"], order, CHART_LENGTH, "chart_rank"
    )
    draft.overwrite(
        ARTIST_CHART, draft.read(ARTIST_CHART).where(~is_affected).unionByName(ranked)
    )


@job
def run_chart_stream(
    spark: SparkSession,
    staged: str,
    output: str,
    files_per_batch: int | None = None,
    audit: Audit | None = None,
) -> RunReport:
    """Update each window's top 50. Windows start every Sunday and accept late data indefinitely."""
    tables = (ARTIST_CHART, WEEKLY_GAINS, _DEDUP_STATE)
    snapshot = run_available_now(
        spark,
        staged,
        STAGED_PLAYS,
        output,
        tables,
        _update_chart,
        files_per_batch,
        audit,
    )
    return RunReport(snapshot.read(ARTIST_CHART))


def stream_short_term_chart(spark: SparkSession, location: str) -> DataFrame:
    """Stream all staged plays and return the chart for every window."""
    return run_chart_stream(spark, location, scratch_folder(spark, "live")).rows

"""Streaming play counts at the warehouse's hourly grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.utc import SECONDS_PER_HOUR, utc_hour_start
from playledger.operators.joins import flag_matching, lookup
from playledger.plans.runs import Audit, RunReport, job
from playledger.plans.star import count_plays, read_near_batch
from playledger.sources.schemas import STAGED_PLAYS
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Draft
from playledger.sources.table import Table
from playledger.streaming.drain import run_available_now
from playledger.streaming.ledger import record_new_plays, dedup_state_table

HOURLY_PLAYS = Table(
    "hourly_plays",
    (
        "hour_start timestamp_ntz NOT NULL",
        "plays bigint NOT NULL",
        "listeners bigint NOT NULL",
    ),
)
_DEDUP_STATE = dedup_state_table(HOURLY_PLAYS)


def _update_hourly_counts(draft: Draft, staged: DataFrame) -> None:
    """Add new plays to the hourly totals, counting each listener only once per hour."""
    join_keys = ["listener_id", "hour_start"]
    seen_plays = read_near_batch(
        draft, _DEDUP_STATE, staged, SECONDS_PER_HOUR
    ).withColumn("hour_start", utc_hour_start())
    new_plays = record_new_plays(draft, _DEDUP_STATE, staged).withColumn(
        "hour_start", utc_hour_start()
    )
    listener_hours = count_plays(new_plays, *join_keys)
    deltas = flag_matching(
        listener_hours,
        lookup(seen_plays, listener_hours, join_keys, "left_semi"),
        join_keys,
        "counted",
    )
    totals = (
        deltas.selectExpr("hour_start", "plays", "if(counted, 0L, 1L) AS listeners")
        .unionByName(draft.read(HOURLY_PLAYS))
        .groupBy("hour_start")
        .agg(F.sum("plays").alias("plays"), F.sum("listeners").alias("listeners"))
    )
    draft.overwrite(HOURLY_PLAYS, totals)


@job
def run_hourly_stream(
    spark: SparkSession,
    staged: str,
    output: str,
    files_per_batch: int | None = None,
    audit: Audit | None = None,
) -> RunReport:
    """Update the distinct play and listener counts per UTC hour, including late-arriving plays."""
    tables = (HOURLY_PLAYS, _DEDUP_STATE)
    snapshot = run_available_now(
        spark,
        staged,
        STAGED_PLAYS,
        output,
        tables,
        _update_hourly_counts,
        files_per_batch,
        audit,
    )
    return RunReport(snapshot.read(HOURLY_PLAYS))


def stream_hourly_plays(spark: SparkSession, location: str) -> DataFrame:
    """Stream all staged plays and return the hourly counts."""
    return run_hourly_stream(spark, location, scratch_folder(spark, "live")).rows

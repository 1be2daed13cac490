"""Streaming sessionization. A late-arriving play may extend a session or merge two."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, quarter, year

from playledger.functions.utc import utc_date
from playledger.operators.joins import lookup
from playledger.operators.sessions import merge_spans, aggregate_slot_spans
from playledger.plans.analytics.habits import SESSION_GAP_SECONDS
from playledger.plans.runs import Audit, RunReport, job
from playledger.sources.schemas import STAGED_PLAYS
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Draft
from playledger.sources.table import Table
from playledger.streaming.drain import run_available_now
from playledger.streaming.ledger import record_new_plays, dedup_state_table


def _start_quarter() -> Column:
    """Return the UTC quarter in which a session starts, e.g. 20262 for Q2 2026."""
    start_date = utc_date("start_uts")
    return year(start_date) * 10 + quarter(start_date)


SESSIONS = Table(
    "sessions",
    (
        "listener_id bigint NOT NULL",
        "start_uts bigint NOT NULL",
        "end_uts bigint NOT NULL",
        "plays bigint NOT NULL",
    ),
    period=_start_quarter,
    order=("start_uts",),
)
_DEDUP_STATE = dedup_state_table(SESSIONS)


def _filter_sessions_within_gap(sessions: DataFrame, new_plays: DataFrame) -> DataFrame:
    """Return sessions within the session gap of the time range of their listener's new plays."""
    listener_bounds = new_plays.groupBy("listener_id").agg(
        expr(f"min(played_uts) - {SESSION_GAP_SECONDS} AS reach_from"),
        expr(f"max(played_uts) + {SESSION_GAP_SECONDS} AS reach_to"),
    )
    candidates = sessions.where(
        col("end_uts") >= listener_bounds.agg(F.min("reach_from")).scalar()
    )
    return (
        lookup(candidates, listener_bounds, "listener_id")
        .where("end_uts >= reach_from AND start_uts <= reach_to")
        .select(*SESSIONS.columns)
    )


def _merge_batch(draft: Draft, staged: DataFrame) -> None:
    """Merge new plays with adjacent sessions, rewriting only those sessions' quarter partitions."""
    new_plays = record_new_plays(draft, _DEDUP_STATE, staged)
    superseded = materialize(
        _filter_sessions_within_gap(draft.read(SESSIONS), new_plays)
    )
    affected_quarters = SESSIONS.periods_of(superseded)
    new_spans = aggregate_slot_spans(
        new_plays, "listener_id", SESSION_GAP_SECONDS
    ).drop("slot")
    merged = merge_spans(
        new_spans.unionByName(superseded), "listener_id", SESSION_GAP_SECONDS
    )
    existing = draft.read(SESSIONS, affected_quarters)
    unchanged = existing.join(superseded, ["listener_id", "start_uts"], "left_anti")
    draft.overwrite(SESSIONS, unchanged.unionByName(merged), affected_quarters)


@job
def run_sessions_stream(
    spark: SparkSession,
    staged: str,
    output: str,
    files_per_batch: int | None = None,
    audit: Audit | None = None,
) -> RunReport:
    """Incrementally update the sessions table, including sessions that are still open."""
    tables = (SESSIONS, _DEDUP_STATE)
    store = run_available_now(
        spark,
        staged,
        STAGED_PLAYS,
        output,
        tables,
        _merge_batch,
        files_per_batch,
        audit,
    )
    return RunReport(store.read(SESSIONS))


def stream_listening_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Stream all staged plays and return their sessions."""
    return run_sessions_stream(spark, location, scratch_folder(spark, "live")).rows

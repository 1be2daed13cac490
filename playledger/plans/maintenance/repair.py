"""Backfill erased artist mbids and track albums from the raw history.

The earliest non-empty value is used, as if every load had preserved it. Only null or empty values
are filled, so the repair is idempotent.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, min_by, struct

from playledger.functions.names import name_key_columns
from playledger.operators.joins import lookup
from playledger.plans.loading.dimensions import (
    ARTISTS,
    TRACKS,
    Dimension,
    read_keyed_dimension,
)
from playledger.plans.runs import RunReport, job, clone_warehouse
from playledger.session import concurrently
from playledger.sources.pages import raw_plays
from playledger.sources.schemas import PLAY_PAGES
from playledger.sources.scratch import materialize
from playledger.sources.store import Draft, Tables

SAMPLE_REPAIRS = 5


class RepairPlan(NamedTuple):
    """A dimension's candidate value per key, and its blank rows with a nullable ``new_value``."""

    dimension: Dimension
    candidates: DataFrame
    holes: DataFrame

    @property
    def repairs(self) -> DataFrame:
        """The blank rows that have a replacement value."""
        return self.holes.where("new_value IS NOT NULL").selectExpr(
            f"'{self.dimension.table.name}' AS table_name", "row_id", "new_value"
        )

    @property
    def summary(self) -> DataFrame:
        """A single row with counts of candidate, missing and recoverable values."""
        combined = self.candidates.select("new_value").unionByName(
            self.holes, allowMissingColumns=True
        )
        return combined.selectExpr(
            f"'{self.dimension.table.name}' AS table_name",
            "count_if(row_id IS NULL) AS candidates",
            "count(row_id) AS holes",
            "count(row_id, new_value) AS recoverable",
        )


def get_repair_source_plays(plays: DataFrame) -> DataFrame:
    """Return raw plays with an artist name, adding name keys and an oldest-first sort key, ``age``."""
    sort_key = struct("played_uts", "object_key", "item_pos")
    return plays.where("artist_name != ''").withColumns(
        {**name_key_columns(), "age": sort_key}
    )


def _plan_repair(tables: Tables, dimension: Dimension, plays: DataFrame) -> RepairPlan:
    value_col = "artist_mbid" if dimension is ARTISTS else "album"
    candidates = materialize(
        get_repair_source_plays(plays)
        .where(f"{dimension.name} != '' AND {value_col} != ''")
        .groupBy(*dimension.key)
        .agg(min_by(value_col, "age").alias("new_value"))
    )
    blank_rows = read_keyed_dimension(tables, dimension).where(
        f"coalesce({dimension.detail}, '') = ''"
    )
    missing_values = lookup(blank_rows, candidates, dimension.key, "left").selectExpr(
        f"{dimension.id} AS row_id", "new_value"
    )
    return RepairPlan(dimension, candidates, materialize(missing_values))


def _apply_repair(txn: Draft, plan: RepairPlan) -> None:
    dimension = plan.dimension
    repairs = plan.repairs.withColumnRenamed("row_id", dimension.id)
    repaired = txn.read(dimension.table).join(repairs, dimension.id, "left")
    txn.overwrite(
        dimension.table,
        repaired.withColumn(dimension.detail, coalesce("new_value", dimension.detail)),
    )


def _repair_dimension(
    txn: Draft, dimension: Dimension, plays: DataFrame, apply: bool
) -> tuple[RepairPlan, dict]:
    plan = _plan_repair(txn, dimension, plays)
    summary, samples, _ = concurrently(
        txn.spark,
        plan.summary.first,
        lambda: plan.repairs.orderBy("row_id").take(SAMPLE_REPAIRS),
        lambda: _apply_repair(txn, plan) if apply else None,
    )
    return plan, {
        "holes": summary.holes,
        "recoverable": summary.recoverable,
        "filled": summary.recoverable if apply else 0,
        "samples": {sample.row_id: sample.new_value for sample in samples},
    }


@job
def run_repair(
    spark: SparkSession, raw: str, warehouse: str, apply: bool = False
) -> RunReport:
    """Scan all history pages for missing dimension values; write only if ``apply`` is set.

    The metrics count the objects and plays read and, per table, the missing values found and
    filled, with a few samples. The report's rows are the filled values or, in a dry run, the counts.
    """
    txn = Draft(spark, warehouse)
    pages = Tables(spark, raw).read(PLAY_PAGES).where("endswith(object_key, '.json')")
    plays = materialize(
        raw_plays(pages).select(
            "object_key",
            "item_pos",
            "played_uts",
            "artist_name",
            "track_name",
            "artist_mbid",
            "album",
        )
    )
    (
        (artist_plan, artist_metrics),
        (track_plan, track_metrics),
        objects_read,
        plays_read,
    ) = concurrently(
        spark,
        lambda: _repair_dimension(txn, ARTISTS, plays, apply),
        lambda: _repair_dimension(txn, TRACKS, plays, apply),
        pages.count,
        plays.count,
    )
    metrics = {
        "objects_read": objects_read,
        "plays_read": plays_read,
        ARTISTS.table.name: artist_metrics,
        TRACKS.table.name: track_metrics,
    }
    if not apply:
        return RunReport.of_reading(
            artist_plan.summary.union(track_plan.summary), figures=metrics
        )
    txn.publish()
    return RunReport(artist_plan.repairs.union(track_plan.repairs), figures=metrics)


def dimension_repair(spark: SparkSession, location: str) -> DataFrame:
    """Repair a clone of the warehouse and return the backfilled values."""
    return run_repair(
        spark, location, clone_warehouse(spark, location), apply=True
    ).rows


def dimension_repair_dry_run(spark: SparkSession, location: str) -> DataFrame:
    """Count the blank mbids and albums recoverable from the raw history, without writing."""
    return run_repair(spark, location, location).rows

"""The append-only raw layer, from which every other layer can be rebuilt.

Each source is a plain Parquet table with one row per object, partitioned by run date. Packing the
objects into Parquet saves downstream jobs from opening billions of small files::

    <location>/play_pages.parquet/run_date=2026-06-30/part-*.parquet
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from playledger.functions.utc import timestamp_ntz_literal
from playledger.operators.joins import lookup
from playledger.sources.files import Folder
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables
from playledger.sources.table import Table

_DAY = "run_date"


def land(objects: DataFrame, location: str, table: Table) -> None:
    """Append the fetched objects (one row per key) that are not yet in the raw layer.

    Existing objects are never overwritten, so an interrupted write can be recovered by rerunning
    it with the full input.
    """
    raw_tables = Tables(objects.sparkSession, location)
    if raw_tables.has(table):
        # Join on the keys alone first to avoid shuffling bodies against the full history.
        existing_keys = (
            raw_tables.read(table)
            .select("object_key")
            .join(objects, "object_key", "left_semi")
        )
        objects = objects.join(materialize(existing_keys), "object_key", "left_anti")
    (
        table.conform(objects)
        .withColumn(_DAY, col("run_at").cast("date"))
        .hint("rebalance", _DAY)
        .sortWithinPartitions(_DAY, "listener_id", "object_key")
        .write.partitionBy(_DAY)
        .parquet(f"{location}/{table.name}.parquet", mode="append")
    )


def _read_days(
    spark: SparkSession,
    location: str,
    table: Table,
    date_filter: Callable[[date], bool],
) -> DataFrame:
    """Read the date partitions matching ``date_filter``. An unpartitioned table is read in full."""
    folder = Folder(spark, f"{location}/{table.name}.parquet")
    days = [
        name.partition("=")[2] for name in folder.names() if name.startswith(f"{_DAY}=")
    ]
    if not days:
        return Tables(spark, location).read(table)
    paths = [
        f"{folder.uri}/{_DAY}={day}"
        for day in days
        if date_filter(date.fromisoformat(day))
    ]
    return (
        spark.read.schema(table.schema).parquet(*paths) if paths else table.empty(spark)
    )


def read_pages(
    spark: SparkSession, location: str, table: Table, since: datetime | None = None
) -> DataFrame:
    """Read a source's objects, optionally limited to runs at or after ``since`` (UTC)."""
    if since is None:
        return Tables(spark, location).read(table)
    recent_pages = _read_days(spark, location, table, lambda day: day >= since.date())
    return recent_pages.where(col("run_at") >= timestamp_ntz_literal(since))


def read_run(
    spark: SparkSession, location: str, table: Table, listener_id: int, run_at: datetime
) -> DataFrame:
    """Read the objects of one run, scanning only its date partition."""
    return (
        _read_days(spark, location, table, lambda day: day == run_at.date())
        .where(col("listener_id") == listener_id)
        .where(col("run_at") == timestamp_ntz_literal(run_at))
    )


def read_runs(
    spark: SparkSession, location: str, table: Table, runs: DataFrame
) -> DataFrame:
    """Read the objects of ``runs`` (listener_id, run_at), scanning only their date partitions."""
    run_dates, min_run_at = runs.agg(
        collect_set(col("run_at").cast("date")), F.min("run_at")
    ).first()
    if not run_dates:
        return table.empty(spark)
    pages = _read_days(spark, location, table, set(run_dates).__contains__)
    recent_pages = pages.where(col("run_at") >= timestamp_ntz_literal(min_run_at))
    return lookup(recent_pages, runs, ["listener_id", "run_at"], "left_semi")

"""Land fetched pages from both sources in the raw area."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from playledger.operators.joins import lookup
from playledger.plans.runs import RunReport, job
from playledger.session import concurrently
from playledger.sources.objects import STRICT_LAYOUT, Layout, read_objects
from playledger.sources.raw_area import land
from playledger.sources.schemas import RAW_SOURCES
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Tables
from playledger.sources.table import Table

ACCOUNTS = Table("accounts", ("account string NOT NULL", "listener_id bigint NOT NULL"))


def list_landed_runs(raw: Tables) -> DataFrame:
    """Return the object count, total size and key range of each run in the raw area."""
    objects = [
        raw.read(table).selectExpr(
            f"'{source}' AS source", "listener_id", "run_at", "object_key", "body"
        )
        for source, table in RAW_SOURCES.items()
    ]
    return (
        reduce(DataFrame.unionByName, objects)
        .groupBy("source", "listener_id", "run_at")
        .agg(
            F.count("*").alias("objects"),
            F.sum(octet_length("body")).alias("body_bytes"),
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
        )
    )


def list_landed_objects(raw: Tables) -> DataFrame:
    """Return one row per raw object with its path metadata. ``run_stamp`` is null for backfills."""
    objects = (
        raw.read(table).withColumn("source", lit(name))
        for name, table in RAW_SOURCES.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), objects
    ).selectExpr(
        "object_key",
        "source",
        "listener_id",
        "run_kind",
        "if(run_kind = 'backfill', NULL, run_at) AS run_stamp",
        "page_no",
        "item_kind",
        "time_range",
        "bigint(octet_length(body)) AS body_bytes",
    )


def _land_all(
    spark: SparkSession, pages: Mapping[Table, DataFrame], raw: str
) -> DataFrame:
    concurrently(
        spark, *(partial(land, rows, raw, table) for table, rows in pages.items())
    )
    return list_landed_runs(Tables(spark, raw))


@job
def run_landing(spark: SparkSession, fetched: str, raw: str) -> RunReport:
    """Land the page tables at ``fetched`` unchanged and unvalidated, and report all landed runs."""
    source_tables = Tables(spark, fetched)
    pages = {table: source_tables.read(table) for table in RAW_SOURCES.values()}
    return RunReport(_land_all(spark, pages, raw))


@job
def run_object_landing(
    spark: SparkSession,
    bucket: str,
    raw: str,
    prefix: str = "",
    accounts: str | None = None,
    copied: bool = False,
    strict: bool = False,
) -> RunReport:
    """Land a bucket's JSON files, optionally limited to ``prefix``, and report all landed runs.

    ``accounts`` is the location of the table that maps the accounts in the paths to listeners.
    Without it, paths must not contain an account and all files belong to listener 1. Files with an
    unknown path or account are not landed; they fail the run and are listed in the
    ``unplaced_objects`` detail. With ``strict``, source folders must be ``plays`` and ``platform``,
    accounts must be plain ASCII words, and time ranges must be one of the three known values.

    A backfill is dated by its oldest file and a top list by its file's date. Set ``copied`` if the
    bucket was copied, which resets file times; top lists then use the run date in their path.
    """
    if accounts:
        listeners = Tables(spark, accounts).read(ACCOUNTS)
    else:
        listeners = spark.sql("SELECT '' AS account, 1L AS listener_id")
    objects = read_objects(spark, bucket, prefix, STRICT_LAYOUT if strict else Layout())
    backfills = (
        objects.where("run_kind = 'backfill'")
        .groupBy("account")
        .agg(F.min("stored_at").alias("backfill_at"))
    )
    account_lookup = listeners.join(backfills, "account", "left")
    date_cols = {
        "run_at": coalesce("run_at", "backfill_at"),
        "collected_on": col("run_at" if copied else "stored_at").cast("date"),
    }
    enriched = materialize(
        lookup(objects, account_lookup, "account", "left").withColumns(date_cols)
    )
    matched = enriched.where("listener_id IS NOT NULL")
    pages = {
        table: matched.where(f"page_table = '{table.name}'")
        for table in RAW_SOURCES.values()
    }
    unmatched = enriched.where("listener_id IS NULL OR page_table IS NULL").select(
        "object_key"
    )
    failures = {"unplaced_objects": count} if (count := unmatched.count()) else {}
    details = {"unplaced_objects": unmatched}
    return RunReport(_land_all(spark, pages, raw), failures=failures, details=details)


def raw_page_landing(spark: SparkSession, location: str) -> DataFrame:
    """Land all pages in an empty raw area, repeat to simulate a retry, and list the landed runs."""
    raw = scratch_folder(spark, "raw")
    run_landing(spark, location, raw)
    return run_landing(spark, location, raw).rows

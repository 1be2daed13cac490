"""Initialize a warehouse and import existing tables into it."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from playledger.plans.runs import RunReport, job, begin_warehouse_transaction
from playledger.session import concurrently
from playledger.sources.schemas import WAREHOUSE_TABLES
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Draft, Tables
from playledger.sources.table import SchemaMismatch, Table


def profile_tables(tables: Tables) -> DataFrame:
    """Return each warehouse table's row count, count of rows with nulls and first-column range."""

    def profile_table(table: Table) -> DataFrame:
        any_null = " OR ".join(f"{name} IS NULL" for name in table.columns)
        return tables.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count_if({any_null}) AS rows_with_null",
            f"min({table.columns[0]}) AS min_id",
            f"max({table.columns[0]}) AS max_id",
        )

    return reduce(DataFrame.unionByName, map(profile_table, WAREHOUSE_TABLES))


def create_missing_tables(spark: SparkSession, warehouse: str) -> bool:
    """Publish missing warehouse tables as empty, typed tables. Return whether any were created."""
    txn = Draft(spark, warehouse)
    missing = [table for table in WAREHOUSE_TABLES if not txn.has(table)]
    if missing:
        txn.create(*missing)
        txn.publish()
    return bool(missing)


@job
def run_set_up(spark: SparkSession, warehouse: str) -> RunReport:
    """Create missing warehouse tables, leaving existing ones unchanged. This job is idempotent."""
    created = create_missing_tables(spark, warehouse)
    return RunReport(profile_tables(Tables(spark, warehouse)), published=created)


def _import_table(draft: Draft, table: Table, rows: DataFrame) -> None:
    if draft.parts(table) and not draft.read(table).isEmpty():
        raise ValueError(
            f"{table.name} already holds rows; an import would repeat their ids"
        )
    undeclared = sorted(set(rows.columns) - set(table.columns))
    if undeclared:
        raise SchemaMismatch(
            f"{table.name}: undeclared columns {', '.join(undeclared)}"
        )
    draft.overwrite(table, rows)


def import_tables(
    spark: SparkSession, source_dfs: Mapping[Table, DataFrame], warehouse: str
) -> Tables:
    """Populate empty warehouse tables from any Spark source, such as a JDBC database.

    Rows are copied unchanged. If any table's rows do not match its schema, nothing is published.
    """
    txn = begin_warehouse_transaction(spark, warehouse)
    concurrently(
        spark, *(partial(_import_table, txn, *entry) for entry in source_dfs.items())
    )
    txn.publish()
    return txn


def _read_with_file_schema(source: Tables, table: Table) -> DataFrame:
    """Read a table with its files' schema, since the declared schema would hide mismatches."""
    paths = [source.uri(part) for part in source.parts(table)]
    if not paths:
        return table.empty(source.spark)
    return source.spark.read.parquet(*paths, recursiveFileLookup=True)


@job
def run_import(spark: SparkSession, source: str, warehouse: str) -> RunReport:
    """Copy the six Parquet tables at ``source``, unchanged, into an empty warehouse."""
    tables = Tables(spark, source)
    source_dfs = concurrently(
        spark,
        *(partial(_read_with_file_schema, tables, table) for table in WAREHOUSE_TABLES),
    )
    return RunReport(
        profile_tables(
            import_tables(spark, dict(zip(WAREHOUSE_TABLES, source_dfs)), warehouse)
        )
    )


def warehouse_bootstrap(spark: SparkSession, location: str) -> DataFrame:
    """Set up a new warehouse, import the tables, rerun setup and return the table profiles."""
    warehouse = scratch_folder(spark, "warehouse")
    run_set_up(spark, warehouse)
    run_import(spark, location, warehouse)
    return run_set_up(spark, warehouse).rows

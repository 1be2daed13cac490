"""Helpers for collecting and comparing test results."""

from collections import Counter
from collections.abc import Callable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playledger.functions.names import PLAY_KEY
from playledger.plans.plain_sql import plain_sql
from playledger.plans.star import read_tracks_with_artists
from playledger.sources.schemas import FACT_PLAY
from playledger.sources.store import Tables
from playledger.sources.table import Table
from tests.support.builders import INPUT_TABLES


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples. Nulls sort first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def published(
    spark: SparkSession, location: str, table: Table, *columns: str
) -> list[tuple]:
    """Return the table's published rows, as seen by a new reader."""
    return rows(Tables(spark, location).read(table), *columns)


def read_published_plays(spark: SparkSession, warehouse: str) -> list[tuple]:
    """Return the listener, timestamp, artist key and track key of every fact row."""
    tables = Tables(spark, warehouse)
    return rows(
        tables.read(FACT_PLAY).join(
            read_tracks_with_artists(tables), "track_id", "left"
        ),
        *PLAY_KEY,
    )


def run_sql(location: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the plain Parquet tables at ``location``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(f"{location}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(location: str, statement: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(location, statement).to_pylist()]


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


def assert_matches_reference_sql(
    result: pa.Table, query: Callable, location: str
) -> None:
    """Assert that the columns and rows match the query's reference SQL, ignoring row order."""
    reference = run_sql(location, plain_sql(query))
    assert result.column_names == reference.column_names
    actual = _to_row_multiset(result)
    expected = _to_row_multiset(reference)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])

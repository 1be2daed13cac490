"""Generate surrogate keys for new warehouse rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.identifiers import assign_missing_ids
from playledger.sources.schemas import WAREHOUSE_TABLES
from playledger.sources.store import Draft


def get_max_id(txn: Draft, column: str) -> int:
    """Return the maximum value any warehouse table has held in an id column, at least 0.

    Referencing tables are included so a new row cannot reuse a dangling foreign key and inherit
    its plays. The result is committed with the transaction, so later calls scan only newer parts.
    """
    max_id, version = txn.properties.get(f"highest.{column}", (0, -1))
    unscanned = [
        txn.read(table, after_version=version).select(column)
        for table in WAREHOUSE_TABLES
        if column in table.columns
        and any(part.version > version for part in txn.parts(table))
    ]
    if unscanned:
        scanned_max = reduce(DataFrame.union, unscanned).agg(F.max(column)).first()[0]
        max_id = max(max_id, scanned_max or 0)
    txn.properties[f"highest.{column}"] = (max_id, txn.version)
    return max_id


def with_new_ids(
    txn: Draft, df: DataFrame, column: str, key: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``column`` with previously unused ids. Rows must be unique on ``key``."""
    return assign_missing_ids(df, column, key, above=get_max_id(txn, column))

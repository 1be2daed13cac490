"""Skew-tolerant joins for data with hot keys.

None of them forces a broadcast. Spark broadcasts a side only if its size, estimated from its files
or measured at run time, is within ``spark.sql.autoBroadcastJoinThreshold``.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from playledger.operators.skew import HotKeys, find_hot_keys
from playledger.sizing import is_small, parallelism, tasks_for
from playledger.sources.scratch import materialize

# Salt values per task for each hot key, so that its rows are distributed evenly.
SALTS_PER_TASK = 4
# Target rows per partition for data that is cached for repeated joins.
MATERIALIZED_ROWS_PER_TASK = 4_000_000


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` that has none.

    Adaptive query execution (AQE) splits a skewed shuffle partition across tasks, unless the join
    shares its partitioning with an adjacent operator, for example when ``table`` was grouped by the
    join key or the result is grouped by it next. Adding a hash of the key to the join keys gives
    the join its own shuffles, so the skew optimization always applies.
    """
    keys = _normalize_join_keys(on)
    key_hash = F.hash(*keys)
    return (
        rows.withColumn("_route", key_hash)
        .join(table.withColumn("_route", key_hash), [*keys, "_route"], how)
        .drop("_route")
    )


def _add_salt(rows: DataFrame, hot: HotKeys, spread: str) -> DataFrame:
    num_salts = SALTS_PER_TASK * parallelism(rows)
    salt = when(hot.matches, pmod(xxhash64(spread), lit(num_salts))).otherwise(0)
    return rows.withColumn("_salt", salt.cast("int"))


def _explode_salts(table: DataFrame, hot: HotKeys) -> DataFrame:
    num_salts = SALTS_PER_TASK * parallelism(table)
    salt_values = sequence(lit(0), when(hot.matches, num_salts - 1).otherwise(0))
    return table.withColumn("_salt", explode(salt_values))


def salted_join(
    rows: DataFrame, table: DataFrame, hot: HotKeys, spread: str, how: str = "inner"
) -> DataFrame:
    """Join on the columns of ``hot``, salting hot keys to distribute their rows across all tasks.

    The salt is derived from the ``spread`` column, so it is deterministic across task retries.
    Only the rows of ``table`` with a hot key are replicated.
    """
    if not hot:
        return rows.join(table, list(hot.columns), how)
    return (
        _add_salt(rows, hot, spread)
        .join(_explode_salts(table, hot), [*hot.columns, "_salt"], how)
        .drop("_salt")
    )


@contextmanager
def repeated_join(
    rows: DataFrame, hot: HotKeys, spread: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins the scan ``rows`` to a table like :func:`salted_join`.

    The rows are shuffled and sorted once and stay cached until the context exits, so joins
    evaluated inside it shuffle only the lookup table.
    """
    if is_small(rows):
        yield lambda table: salted_join(rows, table, hot, spread)
        return
    keys = [*hot.columns, "_salt"] if hot else list(hot.columns)
    num_partitions = tasks_for(
        rows.sparkSession, rows.count(), MATERIALIZED_ROWS_PER_TASK
    )
    salted = _add_salt(rows, hot, spread) if hot else rows
    cached = (
        salted.repartition(num_partitions, *keys).sortWithinPartitions(*keys).persist()
    )

    def join(table: DataFrame) -> DataFrame:
        replicated = _explode_salts(table, hot) if hot else table
        return cached.join(replicated.repartition(num_partitions, *keys), keys).drop(
            "_salt"
        )

    try:
        # Spark only knows the partitioning of a cache once it is materialized.
        cached.count()
        yield join
    finally:
        cached.unpersist()


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    spread: str,
    scan: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run a :func:`lookup`, salting any hot keys found in ``scan``, the source of ``rows``."""
    hot = find_hot_keys(scan, _normalize_join_keys(on))
    return (
        salted_join(rows, table, hot, spread, how)
        if hot
        else lookup(rows, table, on, how)
    )


def fact_lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    spread: str,
    how: str = "inner",
    scan: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup` on a large fact table, checking sizes first to avoid a costly shuffle.

    If neither side is known to be small, ``table`` is materialized to measure its size, so it should
    contain only the required columns. If it turns out to be small, the facts are not shuffled;
    otherwise their hot keys are salted by ``spread``. If the facts are expensive to compute, pass
    their source ``scan`` to measure that instead.
    """
    keys = _normalize_join_keys(on)
    scan = facts if scan is None else scan
    if is_small(scan) or is_small(table):
        return facts.join(table, keys, how)
    table = materialize(table)
    if is_small(table):
        return facts.join(table, keys, how)
    return salted_lookup(facts, table, keys, spread, scan, how)


def semi_join(rows: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``right``. Both sides may have hot keys."""
    return lookup(rows, right.select(on).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in ``right``. Both sides may have hot keys."""
    return lookup(rows, right.select(on).distinct(), on, "left_anti")


def flag_matching(
    rows: DataFrame, right: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's join key exists in ``right``."""
    right_keys = right.select(on).distinct().withColumn(flag_col, lit(True))
    return lookup(rows, right_keys, on, "left").withColumn(
        flag_col, isnotnull(flag_col)
    )

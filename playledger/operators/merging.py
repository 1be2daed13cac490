"""Upserts for tables that do not support ``MERGE``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from playledger.operators.joins import semi_join, anti_join
from playledger.operators.screening import split_join_candidates
from playledger.sources.store import Draft
from playledger.sources.table import Table


def merge_into(
    txn: Draft,
    table: Table,
    batch: DataFrame,
    key_cols: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``batch``, using ``merge_fn`` to combine existing and new rows for each of its keys.

    Rows with other keys bypass ``merge_fn``, and nearly all of them avoid shuffles too. Period
    partitions that the batch does not touch are neither read nor written, so a key's period must
    never change.
    """
    periods = table.periods_of(batch) if table.period else None
    candidates, non_candidates = split_join_candidates(
        txn.read(table, periods), batch, key_cols
    )
    merged = merge_fn(semi_join(candidates, batch, key_cols).unionByName(batch))
    if table.period:
        merged = table.gathered(merged)
    unchanged = anti_join(candidates, batch, key_cols).unionByName(non_candidates)
    txn.overwrite(table, unchanged.unionByName(merged), periods)

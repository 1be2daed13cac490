"""Compaction of the small parts (data directories) created by appends.

Only parts written since the last compaction are merged, so each row is compacted once over the
lifetime of the table.
"""

from collections import Counter

from playledger.sources.store import Draft, Part, Tables
from playledger.sources.table import Table


def _get_last_compaction(tables: Tables, table: Table) -> int:
    return tables.properties.get(f"compacted.{table.name}", -1)


def get_uncompacted_parts(tables: Tables, table: Table) -> list[Part]:
    """Return the parts written since the table was last compacted."""
    return [
        part
        for part in tables.parts(table)
        if part.version > _get_last_compaction(tables, table)
    ]


def is_fragmented(tables: Tables, table: Table, limit: int) -> bool:
    """Return whether any period partition has more than ``limit`` uncompacted parts."""
    parts_per_period = Counter(
        part.period for part in get_uncompacted_parts(tables, table)
    )
    return max(parts_per_period.values(), default=0) > limit


def compact(draft: Draft, table: Table) -> None:
    """Rewrite uncompacted parts as evenly sized files with non-overlapping sort key ranges."""
    last_compacted_version = _get_last_compaction(draft, table)
    rows = draft.read(table, after_version=last_compacted_version)
    if table.order:
        # The first column breaks ties, so that a hot key can span several files.
        rows = rows.repartitionByRange(*table.order, table.columns[0])
    else:
        rows = table.gathered(rows) if table.period else rows.hint("rebalance")
    draft.overwrite(table, rows, after_version=last_compacted_version)
    draft.properties[f"compacted.{table.name}"] = draft.version + 1

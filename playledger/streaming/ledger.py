"""Deduplication state that lets a stream count each play once, despite duplicates and late data."""

from dataclasses import replace

from pyspark.sql import DataFrame

from playledger.functions.names import PLAY_KEY, name_key_columns
from playledger.functions.utc import utc_year
from playledger.operators.joins import semi_join
from playledger.plans.star import read_near_batch
from playledger.sources.store import Draft
from playledger.sources.table import Table

SEEN_PLAYS = Table(
    "seen_plays",
    (
        "listener_id bigint NOT NULL",
        "played_uts bigint NOT NULL",
        "artist_key string NOT NULL",
        "track_key string NOT NULL",
    ),
    period=utc_year,
    order=("played_uts",),
)


def dedup_state_table(output_table: Table) -> Table:
    """Return the state table for an output table. Each has its own, as streams advance independently."""
    return replace(SEEN_PLAYS, name=f"{output_table.name}_seen")


def record_new_plays(draft: Draft, state_table: Table, staged: DataFrame) -> DataFrame:
    """Deduplicate the batch, then append and return the plays not yet in the state table."""
    plays = staged.withColumns(name_key_columns()).select(*PLAY_KEY)
    seen_plays = semi_join(
        read_near_batch(draft, state_table, plays), plays, ["listener_id", "played_uts"]
    )
    return draft.append(
        state_table, plays.distinct().join(seen_plays, PLAY_KEY, "left_anti")
    )

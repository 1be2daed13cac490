"""An optional aggregate table of play counts per listener, month and artist.

If the table exists, every play load increments it in the same commit. The counts therefore always
match a full recomputation, and a replayed batch, which inserts no plays, leaves them unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, year

from playledger.functions.utc import utc_month_start
from playledger.operators.joins import semi_join
from playledger.operators.merging import merge_into
from playledger.operators.screening import filter_join_candidates
from playledger.plans.star import (
    count_plays,
    read_resolved_plays,
    read_tracks_with_artists,
)
from playledger.sources.scratch import materialize
from playledger.sources.store import Draft, Tables
from playledger.sources.table import Table

MONTHLY_COUNTS = Table(
    "monthly_artist_plays",
    (
        "listener_id bigint NOT NULL",
        "month_start date NOT NULL",
        "artist_key string NOT NULL",
        "plays bigint NOT NULL",
    ),
    period=partial(year, "month_start"),
)

_MONTH_KEY = ["listener_id", "month_start"]
_KEY = [*_MONTH_KEY, "artist_key"]


def _count_monthly_plays(plays: DataFrame) -> DataFrame:
    return count_plays(plays.withColumn("month_start", utc_month_start()), *_KEY)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_KEY).agg(F.sum("plays").alias("plays"))


def rebuild_monthly_counts(txn: Draft) -> None:
    """Recompute the monthly counts from the fact table and overwrite them."""
    tracks = read_tracks_with_artists(txn).select("track_id", "artist_key")
    txn.overwrite(
        MONTHLY_COUNTS, _count_monthly_plays(read_resolved_plays(txn, tracks))
    )


def rebuild_monthly_counts_if_exists(txn: Draft) -> None:
    """Rebuild the counts table, if it exists, after a job has updated or deleted plays."""
    if txn.has(MONTHLY_COUNTS):
        rebuild_monthly_counts(txn)


def increment_monthly_counts(txn: Draft, new_plays: DataFrame) -> None:
    """Add distinct new plays to the counts table, if it exists. Only affected years are written."""
    if not txn.has(MONTHLY_COUNTS):
        return
    merge_into(
        txn,
        MONTHLY_COUNTS,
        materialize(_count_monthly_plays(new_plays)),
        _KEY,
        _sum_counts,
    )


def compare_monthly_top_artists(
    before: Tables, after: Tables, new_plays: DataFrame
) -> DataFrame:
    """Compare total plays and the top artist across two versions for each month with new plays."""
    months = new_plays.withColumn("month_start", utc_month_start()).select(*_MONTH_KEY)
    affected_months = materialize(months.distinct())

    def summarize(tables: Tables, suffix: str) -> DataFrame:
        totals = (
            filter_join_candidates(
                tables.read(MONTHLY_COUNTS), affected_months, _MONTH_KEY
            )
            .groupBy(*_MONTH_KEY)
            .agg(
                expr(f"sum(plays) AS plays_{suffix}"),
                expr(
                    f"min_by(artist_key, struct(-plays, artist_key)) AS leader_{suffix}"
                ),
            )
        )
        return semi_join(totals, affected_months, _MONTH_KEY)

    return (
        summarize(after, "after")
        .join(summarize(before, "before"), _MONTH_KEY, "left")
        .fillna({"plays_before": 0})
        .selectExpr(
            *_MONTH_KEY,
            "plays_before",
            "plays_after - plays_before AS plays_added",
            "leader_before",
            "leader_after",
        )
    )

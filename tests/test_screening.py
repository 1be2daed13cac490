"""Tests that existing rows unaffected by a batch are filtered out before shuffling."""

from datetime import date

import pytest

from playledger.functions.utc import SECONDS_PER_DAY, to_uts
from playledger.operators import screening
from playledger.plans.loading.monthly_counts import rebuild_monthly_counts
from playledger.plans.loading.staged import run_monthly_refresh
from playledger.plans.runs import begin_warehouse_transaction
from tests.support.builders import staged_row
from tests.support.results import rows
from tests.support.shuffles import recorded_shuffles, collect_shuffle_row_counts


@pytest.mark.parametrize(("blocks", "most"), [(screening.MAX_BLOCKS, 700), (1, 5000)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    strained_spark, monkeypatch, blocks, most
):
    monkeypatch.setattr(screening, "MAX_BLOCKS", blocks)
    existing_df = strained_spark.range(5000).selectExpr(
        "nullif(id div 2, 7) AS key", "id"
    )
    batch_df = strained_spark.range(0, 2500, 10).selectExpr("int(nullif(id, 0)) AS key")
    candidates_df, unmatched_df = screening.split_join_candidates(
        existing_df, batch_df, ["key"]
    )
    assert rows(candidates_df.union(unmatched_df)) == rows(existing_df)
    assert (
        unmatched_df.join(batch_df, "key").isEmpty() and candidates_df.count() <= most
    )


def test_monthly_refresh_avoids_full_shuffle_of_counts_and_plays(strained_spark, place):
    june = date(2026, 6, 1)
    uts = to_uts(june) + SECONDS_PER_DAY
    warehouse = place(
        dim_artist=[(1, "Ana")],
        dim_track=[(1, "Song", "", 1)],
        fact_play=[(n, n, uts, 1) for n in range(1, 1001)],
        staged_plays=[
            staged_row(n, name, uts=uts) for n, name in enumerate(["ANA", "Al"])
        ],
    )
    txn = begin_warehouse_transaction(strained_spark, warehouse)
    rebuild_monthly_counts(txn)
    txn.publish()
    with recorded_shuffles(strained_spark) as shuffle_sizes:
        months_df = run_monthly_refresh(strained_spark, warehouse, warehouse).rows
    assert rows(months_df) == [(1, june, 1, 1, "ana", "al")]
    assert max(shuffle_sizes + collect_shuffle_row_counts(months_df)) < 100

"""Tests for warehouse setup, import, rebuild, export and quality gates."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from playledger.plans.analytics.export import PLAY_DETAIL, run_play_export
from playledger.plans.loading.bootstrap import import_tables, run_import, run_set_up
from playledger.plans.loading.rebuild import run_rebuild
from playledger.plans.quality.gates import (
    run_integrity_gate,
    run_plays_gate,
    run_snapshot_gate,
)
from playledger.plans.runs import RunFailed, clone_warehouse
from playledger.sources.schemas import DIM_ARTIST, DIM_TRACK, WAREHOUSE_TABLES
from playledger.sources.store import Tables
from playledger.sources.table import SchemaMismatch
from tests.support.builders import NOON, artist_entry, staged_row, top_page
from tests.support.results import published, rows


def test_setup_creates_typed_tables_and_is_idempotent(spark, blank):
    warehouse = blank()
    assert [run_set_up(spark, warehouse).status for _ in range(2)] == [
        "published",
        "skipped",
    ]
    for table in WAREHOUSE_TABLES:
        assert dict(Tables(spark, warehouse).read(table).dtypes) == table.types


def test_import_copies_all_rows_and_rejects_non_empty_target(spark, awkward, blank):
    warehouse = blank()
    run_import(spark, awkward, warehouse)
    with pytest.raises(ValueError, match="already holds rows"):
        run_import(spark, awkward, warehouse)
    for table in WAREHOUSE_TABLES:
        assert published(spark, warehouse, table) == published(spark, awkward, table)


@pytest.mark.parametrize("column", ["artist_id", "genre"])
def test_schema_mismatch_in_one_table_aborts_entire_import(
    spark, awkward, blank, column
):
    source = Tables(spark, awkward)
    warehouse = blank()
    invalid_tracks_df = source.read(DIM_TRACK).withColumn(column, lit("text"))
    with pytest.raises(SchemaMismatch, match=column):
        import_tables(
            spark,
            {DIM_ARTIST: source.read(DIM_ARTIST), DIM_TRACK: invalid_tracks_df},
            warehouse,
        )
    assert not Tables(spark, warehouse).has(DIM_ARTIST)


def test_rebuild_restores_warehouse_integrity(spark, awkward, blank):
    warehouse = clone_warehouse(spark, awkward)
    with pytest.raises(RunFailed):
        run_integrity_gate(spark, warehouse)
    report = run_rebuild(spark, awkward, blank(), warehouse, as_of=datetime(2026, 7, 1))
    assert set(report.failures) == {"plays.future_play", "snapshots.top_rows_mismatch"}
    assert run_integrity_gate(spark, warehouse).status == "done"
    assert all(published(spark, warehouse, table) for table in WAREHOUSE_TABLES)


def test_export_partitions_by_year_and_overwrites_previous_export(
    spark, awkward, place, blank
):
    output = blank()
    run_play_export(spark, awkward, output)
    run_play_export(spark, place(fact_play=[(1, 1, NOON), (2, 1, 0)]), output)
    assert published(spark, output, PLAY_DETAIL, "play_id", "play_year") == [
        (1, 2026),
        (2, 1970),
    ]
    assert rows(Tables(spark, output).read(PLAY_DETAIL, [1970]), "play_id") == [(2,)]


def test_plays_gate_reports_all_failed_checks_in_one_error(spark, place):
    location = place(
        staged_plays=[
            staged_row(1, "Ana", uts=5),
            staged_row(1, "Ana", uts=5),
            staged_row(2, "Ana"),
        ],
        dim_artist=[(1, "Ana"), (2, "ANA"), (3, "ana")],
        fact_play=[(1, 1, NOON, None, 1)],
    )
    with pytest.raises(RunFailed) as exc_info:
        run_plays_gate(spark, location, location, as_of=datetime(2026, 1, 1))
    assert str(exc_info.value) == (
        "failed checks: staged_missing = 2; null_reference = 1; future_play = 1; "
        "artist_case_duplicate = 1"
    )


def test_snapshot_gate_counts_both_missing_and_extra_rows(spark, place):
    location = place(
        top_pages=[top_page([artist_entry("Ana")]), top_page([], listener=2)],
        fact_top=[(1, 2, date(2026, 6, 28), "short_term", "artist", 1, None, 1)],
    )
    with pytest.raises(RunFailed) as exc_info:
        run_snapshot_gate(spark, location, location)
    assert exc_info.value.failures == {"top_rows_mismatch": 2}


def test_gates_pass_on_empty_tables(spark, empty):
    assert run_plays_gate(spark, empty, empty).status == "done"
    assert run_snapshot_gate(spark, empty, empty).status == "done"

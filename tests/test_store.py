"""Tests for atomic multi-table publishing and scratch storage."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playledger.operators.compaction import compact, is_fragmented
from playledger.operators.merging import merge_into
from playledger.sources import scratch
from playledger.sources.schemas import DIM_ARTIST
from playledger.sources.store import Draft, MissingTable, PublishConflict, Tables
from playledger.sources.table import SchemaMismatch, Table
from tests.support.builders import files_under
from tests.support.results import published, rows

UNPARTITIONED_TABLE = Table("notes", ("year int NOT NULL", "note string"))
PARTITIONED_TABLE = Table(
    "diary", UNPARTITIONED_TABLE.fields, period=partial(col, "year"), order=("note",)
)


@pytest.fixture
def notes(spark):
    def build_df(*values: tuple):
        values_sql = ", ".join(map(repr, values)).replace("None", "NULL")
        return spark.sql(
            f"SELECT int(col1) AS year, string(col2) AS note FROM VALUES {values_sql}"
        )

    return build_df


def test_writes_become_visible_atomically_on_publish(spark, blank, notes):
    location = blank()
    txn = Draft(spark, location)
    txn.append(UNPARTITIONED_TABLE, notes((2025, "a")))
    txn.append(PARTITIONED_TABLE, txn.read(UNPARTITIONED_TABLE))
    with pytest.raises(MissingTable):
        Tables(spark, location).read(UNPARTITIONED_TABLE)
    txn.publish()
    assert (
        published(spark, location, UNPARTITIONED_TABLE)
        == published(spark, location, PARTITIONED_TABLE)
        == [(2025, "a")]
    )


def test_overwrite_preserves_reader_snapshot_and_existing_files(spark, place):
    location = place(dim_artist=[(1, "Ana")])
    reader = Tables(spark, location)
    files_before = files_under(location)
    txn = Draft(spark, location)
    txn.overwrite(DIM_ARTIST, txn.read(DIM_ARTIST).withColumn("artist_name", lit("Bo")))
    txn.publish()
    assert rows(reader.read(DIM_ARTIST), "artist_name") == [("Ana",)]
    assert published(spark, location, DIM_ARTIST, "artist_name") == [("Bo",)]
    assert files_before < files_under(location)


def test_second_concurrent_publish_raises_conflict(spark, blank, notes):
    location = blank()
    first_txn = Draft(spark, location)
    second_txn = Draft(spark, location)
    first_txn.append(UNPARTITIONED_TABLE, notes((2025, "faster")))
    second_txn.append(UNPARTITIONED_TABLE, notes((2025, "slower")))
    first_txn.publish()
    with pytest.raises(PublishConflict):
        second_txn.publish()
    assert published(spark, location, UNPARTITIONED_TABLE, "note") == [("faster",)]


def test_append_rejects_schema_violations(spark, blank, notes):
    txn = Draft(spark, blank())
    with pytest.raises(
        SchemaMismatch, match="year must be int, but is string; note must be"
    ):
        txn.append(UNPARTITIONED_TABLE, spark.sql("SELECT '2025' AS year"))
    with pytest.raises(Exception, match="notes.year admits no null"):
        txn.append(UNPARTITIONED_TABLE, notes((None, "a")))
    assert not txn.has(UNPARTITIONED_TABLE)


def test_merge_rewrites_only_affected_partitions(spark, blank, notes):
    def get_max_note_per_year(df):
        return df.groupBy("year").agg(F.max("note").alias("note"))

    txn = Draft(spark, blank())
    txn.append(PARTITIONED_TABLE, notes((2024, "a"), (2025, "b")))
    untouched_part, _ = txn.parts(PARTITIONED_TABLE)
    merge_into(
        txn,
        PARTITIONED_TABLE,
        notes((2025, "c"), (2026, "d")),
        ["year"],
        get_max_note_per_year,
    )
    assert rows(txn.read(PARTITIONED_TABLE)) == [(2024, "a"), (2025, "c"), (2026, "d")]
    assert untouched_part in txn.parts(PARTITIONED_TABLE)
    assert all(
        "period=2025" in path
        for path in txn.read(PARTITIONED_TABLE, [2025]).inputFiles()
    )


def test_compaction_merges_each_folder_once(spark, blank, notes):
    txn = Draft(spark, blank())
    for texts in ("abc", "def"):
        for text in texts:
            txn.append(PARTITIONED_TABLE, notes((2025, text)))
            txn.publish()
        assert is_fragmented(txn, PARTITIONED_TABLE, limit=2)
        compact(txn, PARTITIONED_TABLE)
        txn.publish()
        assert not is_fragmented(txn, PARTITIONED_TABLE, limit=0)
    assert [part.version for part in txn.parts(PARTITIONED_TABLE)] == [4, 8]
    assert rows(txn.read(PARTITIONED_TABLE), "note") == [(text,) for text in "abcdef"]


def test_scratch_uses_checkpoint_dir_and_cleanup_keeps_unrelated_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unrelated_file = tmp_path / "another-application"
    unrelated_file.touch()
    (scratch_file,) = scratch.materialize(session.range(3).coalesce(1)).inputFiles()
    assert Path(scratch_file.removeprefix("file://")).is_relative_to(tmp_path)
    scratch.discard_scratch(session)
    assert files_under(tmp_path) == {unrelated_file}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")

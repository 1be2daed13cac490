"""Data quality checks that pass only with zero violations.

A gate is a single query with one row per check, so all checks run before the gate fails and one
error reports every failed check. Checks on the same table share a scan.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from playledger.functions.utc import (
    resolve_report_time,
    to_uts,
    utc_date,
    utc_hour,
    utc_now,
)
from playledger.operators.joins import fact_lookup, semi_join
from playledger.operators.screening import filter_join_candidates
from playledger.plans.admission import drop_quarantined
from playledger.plans.runs import RunReport, job
from playledger.plans.star import (
    count_plays,
    read_keyed_artists,
    read_keyed_tracks,
    read_near_batch,
)
from playledger.sources.pages import decode_top_pages
from playledger.sources.schemas import (
    DIM_ARTIST,
    DIM_TIME,
    DIM_TRACK,
    FACT_PLAY,
    FACT_TOP,
    STAGED_PLAYS,
    TOP_PAGES,
    TOP_SLOT_KEY,
    TRACK_LIBRARY,
)
from playledger.sources.scratch import materialize
from playledger.sources.store import Tables

NO_ITEM = "(item_kind = 'track' AND track_id IS NULL OR item_kind = 'artist' AND artist_id IS NULL)"


def _count_violations(rows: DataFrame, **conditions: str) -> DataFrame:
    """Count the rows matching each condition, returning one row with a column per check.

    The filter lets Parquet statistics skip row groups with no violations.
    """
    violating_rows = rows.where(
        " OR ".join(f"({condition})" for condition in conditions.values())
    )
    counts = (
        f"count_if({condition}) AS {name}" for name, condition in conditions.items()
    )
    return violating_rows.selectExpr(*counts)


def _count_duplicate_keys(
    rows: DataFrame, key_cols: list[str], check_name: str
) -> DataFrame:
    """Return one row with the number of keys that occur more than once."""
    return _count_violations(
        rows.groupBy(*key_cols).count(), **{check_name: "count > 1"}
    )


def _build_check_results(*violation_counts: DataFrame) -> DataFrame:
    unpivoted = (
        df.unpivot([], df.columns, "check_name", "violations")
        for df in violation_counts
    )
    return reduce(DataFrame.unionByName, unpivoted).selectExpr(
        "*", "violations = 0 AS passed"
    )


def check_case_duplicates(tables: Tables) -> DataFrame:
    """Check for case-insensitive duplicates among artists and among each artist's tracks."""
    return _build_check_results(
        _count_duplicate_keys(
            read_keyed_artists(tables), ["artist_key"], "artist_case_duplicate"
        ),
        _count_duplicate_keys(
            read_keyed_tracks(tables),
            ["artist_id", "track_key"],
            "track_case_duplicate",
        ),
    )


def count_missing_plays(tables: Tables, cleaned_plays: DataFrame) -> DataFrame:
    """Count the cleaned ``plays`` for each listener and timestamp missing from the fact table.

    Quarantined plays are excluded.
    """
    join_key = ["listener_id", "played_uts"]
    expected = drop_quarantined(tables, cleaned_plays)
    candidates = filter_join_candidates(
        read_near_batch(tables, FACT_PLAY, expected), expected, join_key
    )
    loaded_keys = semi_join(candidates, expected, join_key).select(*join_key).distinct()
    return count_plays(expected, *join_key).join(loaded_keys, join_key, "left_anti")


def play_checks(
    tables: Tables, cleaned_plays: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Build the post-load checks for plays.

    They verify that all cleaned plays were loaded, no play has a null foreign key or a timestamp
    after ``as_of`` (now if None), and no name has case-insensitive duplicates.
    """
    missing_plays = count_missing_plays(tables, cleaned_plays)
    return _build_check_results(
        missing_plays.selectExpr("coalesce(sum(plays), 0) AS staged_missing"),
        _count_violations(
            tables.read(FACT_PLAY),
            null_reference="track_id IS NULL OR time_id IS NULL",
            future_play=f"played_uts > {to_uts(as_of or utc_now())}",
        ),
    ).union(check_case_duplicates(tables))


def snapshot_checks(tables: Tables, page_index: DataFrame) -> DataFrame:
    """Build the post-load checks for the weekly job.

    They verify that each day's snapshot has the same row count as its latest collection run, no
    slot is missing its item id, and no name has case-insensitive duplicates.
    """
    snapshot_key = ["listener_id", "snapshot_date"]
    slots = tables.read(FACT_TOP)
    expected_counts = materialize(
        page_index.withColumnRenamed("collected_on", "snapshot_date")
        .groupBy(*snapshot_key, "run_at")
        .agg(expr("coalesce(sum(item_count), 0) AS elements"))
        .groupBy(*snapshot_key)
        .agg(max_by("elements", "run_at").alias("elements"))
    )
    recent_slots = slots.where(
        col("snapshot_date") >= expected_counts.agg(F.min("snapshot_date")).scalar()
    )
    mismatch = expected_counts.join(
        recent_slots.groupBy(*snapshot_key).count(), snapshot_key, "left"
    ).selectExpr(
        "coalesce(sum(abs(elements - coalesce(count, 0))), 0) AS top_rows_mismatch"
    )
    return _build_check_results(
        mismatch, _count_violations(slots, null_reference=NO_ITEM)
    ).union(check_case_duplicates(tables))


def _flag_dangling_references(
    rows: DataFrame, salt_col: str, **dimensions: DataFrame
) -> DataFrame:
    """Add ``dangling_<column>`` per foreign key, true if it is non-null but not in its dimension."""
    flagged = rows
    for column, dimension in dimensions.items():
        ids = dimension.selectExpr(column, "true AS stored")
        is_dangling = expr(f"{column} IS NOT NULL AND stored IS NULL")
        joined = fact_lookup(flagged, ids, column, salt_col, "left", scan=rows)
        flagged = joined.withColumn(f"dangling_{column}", is_dangling).drop("stored")
    return flagged


def integrity_checks(tables: Tables) -> DataFrame:
    """Check the unique and foreign key constraints that file storage does not enforce."""
    artists = tables.read(DIM_ARTIST)
    tracks = tables.read(DIM_TRACK)
    plays, slots, library = (
        tables.read(table) for table in (FACT_PLAY, FACT_TOP, TRACK_LIBRARY)
    )
    plays_with_time = (
        _flag_dangling_references(plays, "play_id", track_id=tracks)
        .join(tables.read(DIM_TIME), "time_id", "left")
        .withColumns({"played_on": utc_date(), "played_hour": utc_hour()})
    )
    play_key = ["listener_id", "played_uts", "track_id"]
    return _build_check_results(
        _count_duplicate_keys(
            plays.where("track_id IS NOT NULL"), play_key, "play_key_repeated"
        ),
        _count_duplicate_keys(slots, TOP_SLOT_KEY, "top_slot_repeated"),
        _count_violations(
            plays_with_time,
            play_track_orphan="dangling_track_id",
            play_time_orphan="time_id IS NOT NULL AND cal_date IS NULL",
            play_time_mismatch="cal_date != played_on OR cal_hour != played_hour",
        ),
        _count_violations(
            _flag_dangling_references(
                slots, "top_id", track_id=tracks, artist_id=artists
            ),
            top_track_orphan="dangling_track_id",
            top_artist_orphan="dangling_artist_id",
            top_wrong_kind="""item_kind = 'artist' AND track_id IS NOT NULL
                           OR item_kind = 'track' AND artist_id IS NOT NULL""",
        ),
        _count_violations(
            _flag_dangling_references(tracks, "track_id", artist_id=artists),
            track_artist_orphan="dangling_artist_id",
        ),
        _count_violations(
            _flag_dangling_references(library, "listener_id", track_id=tracks),
            library_track_orphan="dangling_track_id",
        ),
    )


def failed_checks(check_results: DataFrame) -> dict[str, int]:
    """Evaluate a gate and return the violation count of each failed check."""
    return {
        row.check_name: row.violations
        for row in check_results.collect()
        if not row.passed
    }


def plays_quality_gate(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the five daily check results for the current staged plays and warehouse."""
    tables = Tables(spark, location)
    return play_checks(tables, tables.read(STAGED_PLAYS), resolve_report_time(as_of))


def snapshot_quality_gate(spark: SparkSession, location: str) -> DataFrame:
    """Return the four weekly check results for the current raw top lists and warehouse."""
    tables = Tables(spark, location)
    return snapshot_checks(tables, decode_top_pages(tables.read(TOP_PAGES)))


def warehouse_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Run ten checks for duplicate keys, dangling references, and time or item kind mismatches."""
    return integrity_checks(Tables(spark, location))


def _enforce_checks(check_results: DataFrame) -> RunReport:
    report = RunReport.of_reading(check_results, failures=failed_checks(check_results))
    report.raise_if_failed()
    return report


@job
def run_plays_gate(
    spark: SparkSession, staged: str, warehouse: str, as_of: datetime | None = None
) -> RunReport:
    """Run the daily checks, raising ``RunFailed`` with per-check violation counts on failure."""
    plays = Tables(spark, staged).read(STAGED_PLAYS)
    return _enforce_checks(play_checks(Tables(spark, warehouse), plays, as_of))


@job
def run_snapshot_gate(spark: SparkSession, raw: str, warehouse: str) -> RunReport:
    """Run the weekly checks, raising ``RunFailed`` with per-check violation counts on failure."""
    pages = decode_top_pages(Tables(spark, raw).read(TOP_PAGES))
    return _enforce_checks(snapshot_checks(Tables(spark, warehouse), pages))


@job
def run_integrity_gate(spark: SparkSession, warehouse: str) -> RunReport:
    """Run the integrity checks, raising ``RunFailed`` with per-check violation counts on failure."""
    return _enforce_checks(integrity_checks(Tables(spark, warehouse)))

"""Export the star schema as a denormalized table of plays that can be queried without joins."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.functions.utc import utc_time, utc_year
from playledger.operators.joins import fact_lookup, lookup
from playledger.plans.runs import RunReport, job
from playledger.plans.star import read_saved_library_rows
from playledger.sources.schemas import DIM_ARTIST, DIM_TIME, DIM_TRACK, FACT_PLAY
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Draft, Tables
from playledger.sources.table import Table

PLAY_DETAIL = Table(
    "play_detail",
    (
        "play_id bigint NOT NULL",
        "listener_id bigint NOT NULL",
        "played_at timestamp_ntz NOT NULL",
        "play_year int NOT NULL",
        "track_name string",
        "album string",
        "artist_name string",
        "cal_hour int",
        "cal_weekday int",
        "in_library boolean NOT NULL",
    ),
    period=partial(col, "play_year"),
)


@job
def run_play_export(spark: SparkSession, warehouse: str, output: str) -> RunReport:
    """Overwrite the export with one row per fact row, partitioned by year.

    No play is dropped: columns from a missing track, artist or time dimension row are null.
    """
    tables = Tables(spark, warehouse)
    facts = tables.read(FACT_PLAY)
    join_keys = ["listener_id", "track_id"]
    saved_tracks = (
        read_saved_library_rows(tables).select(*join_keys, "in_library").distinct()
    )
    track_details = lookup(
        tables.read(DIM_TRACK), tables.read(DIM_ARTIST), "artist_id", "left"
    ).select("track_id", "track_name", "album", "artist_name")
    plays = fact_lookup(facts, saved_tracks, join_keys, spread="play_id", how="left")
    plays = fact_lookup(
        plays, track_details, "track_id", spread="play_id", how="left", scan=facts
    )
    plays = plays.join(tables.read(DIM_TIME), "time_id", "left").fillna(
        {"in_library": False}
    )

    txn = Draft(spark, output)
    txn.overwrite(
        PLAY_DETAIL,
        plays.withColumns({"played_at": utc_time(), "play_year": utc_year()}),
    )
    txn.publish()
    return RunReport(txn.read(PLAY_DETAIL))


def play_detail_export(spark: SparkSession, location: str) -> DataFrame:
    """Export the denormalized plays table to a scratch folder and read it back."""
    return run_play_export(spark, location, scratch_folder(spark, "export")).rows

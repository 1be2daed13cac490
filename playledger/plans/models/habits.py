"""Listening habits: clusters of listeners who are active at similar hours of the day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playledger.functions.utc import utc_hour
from playledger.operators.kmeans import kmeans
from playledger.plans.runs import RunReport, job
from playledger.sources.schemas import FACT_PLAY
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Draft, Tables
from playledger.sources.table import Table

NUM_HABITS = 4
HOURS = 24
# K-means has converged when at most this fraction of listeners would change cluster.
TOLERANCE = 0.01

HABIT_PROFILES = Table(
    "habit_profiles",
    (
        "habit int NOT NULL",
        "listeners bigint NOT NULL",
        "hour_shares array<double> NOT NULL",
    ),
)


def _build_hourly_profiles(plays: DataFrame) -> DataFrame:
    """Compute each listener's play count, hourly shares (``point``) and peak daypart (``cluster``)."""
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in range(HOURS))
    daypart_hours = HOURS // NUM_HABITS
    daypart_counts_sql = ", ".join(
        f"count_if(hour div {daypart_hours} = {part})" for part in range(NUM_HABITS)
    )
    return (
        plays.withColumn("hour", utc_hour())
        .groupBy("listener_id")
        .agg(
            expr("count(*) AS plays"),
            expr(f"array({hourly_counts_sql}) AS hours"),
            expr(f"array({daypart_counts_sql}) AS parts"),
        )
        .selectExpr(
            "listener_id",
            "plays",
            "transform(hours, n -> n / plays) AS point",
            "int(array_position(parts, array_max(parts))) - 1 AS cluster",
        )
    )


@job
def run_habit_clustering(spark: SparkSession, warehouse: str, output: str) -> RunReport:
    """Cluster listeners by share of plays per UTC hour and write each cluster's centroid and size.

    Listeners are weighted equally regardless of play count. The report's rows give each listener's
    ``habit`` and the squared ``distance`` to its centroid.
    """
    profiles = materialize(
        _build_hourly_profiles(Tables(spark, warehouse).read(FACT_PLAY))
    )
    assignments = kmeans(profiles, NUM_HABITS, HOURS, TOLERANCE).withColumnRenamed(
        "cluster", "habit"
    )
    centroid_sql = ", ".join(f"avg(point[{hour}])" for hour in range(HOURS))
    txn = Draft(spark, output)
    txn.overwrite(
        HABIT_PROFILES,
        assignments.groupBy("habit").agg(
            expr("count(*) AS listeners"), expr(f"array({centroid_sql}) AS hour_shares")
        ),
    )
    txn.publish()
    return RunReport(assignments.select("listener_id", "plays", "habit", "distance"))


def listening_habit_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Assign each listener to one of four habit clusters."""
    return run_habit_clustering(spark, location, scratch_folder(spark, "habits")).rows

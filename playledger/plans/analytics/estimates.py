"""Approximate aggregations using mergeable sketches, where exact ones would shuffle every play."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from playledger.functions.names import name_key
from playledger.functions.utc import SECONDS_PER_DAY, utc_month_start, utc_year
from playledger.operators.sequences import consecutive_pairs
from playledger.plans.runs import RunReport, job
from playledger.plans.star import read_resolved_plays
from playledger.sources.schemas import FACT_PLAY, STAGED_PLAYS
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Draft, Tables
from playledger.sources.table import Table

MONTHLY_VARIETY = Table(
    "monthly_variety",
    (
        "month_start date NOT NULL",
        "plays bigint NOT NULL",
        "listeners binary",
        "artists binary",
        "tracks binary",
    ),
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# A frequent-items sketch with n counters has an error below 3.5 / n of the row count, which here
# is 7% of the share threshold.
COUNTERS_PER_HEAVY_ARTIST = 50
# Per-task sketches are first merged into this many groups, so no single task receives them all.
MERGE_GROUPS = 256
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_SKETCH_COLUMNS = {
    "listeners": "listener_id",
    "artists": "artist_id",
    "tracks": "track_id",
}


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Roll up plays and estimated distinct listeners, artists and tracks by month and year."""
    periods_sql = """
        stack(2, 'month', left(string(month_start), 7), 'year', left(string(month_start), 4))
        AS (grain, period)
    """
    return (
        summaries.selectExpr("*", periods_sql)
        .groupBy("grain", "period")
        .agg(
            F.sum("plays").alias("plays"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _SKETCH_COLUMNS
            ),
        )
    )


@job
def run_variety_summaries(
    spark: SparkSession, warehouse: str, output: str
) -> RunReport:
    """Write one row of HyperLogLog sketches per month, which can be merged for longer periods."""
    summaries = (
        read_resolved_plays(Tables(spark, warehouse))
        .groupBy(utc_month_start().alias("month_start"))
        .agg(
            count("*").alias("plays"),
            *(
                hll_sketch_agg(id_col, SKETCH_BITS).alias(name)
                for name, id_col in _SKETCH_COLUMNS.items()
            ),
        )
    )
    txn = Draft(spark, output)
    txn.overwrite(MONTHLY_VARIETY, summaries)
    txn.publish()
    return RunReport(estimate_distinct_counts(txn.read(MONTHLY_VARIETY)))


def approx_listening_variety(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct listeners, artists and tracks per month and year."""
    return run_variety_summaries(
        spark, location, scratch_folder(spark, "summaries")
    ).rows


def approx_heavy_artists(
    spark: SparkSession, location: str, min_share: float = 0.005
) -> DataFrame:
    """Return artists with at least ``min_share`` of the staged rows, with estimated counts.

    Finds a batch's hot keys before loading, in a single pass with fixed memory. The threshold is
    10% below ``min_share`` to allow for sketch error.
    """
    num_counters = round(COUNTERS_PER_HEAVY_ARTIST / min_share)
    sketches = (
        Tables(spark, location)
        .read(STAGED_PLAYS)
        .withColumns({"key": name_key("artist_name"), "task": spark_partition_id()})
        .groupBy(col("task") % MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(key, {num_counters}) AS sketch"),
            count("*").alias("n"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant yields no groups on empty input.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("n").alias("total_rows"),
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {round(2 / min_share)})) AS (artist_key, plays)"
    return merged.selectExpr(top_k_sql, "total_rows").where(
        f"plays >= {0.9 * min_share} * total_rows"
    )


def approx_play_gap_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate quantiles of the gaps between a listener's plays, by year of the later play."""
    plays = Tables(spark, location).read(FACT_PLAY)
    play_times = plays.select("listener_id", "played_uts").distinct()
    times_with_week = play_times.withColumn(
        "week", expr(f"played_uts div {7 * SECONDS_PER_DAY}")
    )
    return (
        consecutive_pairs(times_with_week, "listener_id", ["week"], "played_uts")
        .withColumn("gap", expr("later - earlier"))
        .groupBy(utc_year("later").alias("play_year"))
        .agg(
            count("*").alias("gaps"),
            F.max("gap").alias("max_gap"),
            percentile_approx("gap", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        )
        .selectExpr(
            "play_year", "gaps", "max_gap", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )

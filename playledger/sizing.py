"""DataFrame size estimation and partition sizing without triggering execution."""

import math

from pyspark.sql import DataFrame, SparkSession

# Spark assigns at least 4 MB per scan task, so inputs below this size per core leave cores idle.
_BYTES_PER_CORE = 8 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input files and far too high after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def parallelism(df: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def tasks_for(spark: SparkSession, total: int, max_per_task: int) -> int:
    """Return the task count for ``total`` units at ``max_per_task`` each, at least one per core."""
    return max(math.ceil(total / max_per_task), spark.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small, compute-heavy input across all cores by a high-cardinality ``key``.

    Large inputs are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if estimated_bytes(df) < cores * _BYTES_PER_CORE
        else df
    )

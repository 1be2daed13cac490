"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, and jobs never modify the session they receive.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, short tasks otherwise spend most of their time zeroing 64 MB memory pages and
# recompiling each stage under the session's isolated class loader.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def is_local(master: str) -> bool:
    """Return whether the master URL selects local mode (a single JVM)."""
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("playledger").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle.

    Results are returned in input order. All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

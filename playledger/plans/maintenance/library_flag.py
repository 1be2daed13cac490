"""Flag migration: convert the library flag from a nullable boolean to true or false.

When null means "never set", ``NOT in_library`` silently misses most unsaved tracks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playledger.plans.runs import RunReport, job, clone_warehouse
from playledger.sources.schemas import TRACK_LIBRARY
from playledger.sources.store import Draft


@job
def run_flag_migration(spark: SparkSession, warehouse: str) -> RunReport:
    """Backfill null flags with false, and make false the default for all later writes.

    The report's rows give each listener's flag counts after the write and number of changed rows.
    """
    txn = Draft(spark, warehouse)
    before = txn.read(TRACK_LIBRARY)
    txn.set_defaults(TRACK_LIBRARY, {"in_library": False})
    txn.overwrite(TRACK_LIBRARY, before)
    txn.publish()

    changed_counts = before.groupBy("listener_id").agg(
        expr("count_if(in_library IS NULL) AS changed")
    )
    return RunReport(
        txn.read(TRACK_LIBRARY)
        .groupBy("listener_id")
        .agg(
            expr("count_if(in_library) AS saved"),
            expr("count_if(NOT in_library) AS not_saved"),
            expr("count_if(in_library IS NULL) AS still_null"),
        )
        .join(changed_counts, "listener_id")
    )


def library_flag_migration(spark: SparkSession, location: str) -> DataFrame:
    """Migrate a copy of the warehouse and return each listener's flag counts."""
    return run_flag_migration(spark, clone_warehouse(spark, location)).rows

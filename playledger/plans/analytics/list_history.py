"""Changes in the computed top lists between snapshots.

A list's snapshot dates are those on which it has at least one row, so a missed week does not count
as a change. An item that is listed twice takes its best position.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from playledger.operators.joins import lookup
from playledger.operators.sequences import compare_snapshots
from playledger.plans.star import read_snapshot_items
from playledger.sources.schemas import TOP_LIST_KEY
from playledger.sources.store import Tables

_SNAPSHOT_KEY = [*TOP_LIST_KEY, "snapshot_date"]


def top_list_evolution(spark: SparkSession, location: str) -> DataFrame:
    """Classify each item as new, dropped, up, down or same relative to the previous snapshot."""
    entries = read_snapshot_items(Tables(spark, location))
    return compare_snapshots(
        members=entries.where("item_id IS NOT NULL"),
        editions=entries.select(*_SNAPSHOT_KEY).distinct(),
        series=TOP_LIST_KEY,
        edition="snapshot_date",
        member=["item_id"],
        value="list_pos",
    ).selectExpr(
        *_SNAPSHOT_KEY,
        "item_id",
        "previous_edition AS previous_date",
        "current AS list_pos",
        "previous AS previous_pos",
        "previous - current AS change",
        """CASE WHEN previous IS NULL THEN 'new' WHEN current IS NULL THEN 'dropped'
                WHEN current < previous THEN 'up' WHEN current > previous THEN 'down'
                ELSE 'same' END AS movement""",
    )


def top_list_tenure(spark: SparkSession, location: str) -> DataFrame:
    """Return the dates, length and best position of each streak of an artist or track in a list."""
    entries = read_snapshot_items(Tables(spark, location))
    item_key = [*TOP_LIST_KEY, "item_id"]
    newest_first = desc("snapshot_date")
    snapshots = (
        entries.select(*_SNAPSHOT_KEY)
        .distinct()
        .withColumn(
            "age",
            row_number().over(Window.partitionBy(*TOP_LIST_KEY).orderBy(newest_first)),
        )
    )
    # Gaps and islands: the number of later snapshots without the item is constant within a streak.
    absences = col("age") - row_number().over(
        Window.partitionBy(*item_key).orderBy(newest_first)
    )
    return (
        lookup(entries.where("item_id IS NOT NULL"), snapshots, _SNAPSHOT_KEY)
        .groupBy(*item_key, "snapshot_date", "age")
        .agg(F.min("list_pos").alias("list_pos"))
        .withColumn("absences", absences)
        .groupBy(*item_key, "absences")
        .agg(
            expr("min(snapshot_date) AS first_date"),
            expr("max(snapshot_date) AS last_date"),
            expr("count(*) AS snapshots"),
            expr("min(list_pos) AS best_pos"),
            expr("min(age) = 1 AS ongoing"),
        )
        .drop("absences")
    )

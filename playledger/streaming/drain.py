"""Stream files from a landing directory, committing one version per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright

from playledger.operators.compaction import compact, is_fragmented
from playledger.operators.joins import anti_join
from playledger.plans.runs import Audit, audit_and_publish
from playledger.sources.store import Draft, Tables
from playledger.sources.table import Table

# Compact a table once batches have added more than this many directories to a partition.
MAX_LOOSE_FOLDERS = 32
LISTENER_SHARDS = 1024
# Blocks of 2^8 consecutive listener IDs share a shard, so small datasets have few partitions.
_RUN_BITS = 8
# Process a backlog in batches of this many bytes per core, so a restart repeats only one batch.
BATCH_BYTES_PER_CORE = 512 * 2**20


def listener_shard() -> Column:
    """Return the partition expression for per-listener tables. Batches rewrite only affected shards."""
    return pmod(shiftright("listener_id", _RUN_BITS), lit(LISTENER_SHARDS))


def run_available_now(
    spark: SparkSession,
    landing: str,
    source: Table,
    output: str,
    tables: Sequence[Table],
    apply_batch: Callable[[Draft, DataFrame], None],
    files_per_batch: int | None = None,
    audit: Audit | None = None,
) -> Tables:
    """Process all ``source`` files that have arrived since the last call, then stop.

    ``apply_batch`` writes each micro-batch to a transaction at ``output``. ``tables`` are the tables
    the stream owns; the checkpoint is named after the first. The transaction commits before Spark
    marks the batch complete, so a failure in between replays the batch without data loss. Returns
    a snapshot of the tables after the run.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        draft = Draft(batch_df.sparkSession, output)
        apply_batch(draft, batch_df)
        for table in tables:
            if is_fragmented(draft, table, MAX_LOOSE_FOLDERS):
                compact(draft, table)
        audit_and_publish(draft, audit)

    setup_txn = Draft(spark, output)
    if not all(map(setup_txn.has, tables)):
        setup_txn.create(*tables)
        setup_txn.publish()

    reader = spark.readStream.schema(source.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # Use a glob pattern so that the source can be either a single file or a directory.
    query = (
        reader.parquet(f"{landing}/{{{source.name}.parquet}}")
        .writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", f"{output}/_checkpoints/{tables[0].name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return Tables(spark, output)


def append_rejects(draft: Draft, table: Table, rejects: DataFrame) -> None:
    """Append the rejected pages that are not already in the table."""
    draft.append(table, anti_join(rejects, draft.read(table), "object_key"))

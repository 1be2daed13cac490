"""Intermediate results written to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from playledger.session import is_local
from playledger.sources.files import Folder

# This process keeps all its scratch data in one subdirectory of the scratch root.
_PROCESS_FOLDER = f"playledger-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It gets a new folder, which is removed at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="playledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the scratch root."""
    return f"{_get_scratch_root(spark)}/{_PROCESS_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def discard_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories, invalidating any DataFrames that read them."""
    scratch_root = Folder(spark, _get_scratch_root(spark))
    scratch_root.file_system.delete(scratch_root.path(_PROCESS_FOLDER), True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    Downstream steps get column pruning and accurate size statistics for broadcast join decisions.
    """
    path = scratch_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of an iterative job with a reliable checkpoint."""
    spark = df.sparkSession
    scratch_root = _get_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_root)
    return df.checkpoint()

"""Distributed listing and reading of large numbers of small files.

Spark's built-in readers collect every file name on the driver. Here each level of the directory
tree is a DataFrame, from which executors list the next level.
"""

from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from playledger.sizing import tasks_for
from playledger.sources.scratch import materialize

FOLDERS_PER_TASK = 10_000
BYTES_PER_TASK = 128 * 2**20
# Estimated cost of opening a file, expressed in bytes read.
_OPEN_COST_BYTES = 16 * 2**10
# A task emits a batch once it has buffered this many bytes.
_BATCH_BYTES = 8 * 2**20


def _escape_uri(uri: str) -> str:
    return quote(uri, safe="/:@")


def can_walk(base_uri: str, prefix: str) -> bool:
    """Return whether PyArrow, which the tasks use, can access the directory ``prefix`` of a URI."""
    try:
        fs, root = FileSystem.from_uri(_escape_uri(base_uri))
        return fs.get_file_info(f"{root}/{prefix}").type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _list_entries(folders: DataFrame, base_uri: str) -> DataFrame:
    """List the immediate children of each directory."""
    uri = _escape_uri(base_uri)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                if entries := fs.get_file_info(FileSelector(f"{root}/{folder}")):
                    mtimes = [(entry.mtime_ns or 0) // 10**9 for entry in entries]
                    yield pa.record_batch(
                        {
                            "path": [
                                f"{folder}/{entry.base_name}".lstrip("/")
                                for entry in entries
                            ],
                            "is_folder": [
                                entry.type == FileType.Directory for entry in entries
                            ],
                            "size": [entry.size or 0 for entry in entries],
                            "modified_uts": mtimes,
                        }
                    )

    return folders.mapInArrow(
        list_folders, "path string, is_folder boolean, size bigint, modified_uts bigint"
    )


def walk(
    spark: SparkSession, base_uri: str, prefix: str, is_excluded: Column
) -> DataFrame:
    """Recursively list the ``path``, ``size`` and ``modified_uts`` of every file under ``prefix``.

    Paths are relative to ``base_uri``. Files and directories matching ``is_excluded``, a predicate
    on ``path`` and ``is_folder``, are skipped.
    """
    folders = spark.range(1).select(lit(prefix.strip("/")).alias("path"))
    folder_count = 1
    levels = []
    while folder_count:
        repartitioned = folders.repartition(
            min(folder_count, tasks_for(spark, folder_count, FOLDERS_PER_TASK)), "path"
        )
        levels.append(
            materialize(_list_entries(repartitioned, base_uri).where(~is_excluded))
        )
        folders = levels[-1].where("is_folder").select("path")
        folder_count = folders.count()
    return reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")


def with_content(files: DataFrame, base_uri: str) -> DataFrame:
    """Add each file's bytes to a :func:`walk` listing as ``content``, read only if it is used."""
    uri = _escape_uri(base_uri)
    flush_threshold = _BATCH_BYTES

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, root = FileSystem.from_uri(uri)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(paths.to_pylist(), 1):
                with fs.open_input_file(f"{root}/{path}") as source:
                    contents.append(source.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= flush_threshold or files_read == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    cost_bytes = files.agg(F.sum(col("size") + _OPEN_COST_BYTES)).first()[0] or 0
    repartitioned = files.repartition(
        tasks_for(files.sparkSession, cost_bytes, BYTES_PER_TASK), "path"
    )
    return repartitioned.withColumn("content", arrow_udf(read_files, "binary")("path"))

"""Helpers for counting the rows shuffled by Spark operations."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _iter_shuffle_row_counts(node) -> Iterator[int]:
    name = node.nodeName()
    if name == "Exchange":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    if name == "AdaptiveSparkPlan":
        yield from _iter_shuffle_row_counts(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_shuffle_row_counts(node.plan())
    children = node.children()
    for i in range(children.size()):
        yield from _iter_shuffle_row_counts(children.apply(i))


def collect_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute a DataFrame and return the row count of each shuffle in its plan."""
    df.collect()
    return list(_iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan()))


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Record :func:`collect_shuffle_row_counts` for each Parquet write or checkpoint in scope."""
    row_counts = []
    dataframe_cls = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def record_and_write(writer, *args, **kwargs):
        row_counts.extend(collect_shuffle_row_counts(writer._df))
        return original_write(writer, *args, **kwargs)

    def record_and_checkpoint(df):
        row_counts.extend(collect_shuffle_row_counts(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        patch.setattr(dataframe_cls, "checkpoint", record_and_checkpoint)
        yield row_counts

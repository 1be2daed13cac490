"""Helpers for running numpy code on size-bounded slices of texts inside Spark tasks."""

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# A task's working memory is a small multiple of this, or of a single text if that is larger.
SLICE_BYTES = 2 * 2**20
# Kernels expand each word into many features or tokens, so they use smaller slices.
KERNEL_BYTES = 2**20


class _PickleByValue:
    """Wrapper that pickles ``content`` with the package code it needs and unpickles as ``content``."""

    def __init__(self, content):
        self.content = content

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.content),)


def share(spark: SparkSession, model) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches one copy across its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD, as tasks expect."""
    return make_valid_utf8(coalesce(text, lit("")))


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive rows into slices of about ``target_size``, never splitting a row."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of texts into slices of about ``target_bytes``."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def release_freed_memory() -> None:
    """Return unused memory to the OS. Arrow and numpy each retain freed pages the other can't use."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_kernel(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``kernel`` to the ``text`` column as an Arrow UDF. It must return one value per text."""
    broadcast_kernel = share(spark, kernel)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused, and an earlier job's model forms a reference cycle with its caches.
        gc.collect()
        for texts in batches:
            for row_slice in slice_texts(texts, KERNEL_BYTES):
                release_freed_memory()
                yield broadcast_kernel.value(texts[row_slice])

    return arrow_udf(apply, return_type)(sanitize_text())

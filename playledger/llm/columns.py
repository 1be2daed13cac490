"""Column expressions that the operators share."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, struct, transform, xxhash64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression that is written into a lambda is otherwise computed anew for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """``doc_id`` with a hash of the text: a join key that tolerates null and repeated ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")

"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with a bigint ``doc_id`` and a string ``text``. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""High watermarks: each listener's latest stored play timestamp.

Watermarks are always derived from the fact table, so they change exactly when a load is published.
To avoid a full scan in the daily job, loads store a summary of the fact folders they have read.
The summary is used only while all of those folders are still part of the fact table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.sources.schemas import FACT_PLAY
from playledger.sources.store import Draft, Tables
from playledger.sources.table import Table

WATERMARK_SUMMARY = Table(
    "mark_summary", ("listener_id bigint NOT NULL", "mark bigint NOT NULL")
)

# Property holding the summary's source version and the fact table's folder count at that version.
_COVERAGE = "coverage.mark_summary"


def _count_folders_up_to(tables: Tables, version: int) -> int:
    return sum(part.version <= version for part in tables.parts(FACT_PLAY))


def get_high_watermarks(tables: Tables) -> DataFrame:
    """Return the high watermark (``mark``) of each listener with plays."""
    version, folder_count = tables.properties.get(_COVERAGE, (-1, None))
    columns = ("listener_id", "played_uts AS mark")
    if folder_count == _count_folders_up_to(tables, version):
        new_plays = tables.read(FACT_PLAY, after_version=version)
        timestamps = tables.read(WATERMARK_SUMMARY).unionByName(
            new_plays.selectExpr(*columns)
        )
    else:
        timestamps = tables.read(FACT_PLAY).selectExpr(*columns)
    return timestamps.groupBy("listener_id").agg(F.max("mark").alias("mark"))


def write_watermark_summary(txn: Draft, watermarks: DataFrame) -> None:
    """Store the watermarks of the transaction's base version for later incremental loads."""
    txn.overwrite(WATERMARK_SUMMARY, watermarks)
    txn.properties[_COVERAGE] = (txn.version, _count_folders_up_to(txn, txn.version))

"""Read fetched pages from a bucket or directory: one JSON file each, with metadata in its path.

The path layout, where ``<run>`` is a UTC timestamp such as ``20260628T011500``::

    <source>/<account>/backfill/page_0001.json
    <source>/<account>/incremental/<run>/page_0001.json
    <source>/<account>/<run>/top_tracks_short_term.json
    <source>/<account>/<run>/saved_tracks_0001.json

A single-listener bucket may omit ``<account>``, in which case the account is ''.
"""

from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    when,
)

from playledger.functions.ranges import TIME_RANGES
from playledger.functions.utc import timestamp_ntz_literal, utc_now, utc_time
from playledger.sources.files import Folder
from playledger.sources.schemas import LIBRARY_PAGES, PLAY_PAGES, TOP_PAGES
from playledger.sources.table import Table
from playledger.sources.walk import can_walk, walk, with_content

_RUN = r"(\d{8}T\d{6})"
# Matches paths whose last segment is a writer's internal or in-progress file or directory.
_HIDDEN = r"(?:\A|/)(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_)\z"
_UNDERSCORED_ACCOUNT = r"\A[^/]+/_[^/]*\z"


@dataclass(frozen=True)
class Layout:
    """Regex patterns for the variable segments of a path."""

    history: str = "[^/]+"
    platform: str = "[^/]+"
    account: str = "[^/]+"
    time_range: str = r"\w+"

    @property
    def patterns(self) -> dict[Table, str]:
        """Path regex per table. Groups are account, run, then page number or kind and range."""
        history, platform = (
            rf"\A{source}/(?:({self.account})/)?"
            for source in (self.history, self.platform)
        )
        return {
            PLAY_PAGES: rf"{history}(?:backfill|incremental/{_RUN})/page_(\d{{1,9}})\.json\z",
            TOP_PAGES: rf"{platform}{_RUN}/top_(artist|track)s_({self.time_range})\.json\z",
            LIBRARY_PAGES: rf"{platform}{_RUN}/saved_tracks_(\d{{1,9}})\.json\z",
        }


STRICT_LAYOUT = Layout("plays", "platform", "[A-Za-z0-9_-]+", "|".join(TIME_RANGES))


def _read_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Return each ``.json`` file's key, body and timestamp, listing and reading on executors."""
    base = Folder(spark, root).uri.rstrip("/")
    if not can_walk(base, prefix):
        return _scan_files(spark, root, prefix)
    path = col("path")
    is_excluded = path.rlike(_HIDDEN) & ~(
        col("is_folder") & path.rlike(_UNDERSCORED_ACCOUNT)
    )
    listing = walk(spark, base, prefix, is_excluded).where(path.endswith(".json"))
    modified_at = when(col("size") > 0, utc_time("modified_uts"))
    return with_content(listing, base).select(
        path.alias("object_key"),
        col("content").cast("string").alias("body"),
        modified_at.otherwise(timestamp_ntz_literal(utc_now())).alias("stored_at"),
    )


def _scan_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Read files from storage that only Spark can access, holding the listing on the driver.

    Spark's scan skips directories starting with '_', which can be valid accounts, so these are
    passed explicitly. It also skips the empty files left by failed fetches, so these are recovered
    from its file listing.
    """
    bucket = Folder(spark, root)
    base = bucket.uri.rstrip("/")
    scan_root = f"{base}/{prefix}".rstrip("/")
    hidden = [uri for uri in bucket.glob("*/_*") if uri.startswith(f"{scan_root}/")]
    files = spark.read.load(
        [scan_root, *hidden],
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    non_empty = files.select(
        substr("path", lit(len(base) + 2)).alias("object_key"),
        col("content").cast("string").alias("body"),
        utc_time("unix_seconds(modificationTime)").alias("stored_at"),
    )
    paths = (
        unquote(urlsplit(uri).path)
        for uri in files.inputFiles()
        if uri.endswith(".json")
    )
    keys = pa.array(
        (path[len(urlsplit(base).path) + 1 :] for path in paths), pa.string()
    )
    listing = spark.createDataFrame(pa.table({"object_key": keys}))
    empty = listing.join(non_empty.select("object_key"), "object_key", "left_anti")
    return non_empty.union(
        empty.select("object_key", lit(""), timestamp_ntz_literal(utc_now()))
    )


def read_objects(
    spark: SparkSession, root: str, prefix: str = "", layout: Layout = Layout()
) -> DataFrame:
    """Read every ``.json`` file under ``root``/``prefix`` and parse metadata from its key.

    ``object_key`` is the path relative to ``root``, ``body`` is the unmodified content, and
    ``stored_at`` is the modification time, or the current time for an empty file. ``page_table`` is
    the target raw table, or null if the key does not match the layout or has an invalid run
    timestamp. ``run_at`` is null for backfills.
    """
    key = col("object_key")
    patterns = layout.patterns

    def extract_group(group: int) -> Column:
        matches = (
            when(key.rlike(p), regexp_extract(key, p, group)) for p in patterns.values()
        )
        return coalesce(*matches)

    iso_time = regexp_replace(
        extract_group(2), "(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
    )
    run_at = iso_time.try_cast("timestamp_ntz")
    is_backfill = extract_group(2) == ""
    table = coalesce(*(when(key.rlike(p), table.name) for table, p in patterns.items()))
    return _read_files(spark, root, prefix).withColumns(
        {
            "page_table": when(is_backfill | run_at.isNotNull(), table),
            "account": extract_group(1),
            "run_at": run_at,
            "run_kind": when(is_backfill, "backfill").otherwise("incremental"),
            "page_no": extract_group(3).try_cast("int"),
            "item_kind": regexp_extract(key, patterns[TOP_PAGES], 3),
            "time_range": regexp_extract(key, patterns[TOP_PAGES], 4),
        }
    )

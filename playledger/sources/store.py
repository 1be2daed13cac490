"""Versioned Parquet tables with atomic multi-table commits.

Spark writes a job's output to new directories, and the job then commits by publishing one small
manifest that lists the directories (parts) of every table::

    <location>/_versions/00000007.json
    <location>/data/<table>-<random>/[period=2026/]part-*.parquet

Readers use the latest manifest, so they never see a partial load or the orphan files of a failed
job. An append adds parts to the manifest and an overwrite replaces them; files are never modified
or deleted. A table that is not in the manifest is read from the plain file or directory
``<table>.parquet``, so existing data needs no migration.
"""

import json
import uuid
from collections.abc import Container, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from playledger.sources.files import Folder
from playledger.sources.table import Table

_VERSIONS = "_versions"


class MissingTable(LookupError):
    """The requested table does not exist at the location."""


class PublishConflict(RuntimeError):
    """A concurrent job committed this version first. A rerun starts from that job's commit."""


class Part(NamedTuple):
    """A table's data directory. ``path`` is relative to the location unless it has a URI scheme."""

    path: str
    version: int = 0
    period: int | None = None

    def is_chosen(self, periods: Container[int] | None, after_version: int) -> bool:
        """Check if the part is newer than the version and may overlap ``periods`` (``None``: all)."""
        matches_period = (
            periods is None or self.period is None or self.period in periods
        )
        return matches_period and self.version > after_version


class Tables:
    """A snapshot of the committed tables at a location, taken when this object is created."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        manifest = self._newest_manifest()
        self.version: int = manifest["version"]
        self.properties: dict[str, Any] = manifest["properties"]
        parquet_names = [
            name for name in self._folder.names() if name.endswith(".parquet")
        ]
        self._parts = {
            name.removesuffix(".parquet"): [Part(name)] for name in parquet_names
        }
        for name, parts in manifest["tables"].items():
            self._parts[name] = [Part(*part) for part in parts]

    def _newest_manifest(self) -> dict[str, Any]:
        manifest_names = [
            name for name in self._folder.names(_VERSIONS) if name.endswith(".json")
        ]
        if manifest_names:
            return json.loads(
                self._folder.read_text(f"{_VERSIONS}/{manifest_names[-1]}")
            )
        return {"version": 0, "properties": {}, "tables": {}}

    def uri(self, part: Part) -> str:
        """Return the full URI of a part, for use by external readers."""
        return part.path if ":/" in part.path else f"{self._folder.uri}/{part.path}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._parts

    def parts(self, table: Table) -> list[Part]:
        """Return the Parquet directories that make up a table."""
        if not self.has(table):
            raise MissingTable(f"{self._folder.uri} has no table {table.name}")
        return list(self._parts[table.name])

    def read(
        self,
        table: Table,
        periods: Container[int] | None = None,
        after_version: int = -1,
    ) -> DataFrame:
        """Read a table with its declared schema.

        ``periods`` selects partitions, and ``after_version`` skips parts written at or before that
        version. Both prune parts rather than filter rows, so a plain Parquet file is read in full.
        """
        selected_parts = [
            part for part in self.parts(table) if part.is_chosen(periods, after_version)
        ]
        return self._scan(table, selected_parts)

    def create_views(self, tables: Sequence[Table]) -> None:
        """Register each table as a temp view of the same name, skipping missing tables."""
        for table in filter(self.has, tables):
            self.read(table).createOrReplaceTempView(table.name)

    def _scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.schema)
        return reader.parquet(*map(self.uri, parts), recursiveFileLookup=True)


class Draft(Tables):
    """Uncommitted changes that form the next version of the tables at a location.

    A transaction reads its own writes, which are invisible to others until :meth:`publish`.
    Different tables may be written from different threads.
    """

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        for table in tables:
            if not self.has(table):
                self._parts[table.name] = []
                self.properties[f"schema.{table.name}"] = table.schema

    def truncate(self, *tables: Table) -> None:
        """Remove all rows from the given tables, skipping missing tables."""
        for table in filter(self.has, tables):
            self._parts[table.name] = []

    def link(self, source: Tables, tables: Sequence[Table]) -> None:
        """Shallow-clone the given tables that exist in ``source``, without copying their files.

        Sharing files is safe because they are immutable.
        """
        for table in filter(source.has, tables):
            self._parts[table.name] = [
                Part(source.uri(part), period=part.period)
                for part in source.parts(table)
            ]
            self.set_defaults(
                table, source.properties.get(f"defaults.{table.name}", {})
            )

    def set_defaults(self, table: Table, defaults: Mapping[str, Any]) -> None:
        """Set the default values that subsequent writes use for null or missing columns."""
        if defaults:
            self.properties.setdefault(f"defaults.{table.name}", {}).update(defaults)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows without rewriting existing data, and return them as written."""
        new_parts = self._write(table, df)
        self._parts[table.name] = self._parts.get(table.name, []) + new_parts
        return self._scan(table, new_parts)

    def overwrite(
        self,
        table: Table,
        df: DataFrame,
        periods: Container[int] | None = None,
        after_version: int = -1,
    ) -> None:
        """Replace the parts that :meth:`read` selects for the same arguments with ``df``.

        ``df`` may be derived from the table being overwritten.
        """
        parts = self._parts.get(table.name, [])
        retained_parts = [
            part for part in parts if not part.is_chosen(periods, after_version)
        ]
        self._parts[table.name] = retained_parts + self._write(table, df)

    def distribute(
        self, df: DataFrame, routes: Mapping[Table, str], append: bool = False
    ) -> None:
        """Overwrite or append to several tables in a single pass over ``df``.

        Each table receives the rows matching its SQL predicate; a row may match several tables.
        """
        for table in routes:
            table.check_types(df)
        columns = list(
            dict.fromkeys(name for table in routes for name in table.columns)
        )
        targets = ", ".join(
            f"if({predicate}, '{table.name}', NULL)"
            for table, predicate in routes.items()
        )
        new_part = self._fresh_part("sets")
        routed_df = df.selectExpr(*columns, f"explode(array({targets})) AS target")
        routed_df.dropna(subset="target").write.partitionBy("target").parquet(
            self.uri(new_part)
        )
        written_partitions = self._folder.names(new_part.path)
        for table in routes:
            parts = self._parts.get(table.name, []) if append else []
            if f"target={table.name}" in written_partitions:
                parts = [
                    *parts,
                    Part(f"{new_part.path}/target={table.name}", new_part.version),
                ]
            self._parts[table.name] = parts

    def publish(self) -> None:
        """Commit all writes atomically."""
        version = self.version + 1
        manifest = {
            "version": version,
            "properties": self.properties,
            "tables": self._parts,
        }
        try:
            self._folder.create_text(
                f"{_VERSIONS}/{version:08d}.json", json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise PublishConflict(
                f"{self._folder.uri} already has version {version}"
            ) from exc
        self.version = version

    def _fresh_part(self, prefix: str) -> Part:
        return Part(f"data/{prefix}-{uuid.uuid4().hex}", self.version + 1)

    def _with_defaults(self, table: Table, df: DataFrame) -> DataFrame:
        for column, value in self.properties.get(f"defaults.{table.name}", {}).items():
            source_columns = [column] if column in df.columns else []
            df = df.withColumn(column, coalesce(*source_columns, lit(value)))
        return df

    def _write(self, table: Table, df: DataFrame) -> list[Part]:
        new_part = self._fresh_part(table.name)
        df = table.conform(self._with_defaults(table, df))
        if table.period is None:
            sorted_df = df.sortWithinPartitions(*table.order) if table.order else df
            sorted_df.write.parquet(self.uri(new_part))
            return [new_part]
        df = df.withColumn("period", table.period())
        sorted_df = df.sortWithinPartitions("period", *table.order)
        sorted_df.write.partitionBy("period").parquet(self.uri(new_part))
        return [
            Part(
                f"{new_part.path}/{name}",
                new_part.version,
                int(name.removeprefix("period=")),
            )
            for name in self._folder.names(new_part.path)
            if name.startswith("period=")
        ]

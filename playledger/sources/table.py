"""The definition of a table: its name, schema and storage layout."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set


class SchemaMismatch(ValueError):
    """A DataFrame has a missing column, an undeclared column or a column of the wrong type."""


@dataclass(frozen=True)
class Table:
    """A Parquet table definition.

    ``fields`` have the form ``"name type"`` or ``"name type NOT NULL"``. ``period`` builds the
    integer partition expression, such as a year, which must have low cardinality.
    ``order`` sorts the rows of each file so that readers can skip row groups using Parquet statistics.
    """

    name: str
    fields: tuple[str, ...]
    period: Callable[[], Column] | None = None
    order: tuple[str, ...] = ()

    @cached_property
    def types(self) -> dict[str, str]:
        """Column types by name, formatted as in ``DataFrame.dtypes``."""
        return dict(field.split()[:2] for field in self.fields)

    @cached_property
    def required(self) -> set[str]:
        """Names of the non-nullable columns."""
        return {field.split()[0] for field in self.fields if field.endswith("NOT NULL")}

    @property
    def columns(self) -> list[str]:
        """Column names in declared order."""
        return list(self.types)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(self.fields)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty, typed DataFrame that the optimizer recognizes as empty."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        ]
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def periods_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``."""
        return df.agg(collect_set(self.period())).first()[0]

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition value into evenly sized tasks to write fewer files."""
        return (
            df.withColumn("period", self.period())
            .hint("rebalance", "period")
            .drop("period")
        )

    def check_types(self, df: DataFrame) -> None:
        """Raise ``SchemaMismatch`` if a declared column is missing or has the wrong type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} must be {dtype}, but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.types.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, validating types immediately and NOT NULL at write time."""
        self.check_types(df)
        return df.selectExpr(*map(self._guarded, self.columns))

    def _guarded(self, column: str) -> str:
        if column not in self.required:
            return column
        error_expr = f"raise_error('{self.name}.{column} admits no null')"
        return f"coalesce({column}, {error_expr}) AS {column}"

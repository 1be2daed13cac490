"""What all jobs share: the report they return, and scratch copies to try them on."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.schemas import LOAD_CONTROL_TABLES, WAREHOUSE_TABLES
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Draft, Tables

log = logging.getLogger(__name__)

Parameters = ParamSpec("Parameters")

# Sees a job's draft once everything is written. By raising, it keeps the draft unpublished.
Audit = Callable[[Draft], None]


class RunFailed(RuntimeError):
    """One or more checks found violations."""

    def __init__(self, failures: Mapping[str, int]):
        self.failures = dict(failures)
        listed = "; ".join(f"{name} = {count}" for name, count in self.failures.items())
        super().__init__(f"failed checks: {listed}")


@dataclass(frozen=True)
class RunReport:
    """The outcome of a job: the rows it added or changed, its figures and its failed checks.

    ``details`` are further findings by name. They are DataFrames, since they may be of any length.
    """

    rows: DataFrame
    published: bool = True
    figures: Mapping[str, Any] = field(default_factory=dict)
    failures: Mapping[str, int] = field(default_factory=dict)
    details: Mapping[str, DataFrame] = field(default_factory=dict)
    read_only: bool = False

    @classmethod
    def of_reading(cls, rows: DataFrame, **outcome: Mapping[str, Any]) -> "RunReport":
        """The report of a job that is not meant to write, with its figures or failures."""
        return cls(rows, published=False, read_only=True, **outcome)

    @property
    def status(self) -> str:
        """``failed``, ``published``, ``skipped`` or, for a job that only reads, ``done``.

        Failed checks do not undo what was published.
        """
        if self.failures:
            return "failed"
        if self.read_only:
            return "done"
        return "published" if self.published else "skipped"

    def summary(self) -> dict[str, Any]:
        """Everything but the rows, for logs and schedulers."""
        return {"status": self.status, "failures": dict(self.failures), **self.figures}

    def raise_if_failed(self) -> None:
        """Raise one error that names every failed check and its count."""
        if self.failures:
            raise RunFailed(self.failures)


def job(function: Callable[Parameters, RunReport]) -> Callable[Parameters, RunReport]:
    """Make a job log its report, as a warning if checks failed."""

    @wraps(function)
    def run(*args: Parameters.args, **kwargs: Parameters.kwargs) -> RunReport:
        report = function(*args, **kwargs)
        level = logging.WARNING if report.failures else logging.INFO
        log.log(level, "%s: %s", function.__name__, report.summary())
        return report

    return run


def begin_warehouse_transaction(spark: SparkSession, location: str) -> Draft:
    """The next version of a warehouse, with any missing table created empty."""
    draft = Draft(spark, location)
    draft.create(*WAREHOUSE_TABLES)
    return draft


def audit_and_publish(draft: Draft, audit: Audit | None) -> None:
    """Publish the draft unless ``audit`` raises."""
    if audit:
        audit(draft)
    draft.publish()


def clone_warehouse(spark: SparkSession, location: str) -> str:
    """The location of a new warehouse that starts as a copy of the one at ``location``.

    The copy shares the original's files, so making it takes no time whatever their size.
    """
    copy = scratch_folder(spark, "warehouse")
    draft = begin_warehouse_transaction(spark, copy)
    draft.link(Tables(spark, location), (*WAREHOUSE_TABLES, *LOAD_CONTROL_TABLES))
    draft.publish()
    return copy

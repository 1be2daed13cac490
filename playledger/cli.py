"""Run a job, a query or a SQL statement on a listening-history lakehouse.

A job prints its report as one line of JSON and exits with code 1 if a check failed, so that any
scheduler can retry it and raise an alert. Detail records are written to stderr, one per line.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from playledger import catalog
from playledger.functions.utc import utc_now
from playledger.plans.runs import RunFailed
from playledger.session import build_session
from playledger.sources.schemas import CLEANED_TABLES, RAW_SOURCES, WAREHOUSE_TABLES
from playledger.sources.scratch import discard_scratch
from playledger.sources.store import Tables

DEFAULT_SHOW_ROWS = 20


def sql(spark: SparkSession, location: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the tables at a location."""
    tables = (*RAW_SOURCES.values(), *CLEANED_TABLES, *WAREHOUSE_TABLES)
    Tables(spark, location).create_views(tables)
    return spark.sql(statement)


def _parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp or "now" into a naive UTC datetime."""
    timestamp = utc_now() if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(function).parameters.values()
    return [param for param in params if param.name not in ("spark", "audit")]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    param_type, *_ = get_args(param.annotation) or [param.annotation]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param.default is param.empty:
        parser.add_argument(flag, type=param_type, required=True)
    else:
        default = "now" if param.name == "as_of" else param.default
        parse = _parse_utc if param_type is datetime else param_type
        parser.add_argument(
            flag, type=parse, default=default, help="default: %(default)s"
        )


def _add_commands(
    subparsers, functions: Mapping[str, Callable], show_rows: int
) -> None:
    """Register each function as a subcommand, exposing its parameters as options."""
    for name, function in sorted(functions.items()):
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        parser = subparsers.add_parser(name, help=summary, description=docstring)
        parser.set_defaults(function=function)
        for param in _get_cli_parameters(function):
            _add_option(parser, param)
        parser.add_argument(
            "--save", help="write the rows as Parquet to this new folder"
        )
        parser.add_argument(
            "--show", type=int, default=show_rows, help="print this many rows"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for ``job NAME``, ``query NAME`` and ``sql``."""
    parser = argparse.ArgumentParser(prog="playledger", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)
    jobs = subparsers.add_parser("job", help="change tables or enforce checks")
    _add_commands(
        jobs.add_subparsers(required=True, metavar="NAME"), catalog.discover_jobs(), 0
    )
    queries = subparsers.add_parser(
        "query", help="compute a report, or try a job on a copy"
    )
    query_subparsers = queries.add_subparsers(required=True, metavar="NAME")
    _add_commands(query_subparsers, catalog.discover_queries(), DEFAULT_SHOW_ROWS)
    _add_commands(subparsers, {"sql": sql}, DEFAULT_SHOW_ROWS)
    return parser


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
        df = df.sparkSession.read.schema(df.schema).parquet(args.save)
    if args.show:
        df.show(args.show, truncate=60)


def execute(spark: SparkSession, args: argparse.Namespace) -> int:
    """Execute a parsed command and return the exit code."""
    function = args.function
    kwargs = {
        param.name: getattr(args, param.name) for param in _get_cli_parameters(function)
    }
    try:
        result = function(spark, **kwargs)
        if isinstance(result, DataFrame):
            _output_result(result, args)
        else:
            _output_result(result.rows, args)
            print(json.dumps(result.summary(), default=str))
            for name, detail_df in result.details.items():
                for row in detail_df.toLocalIterator():
                    print(
                        json.dumps({name: row.asDict()}, default=str), file=sys.stderr
                    )
            result.raise_if_failed()
    except RunFailed as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the command line, run the command in a new session, and clean up its scratch data."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    try:
        return execute(spark, args)
    finally:
        discard_scratch(spark)
        spark.stop()

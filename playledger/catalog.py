"""Discover the library's jobs and queries by inspecting function signatures."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from playledger import plans, streaming
from playledger.plans.runs import RunReport


def _iter_public_functions() -> Iterator[tuple[Callable, inspect.Signature]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if function.__module__ == module.name and not name.startswith("_"):
                    yield function, inspect.signature(function)


def discover_jobs() -> dict[str, Callable[..., RunReport]]:
    """Find functions that return a ``RunReport``, keyed by name without the ``run_`` prefix."""
    return {
        function.__name__.removeprefix("run_"): function
        for function, signature in _iter_public_functions()
        if signature.return_annotation is RunReport
    }


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find functions that take ``(spark, location)`` and return a DataFrame, keyed by name."""
    return {
        function.__name__: function
        for function, signature in _iter_public_functions()
        if signature.return_annotation is DataFrame
        and list(signature.parameters)[:2] == ["spark", "location"]
    }

"""Registry of named queries. Each takes a session and a dataset folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "ingest.queries",
    "reports.queries",
    "plans.queries",
    "maintenance.queries",
    "quality.queries",
    "analytics.queries",
    "streaming.queries",
    "learning.queries",
    "ingest.steps",
    "reports.steps",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"playstats.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

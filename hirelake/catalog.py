"""Catalog of named queries and the reference SQL statements they are tested against."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics import queries as analytics
from hirelake.learning import queries as learning
from hirelake.plans import queries as plans
from hirelake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (plans, analytics, streaming, learning)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statement(name: str) -> str:
    """Load a DuckDB statement over the input tables from a query package's ``sql`` folder.

    Each ``{{name}}`` placeholder is recursively expanded to the named statement as a subquery.
    """
    template = _find_sql_files()[name].read_text("utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_statement(match[1])})", template
    )


def load_query_statements() -> dict[str, str]:
    """Load the reference SQL for each named query whose full result is expressible in SQL."""
    return {
        name: load_sql_statement(name)
        for name in discover_queries()
        if name in _find_sql_files()
    }


@cache
def _find_sql_files() -> dict[str, Traversable]:
    folders = (files(module.__package__) / "sql" for module in _MODULES)
    return {
        file.name.removesuffix(".sql"): file
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }

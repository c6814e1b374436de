"""Discover named queries and look up their reference SQL statements."""

from __future__ import annotations

import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wallglean.plans import changes, images, learning, posts, reports, streams, walls

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (walls, posts, changes, images, streams, reports, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_statement(query: Query) -> str | None:
    """Return a query's equivalent DuckDB SQL, or None for estimates and models, which SQL cannot reproduce."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)

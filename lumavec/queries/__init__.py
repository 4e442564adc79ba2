"""Predefined queries that run the library's jobs on a directory of standard tables (see ``sources.tables``).

Every query takes a SparkSession and that directory, and returns a DataFrame. Each query writes only
to its own scratch database or directory. Where the result can be expressed in SQL, the matching
``*_sql`` module provides a DuckDB reference query, and the tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "datasets",
    "embedding",
    "vectors",
    "search",
    "indexes",
    "evaluation",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: the public functions in the topic modules that return a DataFrame."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }

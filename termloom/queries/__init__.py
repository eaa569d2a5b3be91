"""Predefined queries over a directory of Parquet tables with standard names.

Each query takes a SparkSession and the tables directory and returns a DataFrame. Queries that run
a job write its output to a scratch directory. The README lists the tables. Most modules have a
companion ``_sql`` module with reference DuckDB SQL, and the tests check that the results match.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = """
    corpus frequency weighting retrieval points documents learning upkeep streams exports
""".split()


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

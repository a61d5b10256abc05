"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

The input folder is never modified. Queries that load or rewrite tables work on their own copy in the shared scratch
folder; :mod:`gleanery.jobs` runs the same operations against a real store. Where a result can be expressed in plain
SQL, the sibling ``<subject>_sql`` module holds a DuckDB reference query, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "loading",
    "storage",
    "extraction",
    "crawl_health",
    "keywords",
    "authors",
    "streams",
    "steps",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

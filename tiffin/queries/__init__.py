"""Predefined queries that run every job and report on a folder of recorded tables.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that write data use a new
scratch folder and read their result back from it. A ``<QUERY>_SQL`` constant holds the equivalent
DuckDB SQL; the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiffin.queries import (
    analysis,
    dashboard,
    distributions,
    increments,
    layers,
    loads,
    models,
    preparation,
    quality,
    streams,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_GROUPS = (
    uploads,
    preparation,
    loads,
    layers,
    increments,
    streams,
    quality,
    distributions,
    dashboard,
    analysis,
    models,
)


def available() -> dict[str, Query]:
    """Return all queries (the public functions of the query modules), keyed by name."""
    return {
        name: function
        for module in _GROUPS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

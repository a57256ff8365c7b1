"""Predefined queries over a directory of captured tables, each a function of ``(spark, data_dir)``.

Queries that persist data write to a new scratch directory and read their result back from it.
The ``*_SQL`` constant next to a query is the equivalent DuckDB SQL, used as a reference in tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    chains,
    dashboard,
    estimates,
    indicators,
    live,
    markets,
    models,
    quality,
    stores,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (
            topics,
            stores,
            chains,
            dashboard,
            quality,
            markets,
            indicators,
            live,
            estimates,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

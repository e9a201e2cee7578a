"""Built-in queries over a directory of Parquet tables (see `signfold.sources.tables`).

Each query is a function ``(spark, data_dir) -> DataFrame`` that writes only to the application's
scratch directory. Where plain SQL can express a query, a ``<NAME>_SQL`` constant next to the
function holds the DuckDB equivalent, and the tests check that both return the same rows.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signfold.queries import (
    checks,
    clustering,
    estimates,
    evaluation,
    graph,
    learned,
    structure,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    graph,
    clustering,
    evaluation,
    checks,
    structure,
    estimates,
    learned,
)


def find_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

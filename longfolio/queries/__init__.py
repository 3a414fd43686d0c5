"""Built-in queries, each taking a SparkSession and a directory of corpus tables.

Queries that write files use ``output``, which defaults to a new directory in
``spark.checkpoint.dir``. The ``_SQL`` constants are equivalent DuckDB queries that the tests use to
verify the results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_MODULES = (
    "preparation",
    "files",
    "tokens",
    "headings",
    "selection",
    "ids",
    "lengths",
    "revisions",
    "releases",
    "streams",
    "estimates",
    "learning",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

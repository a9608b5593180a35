"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import queries

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("common", "index")


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name in _HELPER_MODULES:
            continue
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def exact_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that exactly reproduces the query's result, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

"""Discovers the predefined queries and indexes them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from packlens import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function in this package that has a ``data_dir`` parameter, sorted by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and "data_dir" in inspect.signature(function).parameters:
                queries[name] = function
    return dict(sorted(queries.items()))

"""Predefined jobs that run against a folder of stored tables.

Each job takes a SparkSession and the folder path and returns a DataFrame. Jobs that write data
also accept an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        if not module_info.ispkg:
            module = importlib.import_module(f"{__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries

"""Registry of all predefined queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linebook import plans

Query = Callable[[SparkSession, str], DataFrame]


def ready_made_queries() -> dict[str, Query]:
    """Discover the public functions in the `queries` module of every package in `linebook.plans`."""
    packages = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{package}.queries")
        for package in packages
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }

"""Discover queries across packages so the CLI can look them up by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tickloom import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each ``queries`` module, keyed by name."""
    packages = [
        f"{plans.__name__}.{info.name}" for info in pkgutil.iter_modules(plans.__path__)
    ]
    modules = [
        import_module(f"{package}.queries")
        for package in (*packages, streaming.__name__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Registry of built-in queries: the public functions of each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "reports",
    "feeds",
    "listings",
    "audits",
    "warehouse",
    "deliveries",
    "runlogs",
    "streaming",
    "models",
)


def get_registered_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions by name. Each takes a session and a Parquet store directory."""
    modules = [
        importlib.import_module(f"feedgauge.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

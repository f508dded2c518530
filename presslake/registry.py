"""Registry of predefined queries. Each query takes a SparkSession and a dataset directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("warehouse", "sentiment", "analytics", "search", "streaming", "plans")


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"presslake.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

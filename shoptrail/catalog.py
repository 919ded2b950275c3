"""Catalog of built-in queries. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

QueryFunction = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "quality",
    "star",
    "plans",
    "analytics",
    "mining",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, QueryFunction]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = (import_module(f"shoptrail.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

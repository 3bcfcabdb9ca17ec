"""Catalog of named queries: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "sales",
    "inventory",
    "customers",
    "baskets",
    "returns",
    "quality",
    "sources",
    "plans",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return query functions by name. Each takes ``(spark, data_dir)`` plus optional arguments."""
    modules = (
        importlib.import_module(f"shelfwise.{package}.queries") for package in PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

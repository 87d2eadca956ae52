"""Catalog of built-in queries: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

PACKAGES = (
    "sources",
    "centre",
    "network",
    "plans",
    "datasets",
    "evaluation",
    "profiling",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Callable]:
    """Return queries by name. Each takes a session and a data directory and returns a DataFrame."""
    modules = (import_module(f"staygrid.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }

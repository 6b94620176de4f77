"""Catalog of report queries: public functions that require exactly `spark` and `data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "analytics", "graph", "streaming", "sketches", "learning")


def discover_queries() -> dict[str, Query]:
    """Scan the query packages and return all queries, keyed by name."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"ledgerloom.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries |= get_module_queries(importlib.import_module(module_info.name))
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if _is_query(member, module.__name__)
    }


def _is_query(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [p.name for p in parameters if p.default is inspect.Parameter.empty]
    return required == ["spark", "data_dir"] and not member.__name__.startswith("_")

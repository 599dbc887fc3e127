"""Query discovery. A query is a public function that requires only ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("reports", "plans", "streaming", "models")
_PARSERS_BY_TYPE = {int: int, float: float, date: date.fromisoformat}


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [p.name for p in parameters if p.default is p.empty]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def find_queries(*packages: str) -> dict[str, Query]:
    """Return the queries in the given packages (default: ``QUERY_PACKAGES``), keyed by name."""
    queries = {}
    for name in packages or QUERY_PACKAGES:
        package = importlib.import_module(f"playtally.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for query_name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and _is_query(function):
                    queries[query_name] = function
    return queries


def parameters(query: Query) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    params = inspect.signature(query).parameters.values()
    return {p.name: p.default for p in params if p.default is not p.empty}


def parse_arguments(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Parse strings like ``limit=10`` into keyword arguments, typed to match their defaults."""
    defaults, arguments = parameters(query), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} takes {', '.join(defaults) or 'no parameters'}"
            )
        arguments[name] = _PARSERS_BY_TYPE.get(type(defaults[name]), str)(raw_value)
    return arguments

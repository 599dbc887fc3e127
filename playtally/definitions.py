"""Reference SQL definitions (DuckDB dialect) of the query results.

Each definition is in the ``sql`` directory of its query's package and is written for clarity, not
scale. They document the metrics, and the tests validate the Spark code against them.
Shared views are substituted for ``$name`` placeholders.
"""

from collections.abc import Callable
from importlib import resources
from string import Template

# Substitution order matters: the first two reference the last.
SHARED_VIEWS = ("play_views", "csv_views", "instants")


def _get_sql_path(package: str, name: str):
    return resources.files(package) / "sql" / f"{name}.sql"


def _get_query_sql_path(query: Callable):
    return _get_sql_path(query.__module__.rpartition(".")[0], query.__name__)


def has_sql_definition(query: Callable) -> bool:
    """Return whether the query has a SQL definition. Estimates and models cannot have one."""
    return "." in query.__module__ and _get_query_sql_path(query).is_file()


def inline_shared_views(sql: str) -> str:
    """Replace shared view placeholders in the SQL with their definitions."""
    for name in SHARED_VIEWS:
        views_sql = _get_sql_path("playtally.operators", name).read_text(
            encoding="utf-8"
        )
        sql = Template(sql).safe_substitute({name: f"\n{views_sql.strip()}"})
    return sql


def load_sql_definition(query: Callable) -> str:
    """Load the query's SQL definition: a single SELECT over views named after the input tables."""
    return inline_shared_views(_get_query_sql_path(query).read_text(encoding="utf-8"))

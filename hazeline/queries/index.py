"""Index of all queries by name, with independent DuckDB reference SQL for most of them.

``sql/<query>.sql`` runs against views named after the input tables. A first line of
``-- uses: a, b`` prepends ``sql/shared/a.sql`` and ``b.sql``, or other queries, as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from hazeline.queries import (
    analysis,
    dashboard,
    forecasts,
    ingestion,
    models,
    stations,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    models,
    dashboard,
    forecasts,
    ingestion,
    stations,
    storage,
    analysis,
    streams,
)

_SQL_DIR = files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return a standalone DuckDB statement for each query that has an exact SQL equivalent."""
    names = sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )
    return {name: _build_standalone_sql(name) for name in names}


def _build_standalone_sql(name: str) -> str:
    *dependencies, (_, statement) = _resolve_sql_dependencies(name).items()
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    """Map ``name`` and its transitive dependencies to their SQL, dependencies first."""
    shared_path = _SQL_DIR / "shared" / f"{name}.sql"
    sql = (
        shared_path if shared_path.is_file() else _SQL_DIR / f"{name}.sql"
    ).read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)", sql)
    sql_by_name = {}
    for dependency in uses_match.group(1).split(", ") if uses_match else ():
        sql_by_name.update(_resolve_sql_dependencies(dependency))
    return {**sql_by_name, name: sql}

"""Discovery of named flight queries: public functions in the query packages that take ``spark`` and ``data_dir``."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE = Path(__file__).parent
_QUERY_PACKAGES = "inspection maintenance models movements network plans publishing quality reports streaming".split()


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    queries = {}
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(_PACKAGE / package)], f"{__package__}.{package}."
        ):
            queries |= get_module_queries(import_module(module.name))
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and _is_query(function)
    }


def load_equivalent_sql(query: Query) -> str | None:
    """Load the equivalent DuckDB SQL for a query, or return ``None`` if it has no SQL equivalent.

    The statement is read from the ``sql`` directory next to the query's module and runs on the input tables
    of a data directory. It may reference the shared CTEs defined in ``aeromart/sql``, one per file.
    """
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = [
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_sql_dependencies(statement).items()
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _resolve_sql_dependencies(statement: str) -> dict[str, str]:
    """Recursively collect the shared CTEs that a statement references, in dependency order."""
    ctes = {}
    tokens = set(re.findall(r"\w+", statement))
    for path in sorted((_PACKAGE / "sql").glob("*.sql")):
        if path.stem in tokens:
            cte_sql = path.read_text(encoding="utf-8")
            ctes |= {**_resolve_sql_dependencies(cte_sql), path.stem: cte_sql}
    return ctes


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )

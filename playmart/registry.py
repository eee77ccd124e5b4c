"""Registry of named queries and their reference SQL.

A named query is a public function ``(spark, data_dir) -> DataFrame`` in the ``queries`` module of a package.
If its result can be expressed in SQL, ``sql/NAME.sql`` in the same package holds a DuckDB reference implementation,
which is not designed to scale. The library never runs that SQL; the tests compare each query against it.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "staging",
    "star",
    "loads",
    "quality",
    "streaming",
    "analytics",
    "catalog",
    "models",
)

_ROOT = Path(__file__).parent


def named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name and ordered by package."""
    modules = [import_module(f"playmart.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(name: str) -> str | None:
    """Read ``NAME.sql``, expanding each ``${other}`` to the contents of ``other.sql``. Return None if not found."""
    path = next(_ROOT.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        return None
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: sql_definition(match[1]) or match[0],
        path.read_text("utf-8").strip(),
    )

"""Registry of named queries and the reference SQL that defines their expected results.

The SQL targets DuckDB and reads views named after the input tables. It lives in the ``sql``
directory of each query's package and shares no code with Spark, so it is an independent check.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "plans",
    "quality",
    "analytics",
    "network",
    "learning",
    "streaming",
)

_MACRO_CALL_PATTERN = re.compile(r"\{\{ (\w+)\((.*?)\) \}\}")
_RELATION_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"quayside.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_sql_files() -> dict[str, Path]:
    """Return the SQL file paths of all packages, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_sql(name: str) -> str:
    """Render a SQL template as a self-contained statement.

    ``{{ other }}`` inlines another file as a subquery. ``{{ other(x) }}`` expands another
    file as a macro, substituting ``x`` for ``$1``.
    """
    sql_files = discover_sql_files()

    def expand(file_name: str, argument: str = "") -> str:
        lines = sql_files[file_name].read_text(encoding="utf-8").splitlines()
        sql = "\n".join(line for line in lines if not line.startswith("--"))
        sql = _MACRO_CALL_PATTERN.sub(
            lambda match: f"({expand(match[1], match[2])})", sql
        )
        sql = _RELATION_PATTERN.sub(lambda match: f"({expand(match[1])})", sql)
        return sql.replace("$1", argument) if argument else sql

    return expand(name)

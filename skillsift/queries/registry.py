"""Look up queries and their SQL equivalents by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib.resources import files

from pyspark.sql import DataFrame

from skillsift.queries import (
    intents,
    learning,
    library,
    patterns,
    proposals,
    skills,
    store,
    streams,
    transcripts,
)

MODULES = (
    transcripts,
    store,
    patterns,
    skills,
    library,
    intents,
    proposals,
    learning,
    streams,
)

_SQL_FOLDER = files("skillsift.queries") / "sql"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def duckdb_sql(name: str) -> str:
    """Build a single DuckDB statement that runs a query over views named after the input tables.

    SQL files declare dependencies with `-- uses: a, b` lines. These are inlined as CTEs.
    """
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = (_SQL_FOLDER / f"{current}.sql").read_text(
            encoding="utf-8"
        )
        directives = re.findall(r"^-- uses: (.*)$", sql_by_name[current], re.MULTILINE)
        dependencies[current] = [dep for line in directives for dep in line.split(", ")]
        pending += [dep for dep in dependencies[current] if dep not in sql_by_name]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

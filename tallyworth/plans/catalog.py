"""Look up predefined queries and their SQL definitions by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "reports",
    "positions",
    "exports",
    "quotes",
    "audits",
    "trends",
    "performance",
    "population",
    "streams",
    "holding_steps",
    "position_steps",
    "history_steps",
    "quote_steps",
)

_SQL_REFERENCE_PATTERN = re.compile(r"\$\{(?P<inline>inline )?(?P<name>\w+)\}")


def get_area_queries(area: str) -> dict[str, Query]:
    """Return an area's queries (the public functions defined in its module), keyed by name."""
    module = import_module(f"{__package__}.{area}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL definition. Approximate queries and models do not."""
    return name in _load_sql_definitions()


def render_sql(name: str) -> str:
    """Render a DuckDB statement over the input tables that returns the same rows as the query.

    The files under `sql/` are unoptimized reference implementations that the Spark code is tested
    against. `${name}` references another file's result as a CTE. `${inline name}` expands it as a
    subquery instead, so it uses any tables that the referencing file redefines.
    """
    ctes: dict[str, str] = {}

    def register_cte(step: str) -> str:
        if step not in ctes:
            ctes[step] = _SQL_REFERENCE_PATTERN.sub(
                resolve_reference, _load_sql_definitions()[step]
            )
        return f"step_{step}"

    def resolve_reference(match: re.Match) -> str:
        return (
            f"({render_sql(match['name'])})"
            if match["inline"]
            else register_cte(match["name"])
        )

    final_cte = register_cte(name)
    clauses = [f"step_{step} AS (\n{indent(sql, '  ')})" for step, sql in ctes.items()]
    return "WITH " + ",\n".join(clauses) + f"\nSELECT * FROM {final_cte}"


@cache
def _load_sql_definitions() -> dict[str, str]:
    folders = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
    }

"""Reference SQL definitions of the reports, stored as ``.sql`` files next to their Spark code.

The definitions target DuckDB and favour clarity over scalability. They document each report's
semantics and serve as an independent reference in tests. They assume the default configuration.
A definition can reference the input tables, as well as other definitions by file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def get_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_files())


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the transitive dependencies of ``statement`` in topological order."""
    dependencies = []
    for name in dict.fromkeys(_RELATION_PATTERN.findall(statement)):
        if name in _load_sql_files():
            dependencies += [*_resolve_dependencies(_load_sql_files()[name]), name]
    return list(dict.fromkeys(dependencies))


def inline_definitions(statement: str) -> str:
    """Inline the dependencies of ``statement`` as CTEs, so it only needs the input tables."""
    ctes = [
        f"{name} AS (\n{_load_sql_files()[name]}\n)"
        for name in _resolve_dependencies(statement)
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"


def get_sql_definition(name: str) -> str:
    """Return the self-contained SQL for the definition ``name``."""
    return inline_definitions(_load_sql_files()[name])

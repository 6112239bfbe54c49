"""Reference implementations of the jobs as DuckDB SQL queries over the input tables.

The queries live in ``sql`` directories next to the jobs and favour clarity over speed. Tests compare
each job's output with its query. A first line of ``-- uses: a, b`` declares a query's dependencies.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a reference query with the given name exists."""
    return name in _SQL_FILES


def build_sql(name: str) -> str:
    """Build the named query, including its transitive dependencies as CTEs."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        graph[current] = _get_dependencies(current)
        pending += graph[current]
    ctes = (
        f"{cte} AS (\n{_read_sql(cte)})"
        for cte in TopologicalSorter(graph).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _get_dependencies(name: str) -> list[str]:
    header_match = re.match(r"-- uses: (.+)", _read_sql(name))
    return header_match[1].split(", ") if header_match else []

"""DuckDB reference queries that give the tests each job's expected output, stored as ``.sql`` files next to the jobs.

A file declares its dependencies with a ``-- uses: a, b`` directive; they are included as common table expressions.
"""

import re
from functools import cache
from pathlib import Path

from aftercare.jobs import JOBS

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def get_reference_sql(name: str) -> str:
    """Return a self-contained query. The input tables must be registered as views with matching names."""
    sql = _load_sql_statements()[name]
    dependencies = [
        dependency
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql)
        for dependency in directive.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{get_reference_sql(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def get_all_reference_sql() -> dict[str, str]:
    """Return the reference query for every job that has one, keyed by job name."""
    return {
        name: get_reference_sql(name) for name in JOBS if name in _load_sql_statements()
    }

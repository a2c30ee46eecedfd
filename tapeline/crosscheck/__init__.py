"""Reference DuckDB queries for cross-checking job results on small datasets.

A job's query is in ``sql/<job>.sql`` next to its module. It reads the tables of a data directory
as views, and may reference the shared CTEs in this directory by file name.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*.sql"))
}


def load_crosscheck_sql(job: Callable, name: str | None = None) -> str | None:
    """Return the full reference query for ``job``, or None if it has no SQL equivalent.

    For such a job, ``name`` selects a query in the same directory that covers the exact part of
    the result.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{name or job.__name__}.sql"
    return (
        _prepend_shared_definitions(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def _prepend_shared_definitions(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name, path in _SHARED_SQL_FILES.items():
            if name not in ctes and re.search(rf"\b(FROM|JOIN) {name}\b", sql):
                body = path.read_text(encoding="utf-8")
                add_dependencies(body)
                ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    add_dependencies(query)
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query}\n)"

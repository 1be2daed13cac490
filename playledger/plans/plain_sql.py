"""Reference implementations of the queries in plain DuckDB SQL.

Each statement is named after its query and stored in the ``sql`` folder next to the query's module.
The statements favour clarity over scalability, and the tests compare every query with its
reference. A first line of ``-- uses: a, b`` includes shared views from ``plans/sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS = Path(__file__).parent / "sql"
_USES = re.compile(r"-- uses: (.*)")


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return the views that a statement transitively depends on, in dependency order."""
    views = {}
    uses_match = _USES.match(statement)
    for name in uses_match[1].split(", ") if uses_match else []:
        view = (_VIEWS / f"{name}.sql").read_text(encoding="utf-8")
        views |= _resolve_view_dependencies(view) | {name: view}
    return views


def plain_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if the query cannot be expressed in SQL.

    The statement reads from views named after the tables.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view})"
        for name, view in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement

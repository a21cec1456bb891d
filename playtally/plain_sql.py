"""Reference implementations of the exact jobs in plain DuckDB SQL.

Each query is stored next to its job as ``<job>.sql``. The queries are written to be obviously
correct rather than fast, and the tests check every job's output against its reference query.
"""

import inspect
from collections.abc import Callable
from importlib import resources


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference SQL query over the input tables, or ``None`` if it has none."""
    if not (package := inspect.getmodule(job).__package__):
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None

"""Load the independent DuckDB SQL reference implementation of each query.

The reference SQL is stored next to the query's module as `<query>.sql` and may use the CTEs in
`common_tables.sql`. It runs against views named after the source tables. Tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def crosscheck_file(query: Callable) -> Path:
    """Return the path of a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def crosscheck_sql(query: Callable) -> str:
    """Return the SQL statement equivalent to calling `query` with its default arguments."""
    return prepend_ctes(crosscheck_file(query).read_text())


def prepend_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs to a SELECT statement."""
    ctes = Path(__file__).with_name("common_tables.sql").read_text()
    return f"{ctes}SELECT * FROM (\n{select_sql}\n)"

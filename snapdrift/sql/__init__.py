"""Reference SQL queries for cross-checking job results against a second engine.

The queries target DuckDB, read from views named after the input tables, and favour clear
correctness over performance. Each job's query is stored as `<job>.sql` in the `sql` directory next
to its module. If a column contains free-form text, `<job>.partial.sql` covers the other columns.
All queries can use the common table expressions in `terms.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def _load_statement(job: Callable, suffix: str) -> str | None:
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}{suffix}"
    if not sql_path.is_file():
        return None
    shared_ctes = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"


def load_full_result_sql(job: Callable) -> str | None:
    """Load the reference query covering all of a job's output columns, if one exists."""
    return _load_statement(job, ".sql")


def load_fixed_columns_sql(job: Callable) -> str | None:
    """Load a job's full reference query, falling back to the partial one, if either exists."""
    return load_full_result_sql(job) or _load_statement(job, ".partial.sql")

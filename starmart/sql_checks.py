"""Reference SQL queries for validating job results on a second engine.

Each job's query is stored in ``sql/<job>.sql`` next to its module. Queries run on DuckDB against
views named after the raw tables, and favor simplicity over scalability. CTEs shared by
all queries, such as ``pay_records``, are defined in ``shared_terms.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("shared_terms.sql")


def get_validation_sql(job: Callable) -> str | None:
    """Return the job's complete validation query, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTE definitions to ``query``."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"

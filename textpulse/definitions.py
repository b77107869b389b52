"""Reference SQL (DuckDB dialect) for each job with exact results, over views named after the input tables.

The queries are written for clarity and share no code with the jobs, so tests can use them as an independent
check. Each is stored next to its job and may use the common table expressions (CTEs) in ``definitions.sql``.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_job_sql(job_name: str) -> str:
    """Return the job's reference SQL, including the shared CTEs."""
    sql_path = next(_PACKAGE_DIR.rglob(f"{job_name}.sql"), None)
    if sql_path is None:
        raise KeyError(f"{job_name} has no definition in SQL.")
    return with_ctes(sql_path.read_text(encoding="utf-8"))


def with_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement."""
    ctes = (_PACKAGE_DIR / "definitions.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{statement})"

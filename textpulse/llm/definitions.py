"""Reference SQL (DuckDB dialect) defining the exact corpus jobs' results, over views named after the input tables."""

from __future__ import annotations

from pathlib import Path


def load_job_sql(job_name: str) -> str:
    """Load the SQL statement for the given job."""
    return Path(__file__).with_name(f"{job_name}.sql").read_text(encoding="utf-8")

"""Plain SQL statements of what some jobs compute, over tables registered under their own names.

Each ``NAME.sql`` states the result of job ``NAME`` independently of the
DataFrame code. The test suite runs them in DuckDB over the same parquet
tables and compares the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of ``NAME.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )

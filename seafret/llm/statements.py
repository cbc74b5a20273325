"""Brute-force SQL reference implementations of selected corpus jobs."""

from importlib import resources


def build_sql_statement(job: str) -> str:
    """Load the DuckDB reference query that the tests compare ``job`` against."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{job}.sql")
        .read_text(encoding="utf-8")
    )

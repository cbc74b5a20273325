"""Job registry and the reference SQL that defines the jobs' expected output."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from seafret.plans import (
    dashboard,
    evaluation,
    experiments,
    forecasting,
    ingest,
    inspection,
    labels,
    modelling,
    series,
    serving,
    warehouse,
)
from seafret.streaming import readings, reports, service

Job = Callable[..., DataFrame]

MODULES = (
    ingest,
    warehouse,
    inspection,
    labels,
    series,
    dashboard,
    modelling,
    experiments,
    evaluation,
    serving,
    forecasting,
    reports,
    readings,
    service,
)

_SQL_PACKAGES = ("seafret.plans", "seafret.streaming")
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs (the public functions it defines), keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job for module in MODULES for name, job in get_module_jobs(module).items()
    }


def get_sql_statements() -> dict[str, str]:
    """Return the reference query for each job that has an exact SQL equivalent."""
    return {
        name: build_sql_statement(name)
        for name in get_all_jobs()
        if name in _read_sql_files()
    }


def build_sql_statement(name: str) -> str:
    """Build a complete DuckDB query over the input tables from ``name.sql``.

    The queries favour clarity over speed, and tests compare job output against them. The directive
    ``-- Uses: a AS b, c`` includes ``a.sql`` as the CTE ``b``, followed by ``c.sql`` as ``c``.
    """
    sql = _read_sql_files()[name]
    deps = [
        dep.split(" AS ")
        for line in _USES_PATTERN.findall(sql)
        for dep in line.split(", ")
    ]
    if not deps:
        return sql
    ctes = ", ".join(
        f"{dep[-1]} AS MATERIALIZED (\n{build_sql_statement(dep[0])})" for dep in deps
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for file in resources.files(package).joinpath("sql").iterdir()
    }

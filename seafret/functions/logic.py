"""Helpers for combining boolean conditions and null checks."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, isnull, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with three-valued AND. Returns true for empty input."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with three-valued OR. Returns false for empty input."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all of ``columns`` are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def first_null_column(columns: Iterable[str]) -> Column:
    """Return the name of the first null column, or null if there is none."""
    return coalesce(*(when(isnull(name), name) for name in columns))

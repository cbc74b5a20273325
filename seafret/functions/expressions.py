"""Small helpers for building expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    explode,
    from_json,
    get,
    lit,
    transform,
    when,
)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from a nested Python value, sent to the JVM in one call whatever its size."""
    return from_json(lit(json.dumps(value)), data_type)


def count_at_most(sorted_values: Sequence, data_type: str, value: Column) -> Column:
    """Count the ascending ``sorted_values`` that are at most ``value``, using binary search."""
    bounds = nested_literal(list(sorted_values), f"array<{data_type}>")
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return when(get(bounds, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return aggregate(nested_literal(steps, "array<int>"), lit(0), advance)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, regardless of downstream transformations.

    Predicate pushdown inlines a column's expression into each pushed filter, so an expensive parse
    would be repeated for every condition. Wrapping it in a generator blocks the pushdown.
    """
    return explode(array(value))

"""Safe arithmetic that returns null instead of failing or overflowing."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, try_divide, when

# Unit conversion factors used by the staging table.
KNOTS_PER_MPS = 1.94384
KM_PER_MILE = 1.60934

_BIGINT_LIMIT = 2.0**63


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) <= sys.float_info.max, value)


def round_to_bigint(value: Column) -> Column:
    """Round ``value`` half away from zero, returning null if it is outside the bigint range."""
    # As accurate as ``round``, but avoids converting every value to a decimal string.
    truncated = value.cast("bigint")
    in_range = (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT)
    return when(in_range, truncated + ((value - truncated) * 2).cast("bigint"))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def fahrenheit_to_celsius(fahrenheit: Column) -> Column:
    """Convert degrees Fahrenheit to degrees Celsius."""
    return finite_or_null((fahrenheit - 32) * 5 / 9)


def knots_to_mps(knots: Column) -> Column:
    """Convert knots to metres per second."""
    return knots / KNOTS_PER_MPS


def miles_to_km(miles: Column) -> Column:
    """Convert statute miles to kilometres."""
    return finite_or_null(miles * KM_PER_MILE)

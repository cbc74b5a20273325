"""Parse and validate numbers, timestamps and text in raw report cells."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    exists,
    expr,
    lit,
    rpad,
    transform,
    when,
)

from seafret.functions.numbers import finite_or_null

# The weather service's missing-value marker, and the placeholders that cleaned text columns use
# for missing and blank cells. The fog rule distinguishes between the two.
MISSING = "M"
MISSING_PLACEHOLDER = "<NA>"
BLANK_PLACEHOLDER = "nan"

# Spark's casts also accept 'NaN', '1d', hex floats and partial dates, so validate the format
# first. Possessive quantifiers keep matching linear in the length of the cell.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(?::[0-9]{2})?\z"
)
_SIMPLE_CELL_PATTERN = rf"(?:{MISSING}|-?[0-9]{{1,20}}+(?:\.[0-9]++)?+)?+"


def is_blank(cell: Column) -> Column:
    """Return true if ``cell`` is null or empty."""
    return cell.isNull() | (cell == "")


def is_blank_or_missing(cell: Column) -> Column:
    """Return true if ``cell`` is blank or marked missing."""
    return cell.isNull() | cell.isin("", MISSING)


def to_number(cell: Column) -> Column:
    """Parse ``cell`` as a finite ASCII decimal number, returning null if it is invalid."""
    return when(cell.rlike(_DECIMAL_PATTERN), finite_or_null(cell.try_cast("double")))


def is_bad_number(cell: Column) -> Column:
    """Return true if ``cell`` is not blank, missing or a valid number. Never returns null."""
    return ~is_blank_or_missing(cell) & to_number(cell).isNull()


def any_invalid_number(columns: Sequence[str]) -> Column:
    """Return true if ``is_bad_number`` is true for any of ``columns``."""
    return ~_all_simple_cells(columns) & exists(array(*columns), is_bad_number)


def to_numbers(columns: Sequence[str]) -> Column:
    """Parse each of ``columns`` as in ``to_number`` and return the results as an array."""
    fast_path = when(
        _all_simple_cells(columns), array(*map(to_checked_number, columns))
    )
    return fast_path.otherwise(transform(array(*columns), to_number))


def to_checked_number(name: str) -> Column:
    """Cast a column to double, assuming it is already validated as blank, missing or numeric."""
    return expr(f"if({name} IN ('', '{MISSING}'), NULL, try_cast({name} AS double))")


def to_utc_timestamp(cell: Column) -> Column:
    """Parse ``cell`` as a UTC ``yyyy-MM-dd HH:mm[:ss]`` timestamp, returning null if invalid."""
    utc_string = concat(rpad(cell, len("yyyy-MM-dd HH:mm:ss"), ":00"), lit("Z"))
    return when(cell.rlike(_TIMESTAMP_PATTERN), utc_string.try_cast("timestamp_ltz"))


def is_invalid_timestamp(cell: Column) -> Column:
    """Return true if a non-blank ``cell`` fails to parse. The missing marker counts as invalid."""
    return ~is_blank(cell) & to_utc_timestamp(cell).isNull()


def to_text(cell: Column) -> Column:
    """Replace missing and blank cells with their placeholders, leaving other values unchanged."""
    return (
        when(cell == MISSING, MISSING_PLACEHOLDER)
        .when(is_blank(cell), BLANK_PLACEHOLDER)
        .otherwise(cell)
    )


def _all_simple_cells(columns: Sequence[str]) -> Column:
    """Match the concatenated cells with one regex, validating most rows without parsing numbers."""
    row_pattern = (
        rf"\A{_SIMPLE_CELL_PATTERN}(?:,{_SIMPLE_CELL_PATTERN}){{{len(columns) - 1}}}\z"
    )
    return array_join(array(*columns), ",", "").rlike(row_pattern)

"""Conversion of a report's 32 raw string columns to typed, renamed columns.

The numeric columns are validated as one array. Per-column checks make Spark generate a method too
large for the JVM to JIT-compile, which runs several times slower.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, isnotnull, size, when

from seafret.functions import cells
from seafret.functions.expressions import evaluate_once
from seafret.functions.numbers import round_to_bigint
from seafret.schemas import (
    ALTITUDE_COLUMNS,
    RAW_COLUMN_MAPPING,
    RAW_COLUMNS,
    STAGED_COLUMNS,
)
from seafret.sources.inputs import require_columns

_RAW_TIME_COLUMN = "valid"
_RAW_NUMERIC_COLUMNS = tuple(
    raw_name for raw_name, (_, dtype) in RAW_COLUMN_MAPPING.items() if dtype == "double"
)


def is_rejected() -> Column:
    """Return true if a report's timestamp or any number fails the strict casts; never null."""
    return cells.is_invalid_timestamp(col(_RAW_TIME_COLUMN)) | cells.any_invalid_number(
        _RAW_NUMERIC_COLUMNS
    )


def clean(reports: DataFrame, carry: Sequence[str] = ("report_id",)) -> DataFrame:
    """Return reports that pass the strict casts, selecting ``carry`` and the 21 clean columns."""
    require_columns(reports, RAW_COLUMNS, "the report table")
    typed_columns = [
        _cast_validated_column(raw_name, dtype).alias(name)
        for raw_name, (name, dtype) in RAW_COLUMN_MAPPING.items()
    ]
    return reports.filter(~is_rejected()).select(*carry, *typed_columns)


def get_rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that ``clean`` filters out, unchanged."""
    return reports.filter(is_rejected())


def get_unmergeable_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that are rejected or have a blank timestamp, with a ``reason``."""
    reason = when(is_rejected(), "rejected").when(
        cells.is_blank(col(_RAW_TIME_COLUMN)), "untimed"
    )
    return reports.withColumn("reason", reason).filter(isnotnull("reason"))


def get_cast_failures(reports: DataFrame) -> DataFrame:
    """Return one row per report and invalid value, with how many times the report was delivered."""
    raw_value = col("cell")
    is_time_column = col("column_name") == _RAW_TIME_COLUMN
    reason = when(is_time_column, "bad_time").otherwise("bad_number").alias("reason")
    return (
        get_rejected_reports(reports)
        .unpivot(
            ["report_id", "station"],
            [_RAW_TIME_COLUMN, *_RAW_NUMERIC_COLUMNS],
            "column_name",
            "cell",
        )
        .filter(
            when(is_time_column, cells.is_invalid_timestamp(raw_value)).otherwise(
                cells.is_bad_number(raw_value)
            )
        )
        .groupBy("report_id", "column_name", "cell", reason, "station")
        .agg(count("*").alias("n_copies"))
    )


def cast_leniently(reports: DataFrame) -> DataFrame:
    """Cast every report to the staging table's source columns, setting unparseable values to null.

    ``n_failed`` counts the values in a row that were present but became null when cast.
    """
    staged_names = {
        raw_name: name
        for raw_name, (name, _) in RAW_COLUMN_MAPPING.items()
        if name in STAGED_COLUMNS
    }
    numeric_columns = [
        raw_name for raw_name in staged_names if raw_name in _RAW_NUMERIC_COLUMNS
    ]

    def cast_column(raw_name: str) -> Column:
        if raw_name not in numeric_columns:
            return _cast_validated_column(raw_name, RAW_COLUMN_MAPPING[raw_name][1])
        number = get("numbers", numeric_columns.index(raw_name))
        return (
            round_to_bigint(number)
            if staged_names[raw_name] in ALTITUDE_COLUMNS
            else number
        )

    checked_columns = [_RAW_TIME_COLUMN, *numeric_columns]
    n_present = size(
        F.filter(
            array(*checked_columns), lambda value: ~cells.is_blank_or_missing(value)
        )
    )
    n_parsed = expr(
        " + ".join(
            f"int({staged_names[raw_name]} IS NOT NULL)" for raw_name in checked_columns
        )
    )
    return (
        reports.withColumn("numbers", evaluate_once(cells.to_numbers(numeric_columns)))
        .withColumns(
            {name: cast_column(raw_name) for raw_name, name in staged_names.items()}
        )
        .select(
            "report_id",
            *staged_names.values(),
            (n_present - n_parsed).alias("n_failed"),
        )
    )


def _cast_validated_column(raw_name: str, dtype: str) -> Column:
    if dtype == "double":
        return cells.to_checked_number(raw_name)
    return (
        cells.to_utc_timestamp(col(raw_name))
        if dtype == "timestamp"
        else cells.to_text(col(raw_name))
    )

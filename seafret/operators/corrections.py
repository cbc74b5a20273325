"""Deduplication of observations to one version per station and timestamp.

These functions use aggregations rather than ranking windows, so any number of duplicates of an
observation are combined on the map side, before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from seafret.schemas import CLEAN_COLUMNS, OBSERVATION_KEY

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"

_VALUE_COLUMNS = tuple(name for name in CLEAN_COLUMNS if name not in OBSERVATION_KEY)
# These aggregations sort by key, and the timestamp resolves comparisons sooner than the station.
TIME_FIRST_KEY = ("timestamp", "station_id")


def drop_null_timestamps(rows: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp."""
    return rows.filter(isnotnull("timestamp"))


def newest_versions(rows: DataFrame, id_column: str) -> DataFrame:
    """Return the row with the highest ``id_column`` for each station and timestamp."""
    return (
        drop_null_timestamps(rows)
        .groupBy(*TIME_FIRST_KEY)
        .agg(F.max(struct(id_column, *_VALUE_COLUMNS)).alias("newest"))
        .select(*OBSERVATION_KEY, "newest.*")
        .select(id_column, *CLEAN_COLUMNS)
    )


def deduplicate(readings: DataFrame) -> DataFrame:
    """Keep the latest reading per station and timestamp, with a version count and conflict flag."""
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    value_hash = xxhash64(*_VALUE_COLUMNS, *map(isnull, _VALUE_COLUMNS))
    return (
        drop_null_timestamps(readings)
        .groupBy(*TIME_FIRST_KEY)
        .agg(
            F.max(struct("reading_id", *_VALUE_COLUMNS)).alias("newest"),
            count("*").alias("n_versions"),
            (F.min(value_hash) != F.max(value_hash)).alias("conflicting"),
        )
        .select("*", "newest.*")
        .select("reading_id", *CLEAN_COLUMNS, "n_versions", "conflicting")
    )


def to_warehouse_rows(rows: DataFrame, id_column: str, action: str) -> DataFrame:
    """Project timestamped rows to the merged schema: clean columns, ``source_id``, ``action``."""
    return drop_null_timestamps(rows).select(
        *CLEAN_COLUMNS, col(id_column).alias("source_id"), lit(action).alias("action")
    )


def prefer_reports(rows: DataFrame) -> DataFrame:
    """Keep one row per station and timestamp, preferring reports to readings, then the highest ID.

    The merge is idempotent: applying the same reports to the result again leaves it unchanged.
    """
    action = col("action")
    candidate = struct(
        (action != KEPT).alias("is_report"), "source_id", *_VALUE_COLUMNS
    )
    merge_action = when(~col("is_report"), KEPT).when(col("had_reading"), UPDATED)
    return (
        rows.groupBy(*TIME_FIRST_KEY)
        .agg(
            F.max(candidate).alias("winner"),
            bool_or(action != INSERTED).alias("had_reading"),
        )
        .select("*", "winner.*")
        .select(
            *CLEAN_COLUMNS,
            "source_id",
            merge_action.otherwise(INSERTED).alias("action")
        )
    )

"""Table profiling: previews, samples and column statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from seafret import settings
from seafret.functions.cells import MISSING, is_blank_or_missing, is_blank
from seafret.functions.expressions import nested_literal
from seafret.operators.slices import Slices
from seafret.schemas import CLEAN_COLUMNS, READING_ORDER
from seafret.session import checkpointed, run_concurrently, create_local_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
TYPICAL_RANGE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# This sketch accuracy limits a quantile's relative rank error to 0.1%.
_SKETCH_ACCURACY = 1000
_BROADCAST_BYTES_PER_STATION = 128


def get_head_and_tail(readings: DataFrame, n_head: int, n_tail: int) -> DataFrame:
    """Return the first and last readings, ordered by station and time.

    Only the three key columns are sorted. The other columns are then fetched by id, which lets
    the scan skip nearly all of the table.
    """
    spark = readings.sparkSession
    order_by = ("station_id", *READING_ORDER)
    keys = readings.select(*order_by)
    queries = [
        keys.orderBy(*order_by).limit(n_head),
        keys.orderBy(*map(desc, order_by)).limit(n_tail),
    ]
    head_rows, tail_rows = run_concurrently(spark, [query.collect for query in queries])
    position_rows = [
        (section, position, row.reading_id)
        for section, rows in (("head", head_rows), ("tail", reversed(tail_rows)))
        for position, row in enumerate(rows, start=1)
    ]
    positions = create_local_dataframe(
        spark, position_rows, "section string, position int, reading_id bigint"
    )
    return (
        readings.filter(
            col("reading_id").isin([row.reading_id for row in head_rows + tail_rows])
        )
        .join(broadcast(positions), "reading_id")
        .select(*positions.columns, *CLEAN_COLUMNS)
    )


def sample_per_station(readings: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` readings per station by hashing their ids, independently of row order.

    The readings with the lowest hashes are selected, and those above a station's hash bound are
    pruned before sorting. Spark applies the rank limit before the shuffle, so each task emits at
    most ``size`` rows per station.
    """
    station_window = Window.partitionBy("station_id")
    sample_hash = xxhash64(lit(seed), "reading_id")
    return (
        readings.join(
            broadcast(_compute_hash_bounds(readings, sample_hash, size)),
            "station_id",
            "left",
        )
        .filter(isnull("_bound") | (sample_hash <= col("_bound")))
        .withColumn(
            "place",
            row_number().over(station_window.orderBy(sample_hash, "reading_id")),
        )
        .filter(col("place") <= size)
        .select(
            row_number().over(station_window.orderBy("reading_id")).alias("draw"),
            "reading_id",
            *CLEAN_COLUMNS,
        )
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the blank, missing, present and distinct values per text column, and find the mode."""
    value, frequency = col("value"), col("n")
    is_present = ~is_blank_or_missing(value)

    def frequency_if(condition: Column) -> Column:
        return when(condition, frequency).otherwise(0)

    return (
        _count_values(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum(frequency_if(is_blank(value))).alias("n_blank"),
            F.sum(frequency_if(value == MISSING)).alias("n_missing"),
            F.sum(frequency_if(is_present)).alias("n_present"),
            count_if(is_present).alias("n_distinct"),
            F.min(when(is_present, struct(-frequency, value)))["value"].alias(
                "top_value"
            ),
            F.max(frequency_if(is_present)).alias("top_count"),
        )
    )


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per column.

    Spark's built-in exact percentile collects all distinct values in one task. Instead, a single
    scan counts value frequencies, and every statistic is derived from those, ranked in slices.
    """
    value, total = col("value"), col("total")
    n_values = when(value.isNotNull(), col("n")).otherwise(0)
    frequencies = checkpointed(_count_values(df, columns))
    ranked = Slices.plan(frequencies, ["column_name"], ["value"]).running_sums(
        frequencies,
        {"reached": n_values},
        totals={"total": n_values, "sum": value * n_values},
    )
    mean = try_divide("sum", total)

    def get_value_at(rank: Column) -> Column:
        return F.min(when(col("reached") > rank, value))

    def compute_quantile(probability: float) -> Column:
        rank = probability * (total - 1)
        lower = get_value_at(floor(rank))
        upper = get_value_at(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    variance = try_divide(F.sum(n_values * (value - mean) ** 2), F.sum(n_values) - 1)
    return ranked.groupBy("column_name").agg(
        F.sum(n_values).alias("n_values"),
        F.sum(col("n") - n_values).alias("n_null"),
        F.max(mean).alias("mean"),
        sqrt(variance).alias("std"),
        F.min(value).alias("min_value"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )


def estimate_station_quantiles(
    readings: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Estimate the 5%, 50% and 95% quantiles per station and measure with a mergeable sketch."""
    probabilities = list(TYPICAL_RANGE_QUANTILES.values())
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n_values"),
            percentile_approx(measure, probabilities, _SKETCH_ACCURACY).alias("points"),
        )
        for measure in measures
    ]
    quantiles = [
        get("points", index).alias(name)
        for index, name in enumerate(TYPICAL_RANGE_QUANTILES)
    ]
    return (
        readings.groupBy("station_id")
        .agg(array(*summaries).alias("summaries"))
        .select("station_id", inline("summaries"))
        .filter(col("n_values") > 0)
        .select("station_id", "measure", "n_values", *quantiles)
    )


def count_non_null_by(readings: DataFrame, key: str) -> DataFrame:
    """Count the non-null values of every other clean column, grouped by non-null ``key``."""
    counts = [count(name).alias(f"n_{name}") for name in CLEAN_COLUMNS if name != key]
    return (
        readings.filter(isnotnull(key))
        .groupBy(key)
        .agg(count("*").alias("n_rows"), *counts)
    )


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency ``n`` of each (``column_name``, ``value``) pair."""
    column_name = get(nested_literal(columns, "array<string>"), "position").alias(
        "column_name"
    )
    counts = (
        df.select(posexplode(array(*columns)).alias("position", "value"))
        .groupBy("position", "value")
        .agg(count("*").alias("n"))
        .select(column_name, "value", "n")
    )
    # Add a zero count per column so that every column appears even if the input is empty.
    zero_counts = [(column, None, 0) for column in columns]
    return counts.unionByName(
        create_local_dataframe(df.sparkSession, zero_counts, counts.schema.toDDL())
    )


def _compute_hash_bounds(
    readings: DataFrame, sample_hash: Column, size: int
) -> DataFrame:
    """Compute ``_bound``, an upper bound on each station's ``size`` lowest hashes.

    Hashes are bucketed, and the minima of any ``size`` buckets come from ``size`` distinct
    readings. A station without a bound has all its readings ranked, so the largest stations take
    priority when there are too many bounds to broadcast.
    """
    max_bounds = (
        settings.BROADCAST_BYTES.of(readings.sparkSession)
        // _BROADCAST_BYTES_PER_STATION
    )
    station_window = Window.partitionBy("station_id")
    return checkpointed(
        readings.groupBy("station_id", pmod(sample_hash, lit(max(2 * size, 1))))
        .agg(F.min(sample_hash).alias("_bound"), count("*").alias("n"))
        .withColumn("place", row_number().over(station_window.orderBy("_bound")))
        .filter(col("place") == size)
        .orderBy(desc("n"))
        .limit(max_bounds)
        .select("station_id", "_bound")
    )

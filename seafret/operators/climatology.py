"""Dashboard aggregations of fog occurrence by time, location and weather conditions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    day,
    dayofweek,
    explode,
    get,
    grouping,
    grouping_id,
    isnotnull,
    lag,
    least,
    length,
    lit,
    max_by,
    month,
    regr_slope,
    sequence,
    split,
    sqrt,
    stddev_pop,
    trunc,
    try_divide,
    when,
    year,
)

from seafret.functions.cells import BLANK_PLACEHOLDER, MISSING_PLACEHOLDER
from seafret.functions.clock import pacific_clock
from seafret.functions.fog import build_fog_rule, is_foggy
from seafret.operators.corrections import drop_null_timestamps
from seafret.schemas import LABEL
from seafret.session import checkpointed, create_local_dataframe

HOURS = range(24)

_TRAILING_DAYS = 7


def count_fog_rule_branches(readings: DataFrame) -> DataFrame:
    """Count the readings classified by each branch of the fog rule, per station."""
    branches = build_fog_rule()
    matched_branch = coalesce(
        *(when(condition, name) for name, (condition, _) in branches.items())
    )
    return (
        readings.withColumn("branch", matched_branch)
        .groupBy("station_id")
        .agg(
            count("*").alias("n_readings"),
            *(count_if(col("branch") == name).alias(f"n_{name}") for name in branches),
        )
        .withColumn(
            "foggy_share",
            try_divide(
                sum(col(f"n_{name}") for name, (_, foggy) in branches.items() if foggy),
                col("n_readings") - col("n_unknown"),
            ),
        )
    )


def summarize_weather_codes(readings: DataFrame) -> DataFrame:
    """Count readings, distinct stations and fog rule outcomes for each individual weather code."""
    codes = col("weather_codes")
    foggy = col("is_foggy")
    return (
        readings.filter(~codes.isin(MISSING_PLACEHOLDER, BLANK_PLACEHOLDER))
        .withColumn("is_foggy", is_foggy())
        .withColumn("code", explode(array_distinct(split(codes, " "))))
        .filter(col("code") != "")
        .groupBy("code")
        .agg(
            count("*").alias("n_readings"),
            count_distinct("station_id").alias("n_stations"),
            count_if(codes == col("code")).alias("n_alone"),
            count_if(foggy).alias("n_foggy"),
            count_if(foggy.isNull()).alias("n_unknown"),
            count_if(~foggy).alias("n_clear"),
        )
    )


def aggregate_fog_by_month(evenings: DataFrame) -> DataFrame:
    """Compute evening counts, fog frequency and the longest fog streak per station and month."""
    # Encode the month's foggy days as a bitmask, so a streak is a run of consecutive set bits.
    foggy_day_bit = call_function(
        "shiftleft", col(LABEL).cast("bigint"), day("local_date")
    )
    streaks = split(F.bin(coalesce(bit_or(foggy_day_bit), lit(0))), "0")
    return evenings.groupBy(
        "station_id", trunc("local_date", "month").alias("month_start")
    ).agg(
        count("*").alias("n_evenings"),
        count(LABEL).alias("n_labelled"),
        count_if(LABEL).alias("n_foggy"),
        _fraction_true(LABEL).alias("fog_frequency"),
        length(array_max(streaks)).alias("longest_streak"),
    )


def compute_fog_trend(evenings: DataFrame) -> DataFrame:
    """Compute the mean, OLS slope and latest change of each station's monthly fog frequency."""
    frequency = col("fog_frequency")
    month_index = 12 * year("month_start") + month("month_start")
    station_window = Window.partitionBy("station_id").orderBy("month_start")
    return (
        aggregate_fog_by_month(evenings)
        .filter(frequency.isNotNull())
        .withColumn("change", frequency - lag(frequency).over(station_window))
        .groupBy("station_id")
        .agg(
            count("*").cast("int").alias("n_months"),
            avg(frequency).alias("mean_frequency"),
            regr_slope(frequency, month_index).alias("slope_per_month"),
            max_by("change", "month_start").alias("last_change"),
        )
    )


def build_daily_calendar(evenings: DataFrame) -> DataFrame:
    """Return the daily and trailing 7-day fog frequency for every date in the labelled range."""
    daily_df = checkpointed(
        evenings.filter(isnotnull(LABEL))
        .groupBy("local_date")
        .agg(count("*").alias("n_labelled"), count_if(LABEL).alias("n_foggy"))
    )
    # Explode each date into itself and the next six to get rolling sums without a global sort.
    exploded_df = daily_df.withColumn(
        "age", explode(sequence(lit(0), lit(_TRAILING_DAYS - 1)))
    )
    is_same_day = col("age") == 0
    rolling_df = exploded_df.groupBy(
        date_add("local_date", "age").alias("local_date")
    ).agg(
        F.sum(when(is_same_day, col("n_labelled"))).alias("n_labelled"),
        F.sum(when(is_same_day, col("n_foggy"))).alias("n_foggy"),
        (F.sum("n_foggy") / F.sum("n_labelled")).alias("foggy_share_7d"),
    )
    date_range_df = daily_df.agg(
        sequence(F.min("local_date"), F.max("local_date")).alias("dates")
    )
    return (
        date_range_df.select(explode("dates").alias("local_date"))
        .join(rolling_df, "local_date", "left")
        .fillna(0, ["n_labelled", "n_foggy"])
        .select(
            "local_date",
            dayofweek("local_date").alias("day_of_week"),
            "n_labelled",
            "n_foggy",
            try_divide("n_foggy", "n_labelled").alias("foggy_share"),
            "foggy_share_7d",
        )
    )


def compute_humidity_correlation(readings: DataFrame) -> DataFrame:
    """Compute the humidity-fog Pearson correlation per station and overall (null station ID)."""
    humidity = col("humidity_percent")
    foggy = col("is_foggy")
    valid_df = (
        _filter_known_fog_status(readings)
        .filter(humidity.isNotNull())
        .select("station_id", humidity, foggy)
    )
    # An all-null row affects no aggregate but guarantees a grand total row even for empty input.
    null_row_df = create_local_dataframe(
        readings.sparkSession, [(None, None, None)], valid_df.schema.toDDL()
    )
    foggy_mean = avg(when(foggy, humidity))
    clear_mean = avg(when(~foggy, humidity))
    frequency = _fraction_true("is_foggy")
    # Fog is binary, so use the point-biserial formula based on the two group means.
    correlation = try_divide(
        (foggy_mean - clear_mean) * sqrt(frequency * (1 - frequency)),
        stddev_pop(humidity),
    )
    return (
        valid_df.unionByName(null_row_df)
        .rollup("station_id")
        .agg(
            count(foggy).alias("n_readings"),
            count_if(foggy).alias("n_foggy"),
            foggy_mean.alias("humidity_foggy"),
            clear_mean.alias("humidity_clear"),
            when(F.min(humidity) < F.max(humidity), correlation).alias("correlation"),
            (grouping("station_id") == 1).alias("is_pooled"),
        )
        .filter(col("is_pooled") | (col("n_readings") > 0))
        .drop("is_pooled")
    )


def count_fog_by_hour(readings: DataFrame) -> DataFrame:
    """Count classified (``n``) and foggy readings per station, Pacific calendar month and hour."""
    clock = pacific_clock()
    classified_df = _filter_known_fog_status(
        drop_null_timestamps(readings)
    ).withColumns({"month": month(clock.date), "hour": clock.hour})
    return classified_df.groupBy("station_id", "month", "hour").agg(
        count("*").alias("n"), count_if("is_foggy").alias("n_foggy")
    )


def pivot_fog_by_month_and_hour(readings: DataFrame) -> DataFrame:
    """Pivot fog frequency into one column per Pacific hour, for each station and calendar month."""
    frequency = col("n_foggy") / col("n")
    hour_columns = [
        F.max(when(col("hour") == h, frequency)).alias(f"h{h:02d}") for h in HOURS
    ]
    by_station_month = count_fog_by_hour(readings).groupBy("station_id", "month")
    return by_station_month.agg(F.sum("n").alias("n_readings"), *hour_columns)


def aggregate_fog_by_humidity_and_wind(readings: DataFrame) -> DataFrame:
    """Compute fog frequency per 10-percentage-point humidity band and wind sector."""
    humidity = col("humidity_percent")
    direction = col("wind_direction_deg")
    humidity_band = least(humidity - humidity % 10, lit(90)).cast("int")
    wind_sector = (
        when(col("wind_speed_kt") == 0, "calm")
        .when(direction.isNull() | ~direction.between(0, 360), "unknown")
        .when((direction < 45) | (direction >= 315), "N")
        .when(direction < 135, "E")
        .when(direction < 225, "S")
        .otherwise("W")
    )
    return (
        _filter_known_fog_status(readings.filter(humidity.between(0, 100)))
        .groupBy(humidity_band.alias("humidity_band"), wind_sector.alias("wind_sector"))
        .agg(
            count("*").alias("n_readings"),
            count_if("is_foggy").alias("n_foggy"),
            _fraction_true("is_foggy").alias("foggy_share"),
        )
    )


def aggregate_by_network_and_season(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate labelled evenings by network and season, with subtotals and a grand total."""
    station_counts_df = (
        days.filter(isnotnull(LABEL))
        .groupBy("station_id", "season")
        .agg(count("*").alias("n_evenings"), count_if(LABEL).alias("n_foggy"))
        .join(stations.select("station_id", "network"), "station_id", "left")
        .fillna("unknown", ["network"])
    )
    grouping_levels = lit(["network_season", "network", "season", "all"])
    totals_df = station_counts_df.cube("network", "season").agg(
        get(grouping_levels, grouping_id().cast("int")).alias("level"),
        F.sum("n_evenings").alias("n_evenings"),
        F.sum("n_foggy").alias("n_foggy"),
        count_distinct("station_id").alias("n_stations"),
        (F.sum("n_foggy") / F.sum("n_evenings")).alias("fog_frequency"),
    )
    return totals_df.filter(col("n_evenings") > 0).select(
        "level", *totals_df.drop("level").columns
    )


def _filter_known_fog_status(readings: DataFrame) -> DataFrame:
    return readings.withColumn("is_foggy", is_foggy()).filter(isnotnull("is_foggy"))


def _fraction_true(flag_column: str) -> Column:
    return avg(col(flag_column).cast("double"))

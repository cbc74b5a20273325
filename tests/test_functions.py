"""Tests comparing column expressions with Python's parsing, datetime handling and arithmetic."""

import datetime as dt
import itertools
import math
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, struct

from seafret.functions import cells, clock, fog, numbers
from seafret.session import create_local_dataframe
from tests.rows import make_dataframe, reading, utc


def evaluate(spark, expression: Column, values, data_type: str) -> list:
    """Evaluate ``expression`` over ``values``, supplied as column ``x``."""
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(expression.alias("y")).toArrow()["y"].to_pylist()


def python_number(text: str) -> float | None:
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value if math.isfinite(value) and set(text) <= set("0123456789+-.eE ") else None
    )


def test_numeric_parsing_matches_python(spark):
    texts = [
        "".join(t)
        for n in range(5)
        for t in itertools.product("19+-.e ,Md\n", repeat=n)
    ]
    texts += [
        "1e999",
        "9" * 400,
        "0." + "3" * 400,
        "NaN",
        "Infinity",
        "0x1p3",
        "1_0",
        "٥",
    ]
    expected = list(map(python_number, texts))
    assert evaluate(spark, cells.to_number(col("x")), texts, "string") == expected
    assert evaluate(spark, cells.to_numbers(["x", "x"])[1], texts, "string") == expected
    is_invalid = [
        number is None and text not in ("", "M")
        for text, number in zip(texts, expected)
    ]
    assert (
        evaluate(spark, cells.any_invalid_number(["x", "x"]), texts, "string")
        == is_invalid
    )


def test_timestamp_parsing_requires_valid_time_and_exact_format(spark):
    valid = [
        "2024-02-29 23:59",
        "2024-03-10 02:30:15",
        "2023-10-01 02:30",
        "1582-10-10 00:00",
    ]
    invalid = [
        "2023-02-29 10:00",
        "2024-01-01 24:00",
        "2024-01-01 10:00:60",
        "2024-01-01",
        "M",
        None,
    ]
    invalid += [
        "2024-01-01T10:00",
        " 2024-01-01 10:00",
        "2024-01-01 10:00\n",
        "2024-01-01 10:00Z",
    ]
    timestamps = evaluate(
        spark, cells.to_utc_timestamp(col("x")), valid + invalid, "string"
    )
    assert timestamps == [*map(utc, valid), *[None] * len(invalid)]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
@example(
    [
        0.49999999999999994,
        0.5,
        -0.5,
        1500.5,
        2.5,
        2.0**52 + 1,
        2.0**63,
        -(2.0**63),
        1e30,
    ]
)
def test_altitudes_round_half_away_from_zero(spark, values):
    rounded = [int(Decimal(value).to_integral_value(ROUND_HALF_UP)) for value in values]
    expected = [integer if -(2**63) <= integer < 2**63 else None for integer in rounded]
    assert (
        evaluate(spark, numbers.round_to_bigint(col("x")), values, "double") == expected
    )


def test_unit_conversions_return_null_on_overflow(spark):
    assert evaluate(
        spark, numbers.fahrenheit_to_celsius(col("x")), [212.0, 1e308], "double"
    ) == [100.0, None]
    assert evaluate(spark, numbers.miles_to_km(col("x")), [-1.5e308], "double") == [
        None
    ]


@pytest.mark.parametrize("zone", [None, clock.PACIFIC_TZ, "Asia/Kathmandu"])
def test_wall_clock_handles_dst_and_pre_epoch_timestamps(spark, zone):
    starts = map(
        utc, ("2023-11-05 06:00", "2024-03-10 07:00", "1969-12-31 21:59:59.999999")
    )
    timestamps = [
        start + dt.timedelta(minutes=30 * n) for start in starts for n in range(10)
    ]
    local_times = [
        timestamp.astimezone(ZoneInfo(zone or "UTC")) for timestamp in timestamps
    ]
    wall_clock = clock.WallClock("x", zone)
    fields = struct(
        wall_clock.datetime, wall_clock.date, wall_clock.hour, wall_clock.minute_of_day
    )
    assert [
        tuple(row.values()) for row in evaluate(spark, fields, timestamps, "timestamp")
    ] == [
        (
            time.replace(tzinfo=None),
            time.date(),
            time.hour,
            60 * time.hour + time.minute,
        )
        for time in local_times
    ]


def test_maps_months_to_seasons(spark):
    seasons = evaluate(
        spark, clock.season(col("x")), [2, 3, 5, 6, 8, 9, 11, 12, None], "int"
    )
    assert seasons == "winter spring spring summer summer fall fall winter fall".split()


def test_is_foggy_returns_true_false_or_null(spark):
    cases = [
        ({"sky_cover_1": "OVC", "sky_altitude_1_ft": 1500.49}, True),
        ({"sky_cover_1": "OVC", "sky_altitude_1_ft": 1500.5}, False),
        ({"sky_cover_1": "OVC", "sky_altitude_2_ft": 100.0}, False),
        ({"sky_cover_1": "ovc", "sky_altitude_1_ft": 100.0}, False),
        ({"sky_cover_3": "OVC", "sky_altitude_3_ft": 900.0}, True),
        (
            {"sky_cover_1": "<NA>", "sky_cover_2": "OVC", "sky_altitude_2_ft": 900.0},
            True,
        ),
        ({"sky_cover_1": "<NA>", "visibility_miles": 0.31}, True),
        ({"sky_cover_1": "<NA>", "visibility_miles": 0.32}, None),
        (
            {"sky_cover_1": "<NA>", "visibility_miles": None, "weather_codes": "FG"},
            True,
        ),
        ({"sky_cover_1": "<NA>", "weather_codes": "BR FG"}, None),
        ({"sky_cover_1": "nan", "visibility_miles": 0.1}, False),
        ({"sky_cover_1": None, "weather_codes": "FG"}, False),
    ]
    readings_df = make_dataframe(
        spark, "readings", [reading(None, **values) for values, _ in cases]
    )
    assert readings_df.select(fog.is_foggy()).collect() == [
        (expected,) for _, expected in cases
    ]

"""Tests for building training rows from readings, using cases small enough to verify by hand."""

import datetime as dt

import pytest

from seafret.operators import training
from seafret.schemas import YESTERDAY_FEATURES
from tests.rows import foggy_reading, make_dataframe, parse_pacific_time, reading


def make_humidity_reading(
    day_and_time: str | None, humidity: float | None, **overrides
) -> dict:
    """Build a January 2024 reading that tests can identify by its humidity."""
    return reading(
        day_and_time and parse_pacific_time(f"2024-01-{day_and_time}"),
        humidity_percent=humidity,
        **overrides,
    )


CASES = {
    "hour 19 wins": [
        make_humidity_reading("01 18:59", 1),
        make_humidity_reading("01 19:50", 2),
        make_humidity_reading("01 19:55", 3),
    ],
    "else the earliest": [
        make_humidity_reading("01 20:10", 1),
        make_humidity_reading("01 18:40", 2),
        make_humidity_reading("01 19:00", None),
    ],
    "lowest id on a tie": [
        make_humidity_reading("01 19:00", 2),
        make_humidity_reading("01 19:00", 1),
    ],
    "window edges": [
        make_humidity_reading("01 18:29:59", 1),
        make_humidity_reading("01 20:59:59", 2),
        make_humidity_reading("02 21:00", 3),
    ],
    "seven of ten": [foggy_reading(parse_pacific_time("2024-01-01 19:00"))] * 7
    + [make_humidity_reading("01 18:30", 1)] * 3
    + [make_humidity_reading("01 19:30", 1, sky_cover_1="<NA>")] * 5,
    "daytime before": [
        make_humidity_reading(f"01 {hour:02d}:00", hour) for hour in (3, 7, 10, 19, 22)
    ],
    "long silence": [
        make_humidity_reading("01 19:00", 3),
        make_humidity_reading("01 23:00", 6),
        make_humidity_reading("20 19:00", 12),
    ],
    "untimed before": [
        make_humidity_reading(None, 50),
        make_humidity_reading(None, 2),
        make_humidity_reading(None, None),
        make_humidity_reading("01 19:00", 4),
    ],
    "yesterdays": [make_humidity_reading(f"0{day} 19:00", day) for day in (1, 2, 4, 6)]
    + [make_humidity_reading("05 19:00", 5, sky_cover_1="<NA>")],
}


@pytest.fixture(scope="module")
def evening(spark):
    """Return a function that looks up a training row by case name and day of month."""
    readings = [
        row | {"station_id": name} for name, rows in CASES.items() for row in rows
    ]
    training_rows = training.build_from_readings(
        make_dataframe(spark, "readings", readings)
    ).collect()
    rows_by_key = {(row.station_id, row.local_date): row for row in training_rows}
    return lambda case, day=1: rows_by_key.get((case, dt.date(2024, 1, day)))


@pytest.mark.parametrize(
    "case", ["hour 19 wins", "else the earliest", "lowest id on a tie", "window edges"]
)
def test_selects_representative_evening_reading(evening, case):
    assert evening(case).humidity_percent == 2
    assert evening(case, 2) is None


def test_evening_is_foggy_at_70_percent_of_labelled_readings(evening):
    row = evening("seven of ten")
    assert (row.fog_fraction, row.is_foggy_at_7pm) == (0.7, True)


@pytest.mark.parametrize(
    ("case", "day", "lag", "mean"),
    [
        ("daytime before", 1, 10, 12),
        ("long silence", 20, 6, 7),
        ("untimed before", 1, None, 3),
    ],
)
def test_lags_and_rolling_means_use_row_based_windows(evening, case, day, lag, mean):
    row = evening(case, day)
    assert (row.humidity_lag_1hr, row.humidity_avg_3hr) == (lag, mean)


def test_yesterday_features_use_labelled_row_from_previous_date(evening):
    assert evening("yesterdays", 2).humidity_7pm_yesterday == 1
    assert evening("yesterdays", 5).humidity_7pm_yesterday == 4
    for day in (1, 4, 6):
        assert {evening("yesterdays", day)[name] for name in YESTERDAY_FEATURES} == {
            None
        }

"""Date and time expressions that are independent of the session time zone."""

import datetime as dt
import zoneinfo
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    call_function,
    coalesce,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    split,
    timestamp_add,
    timestamp_micros,
    try_make_timestamp_ltz,
    unix_date,
    unix_micros,
    when,
)

from seafret.functions.numbers import floor_div

PACIFIC_TZ = "America/Los_Angeles"

# Durations in microseconds, the unit of Spark's timestamps.
MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MINUTES_PER_DAY = DAY // MINUTE

# Months by season. Any other month, including null, defaults to fall.
_SEASON_MONTHS = {"winter": (12, 1, 2), "spring": (3, 4, 5), "summer": (6, 7, 8)}

# Sentinel epoch day for null dates. It precedes all valid days to match nulls-first ordering.
NULL_EPOCH_DAY = -(2**31)


class WallClock:
    """Local date and time fields of ``timestamp`` in ``timezone`` (default: UTC)."""

    def __init__(self, timestamp: Column | str, timezone: Column | str | None = None):
        local_ts = (
            timestamp if timezone is None else from_utc_timestamp(timestamp, timezone)
        )
        self._micros = unix_micros(local_ts)

    @property
    def datetime(self) -> Column:
        """The local date and time as a ``TIMESTAMP_NTZ``."""
        epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return timestamp_add("MICROSECOND", self._micros, epoch)

    @property
    def date(self) -> Column:
        """The calendar date."""
        return date_from_unix_date(floor_div(self._micros, DAY).cast("int"))

    @property
    def hour(self) -> Column:
        """The hour, from 0 to 23."""
        return self._since_midnight(HOUR)

    @property
    def minute_of_day(self) -> Column:
        """The minute of the day, computed as ``60 * hour + minute``."""
        return self._since_midnight(MINUTE)

    def _since_midnight(self, unit: int) -> Column:
        return call_function("div", pmod(self._micros, lit(DAY)), lit(unit)).cast("int")


def pacific_clock() -> WallClock:
    """Return a ``WallClock`` for the ``timestamp`` column in Pacific time."""
    return WallClock("timestamp", PACIFIC_TZ)


def utc_midnight(day: dt.date) -> Column:
    """Return the timestamp of the start of ``day`` in UTC."""
    return timestamp_micros(lit((day - dt.date(1970, 1, 1)).days * DAY))


def in_date_range(timestamp: Column, start: dt.date, end: dt.date) -> Column:
    """Return true if ``timestamp`` is in the half-open UTC date range ``[start, end)``."""
    return (timestamp >= utc_midnight(start)) & (timestamp < utc_midnight(end))


def floor_timestamp(timestamp: Column | str, interval: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` microseconds."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval)))


def elapsed(start: Column | str, end: Column | str, unit: int) -> Column:
    """Return the fractional duration from ``start`` to ``end``, measured in ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / unit


def to_epoch_day(date: Column | str) -> Column:
    """Return the number of days since 1970-01-01, or ``NULL_EPOCH_DAY`` for a null date."""
    return coalesce(unix_date(date), lit(NULL_EPOCH_DAY)).cast("bigint")


def season(month: Column) -> Column:
    """Map a month number to its meteorological season."""
    branches = [
        when(month.isin(*months), name) for name, months in _SEASON_MONTHS.items()
    ]
    return coalesce(*branches, lit("fall"))


def is_valid_timezone(timezone: Column) -> Column:
    """Return true for an exact IANA time zone name that Spark supports (not 'PST' or '+02')."""
    is_iana_name = array_contains(split(lit(_get_timezone_names()), " "), timezone)
    dummy_time_parts = [lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    return (
        is_iana_name & try_make_timestamp_ltz(*dummy_time_parts, timezone).isNotNull()
    )


@cache
def _get_timezone_names() -> str:
    return " ".join(sorted(zoneinfo.available_timezones()))

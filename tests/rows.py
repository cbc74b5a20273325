"""Helpers for building small input tables. All stations, readings and requests are synthetic."""

import datetime as dt
import json
from collections.abc import Iterable
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seafret.schemas import FEATURES, RAW_COLUMNS, TABLE_SCHEMAS

HEADER = ",".join(RAW_COLUMNS)
PREAMBLE = [f"# note {number}" for number in range(5)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(dtype) for name, dtype in _ARROW_TYPES.items()
}


def utc(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def parse_pacific_time(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as Pacific local time and convert it to UTC."""
    local_time = dt.datetime.fromisoformat(text).replace(
        tzinfo=ZoneInfo("America/Los_Angeles")
    )
    return local_time.astimezone(dt.UTC)


def reading(timestamp: dt.datetime | None, **values) -> dict:
    """Build a clear-sky reading with all core sensor values populated."""
    return {
        "station_id": "A",
        "timestamp": timestamp,
        "loaded_at": timestamp or utc("2024-01-01"),
        "temp_f": 50.0,
        "humidity_percent": 80.0,
        "visibility_miles": 10.0,
        "sky_cover_1": "CLR",
    } | values


def foggy_reading(timestamp: dt.datetime | None, **values) -> dict:
    """Build a reading with a low overcast layer."""
    return reading(timestamp, sky_cover_1="OVC", sky_altitude_1_ft=300.0) | values


def make_report(**cells) -> dict:
    """Build a raw report whose default values pass the strict casts."""
    defaults = {
        "station": "A",
        "valid": "2024-01-01 12:00",
        "tmpf": "50.0",
        "skyc1": "CLR",
    }
    return dict.fromkeys(RAW_COLUMNS, "M") | defaults | cells


def make_report_line(**cells) -> str:
    """Build a raw report formatted as a CSV line of a station file."""
    return ",".join(make_report(**cells)[name] or "" for name in RAW_COLUMNS)


def make_station_file(lines: Iterable[str], line_ending: str = "\n") -> str:
    """Build the contents of a well-formed station file from the given report lines."""
    return "".join(line + line_ending for line in (*PREAMBLE, HEADER, *lines))


def download(body: str | None, **values) -> dict:
    """Build a download attempt record for one station and one day."""
    return {
        "station": "A",
        "range_start": dt.date(2024, 1, 1),
        "range_end": dt.date(2024, 1, 2),
        "fetched_at": utc("2024-01-03"),
        "body": body,
    } | values


def make_request_body(without: Iterable[str] = (), **overrides) -> str:
    """Build a request body from valid defaults, omitting ``without`` and applying ``overrides``."""
    return json.dumps(
        {name: 1.0 for name in FEATURES if name not in without} | overrides
    )


def with_ids(rows: Iterable[dict], id_column: str) -> list[dict]:
    """Add sequential IDs starting at 1 in ``id_column``, preserving any existing IDs."""
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, start=1)]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``; missing non-ID columns are null."""
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(", ")]
    first_column, first_type = fields[0]
    rows = with_ids(rows, first_column) if first_type == "bigint" else list(rows)
    return pa.Table.from_pylist(
        rows, pa.schema((n, _ARROW_TYPES[dtype]) for n, dtype in fields)
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from ``rows`` with the schema of the input table ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_input_file(
    data_dir: str | Path, table_name: str, rows: Iterable[dict]
) -> Path:
    """Append ``rows`` to an input table as a new Parquet file and return the file's path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / "_draft"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    return temp_path.rename(path)

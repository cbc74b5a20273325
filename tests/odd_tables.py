"""A small dataset dense with edge cases and data quality issues that are rare in real feeds.

All data is synthetic, including the deliberately malformed files and request bodies.
"""

import datetime as dt
import math
import random
from functools import cache

from seafret.schemas import FEATURES, FORM_INPUTS, RAW_COLUMN_MAPPING, LABEL
from tests.rows import (
    HEADER,
    PREAMBLE,
    download,
    parse_pacific_time,
    make_report,
    make_report_line,
    make_request_body,
    make_station_file,
    utc,
    with_ids,
)

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
STATIONS = ("HOT", "A", "a", "A ", "～", "\U0001f32b")

# Starts of three-day windows around both DST transitions, year end and the study range boundaries.
_FIRST_DAYS = ("2023-07-30", "2023-11-04", "2023-12-30", "2024-03-09", "2024-08-30")
_BOUNDARY_TIMES = (
    "01:30",
    "18:29:59",
    "18:30",
    "18:59",
    "19:00",
    "19:50",
    "20:59:59",
    "21:00",
)
_SKY_COVERS = (
    "OVC",
    "OVC",
    "OVC",
    "<NA>",
    "<NA>",
    "CLR",
    "BKN",
    "ovc",
    "VV ",
    "nan",
    None,
)
_ALTITUDES = (200.0, 500.5, 900.0, 1500.0, 1500.49, 1500.5, 2000.4, -0.5, 1e30, None)
_VALUES_BY_COLUMN = {
    "longitude": (-122.5, -122.4, None),
    "latitude": (37.5, 37.6, None),
    "temp_f": (48.2, 50.0, 55.4, 57.0, 60.8, -99.0, None),
    "dewpoint_f": (44.6, 50.0, 59.0, None),
    "humidity_percent": (0.0, 59.99, 60.0, 87.5, 99.0, 100.0, 104.5, -1.0, None),
    "wind_direction_deg": (0.0, 44.9, 45.0, 135.0, 225.0, 315.0, 360.0, 361.0, None),
    "wind_speed_kt": (0.0, 4.0, 12.0, None),
    "precip_1hr_in": (0.0, 0.01, None),
    "altimeter_inhg": (29.9, 29.92, 30.01, None),
    "visibility_miles": (0.25, 0.31, 0.32, 5.0, 10.0, -1.0, None),
    "wind_gust_kt": (3.0, 20.0, None),
    **{f"sky_cover_{layer}": _SKY_COVERS for layer in (1, 2, 3)},
    **{f"sky_altitude_{layer}_ft": _ALTITUDES for layer in (1, 2, 3)},
    "weather_codes": (
        "FG",
        "FG ",
        "fg",
        "BR FG",
        "BR  BR -RA",
        "<NA>",
        "nan",
        "",
        None,
    ),
    "feels_like_f": (50.0, None),
}
_EDGE_CASE_NUMBERS = (
    *(
        "T",
        "1/4",
        "51,8",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1e999",
        "9" * 400,
        "٥",
        " ",
        ".",
    ),
    *("1e3", " 55.40 ", "+.5", "5.", "-0", "1E-2", "", None, " M", "1\n", "\t1", "1 2"),
)
_EDGE_CASE_TIMESTAMPS = (
    *("M", "", None, "valid", "2024-02-30 10:00", "2024-01-01", "2024-1-1 1:00"),
    *(
        "2024-01-01T10:00",
        "2024-01-01 10:00 ",
        "2024-01-01 10:61",
        "2024-02-29 23:59:59",
    ),
)
_EDGE_CASE_TEXTS = (
    " M",
    "m",
    'say "fog"',
    "a,b",
    "#1",
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    " ",
)


@cache
def odd_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(7)
    readings = _generate_readings(rng)
    reports = _generate_reports(rng, readings)
    return {
        "readings": readings,
        "raw_reports": reports,
        "downloads": _generate_downloads(rng, reports),
        "stations": _generate_stations(),
        "evening_archive": generate_training_rows(rng, STATIONS, 90, null_share=0.3),
        "score_requests": _generate_requests(rng),
        "whatif_forms": _generate_forms(rng),
        "holdout_scores": _generate_scores(rng),
        "model_runs": with_ids(_generate_training_runs(), "run_id"),
        "saved_models": _generate_models(rng),
        "saved_trees": with_ids(
            (_generate_tree(rng, depth) for depth in (0, 1, 3, 5, 5, 6)), "tree_id"
        ),
    }


def generate_training_rows(
    rng: random.Random, stations: tuple[str, ...], n_days: int, null_share: float = 0.0
) -> list[dict]:
    """Generate training rows from mid-July 2022, with fog likelier in high humidity and low wind."""
    rows = []
    for station in stations:
        for day_offset in rng.sample(range(n_days + n_days // 5), n_days):
            date = dt.date(2022, 7, 15) + dt.timedelta(days=day_offset)
            row = {name: round(rng.gauss(10, 3), 2) for name in FEATURES}
            odds = math.exp(row["humidity_percent"] - row["wind_speed_mps"])
            is_foggy = rng.random() < odds / (1 + odds)
            row |= {
                "local_date": date,
                "station_id": station,
                "temp_delta_1hr": row["temp_c"] - row["temp_c_lag_1hr"],
                "precip_1hr_in": 0.1,
                "is_night": False,
                "month": date.month,
                "season": "summer" if date.month < 9 else "fall",
                "is_foggy_at_7pm_yesterday": rng.random() < 0.4,
                LABEL: is_foggy,
                "fog_fraction": float(is_foggy),
            }
            if rng.random() < null_share:
                nullable_columns = (
                    LABEL,
                    "is_foggy_at_7pm_yesterday",
                    "dewpoint_c",
                    "fog_fraction",
                )
                row[rng.choice(nullable_columns)] = None
            rows.append(row)
    return rows


def _generate_readings(rng: random.Random) -> list[dict]:
    start_dates = map(dt.date.fromisoformat, _FIRST_DAYS)
    days = [start + dt.timedelta(days=n) for start in start_dates for n in range(3)]
    keys = [("UNTIMED", None)] * 3 + [("ONCE", parse_pacific_time("2024-03-10 19:00"))]
    for station in STATIONS:
        keys += [(station, None)] * 4
        for day in days:
            half_hours = rng.sample(range(48), rng.choice((0, 1, 4, 20)))
            times = [f"{n // 2:02d}:{n % 2 * 30:02d}" for n in half_hours]
            times += rng.sample(_BOUNDARY_TIMES, rng.choice((0, 1, 3, 8)))
            keys += [(station, parse_pacific_time(f"{day} {time}")) for time in times]
    burst_start = parse_pacific_time("2023-11-05 18:00")
    keys += [("HOT", burst_start + dt.timedelta(seconds=41 * n)) for n in range(300)]
    keys += [("HOT", parse_pacific_time("2023-12-31 19:10"))] * 150
    rows = [
        {"station_id": station, "timestamp": timestamp}
        | {name: rng.choice(values) for name, values in _VALUES_BY_COLUMN.items()}
        for station, timestamp in keys
    ]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    delays = [dt.timedelta(days=n) for n in (0, 0, 0, 0, 0, 0, -1, 400)]
    load_times = (
        (row["timestamp"] or utc("2024-01-01")) + rng.choice(delays) for row in rows
    )
    return with_ids(
        (row | {"loaded_at": ts} for row, ts in zip(rows, load_times)), "reading_id"
    )


def _generate_reports(rng: random.Random, readings: list[dict]) -> list[dict]:
    def to_raw_report(reading: dict) -> dict:
        values = {
            raw_name: reading[name]
            for raw_name, (name, _) in RAW_COLUMN_MAPPING.items()
        }
        cells = {
            raw_name: "M" if value is None else str(value)
            for raw_name, value in values.items()
        }
        timestamp = values[
            "valid"
        ] and f"{values['valid']:%Y-%m-%d %H:%M:%S}".removesuffix(":00")
        return make_report(
            **cells | {"valid": timestamp, "dwpf": str(rng.randrange(40, 44))}
        )

    rows = [to_raw_report(reading) for reading in rng.sample(readings, 500)]
    rows += [row | {"station": "NEW"} for row in rows[:30]]
    overrides = [
        {column: text}
        for column in ("tmpf", "skyl2", "feel", "mslp")
        for text in _EDGE_CASE_NUMBERS
    ]
    overrides += [{"valid": text} for text in _EDGE_CASE_TIMESTAMPS]
    overrides += [
        {column: text} for column in ("station", "wxcodes") for text in _EDGE_CASE_TEXTS
    ]
    overrides += [
        {"station": "M"},
        {"station": None},
        {"tmpf": "T", "p01i": "T", "valid": "M"},
    ]
    rows += [rng.choice(rows[:500]) | override for override in overrides]
    rows.append({column: column for column in make_report()})
    rng.shuffle(rows)
    rows = with_ids(rows, "report_id")
    hot_key_report = make_report(
        report_id=9000, station="HOT", valid="2023-11-06 03:00", relh="90"
    )
    return rows + rng.choices(rows, k=40) + [hot_key_report | {"vsby": "1"}] * 200


def _generate_downloads(rng: random.Random, reports: list[dict]) -> list[dict]:
    lines = [make_report_line(**row) for row in reports[:400]]
    valid_line = make_report_line()
    bodies = [
        *(
            make_station_file(rng.sample(lines, 60), line_ending)
            for line_ending in ("\n", "\r\n") * 3
        ),
        *(None, "", "ERROR: busy", "error: busy", " ERROR", "<html>\n</html>", "néant"),
        make_station_file([]),
        make_station_file([]).removesuffix("\n"),
        make_station_file(
            [valid_line, "", valid_line + ",extra", valid_line[:30], HEADER, valid_line]
        ).removesuffix("\n"),
        make_station_file(
            [
                make_report_line(tmpf="50"),
                make_report_line(p01i="-0"),
                make_report_line(p01i="0"),
            ]
        ),
        "ERROR" + make_station_file([valid_line]),
        "\n".join([valid_line] * 5 + [HEADER, make_report_line(tmpf="1")]),
        "\n".join([""] * 5 + [HEADER, make_report_line(tmpf="2", wxcodes="F\rG")]),
        "\n".join([*PREAMBLE[:4], HEADER, valid_line, valid_line]),
        "\n".join([*PREAMBLE, HEADER + ",more", valid_line]),
    ]
    attempts = [
        download(
            body,
            station=rng.choice(STATIONS),
            range_end=dt.date(2024, 1, rng.choice((2, 3))),
        )
        for body in rng.sample(bodies * 2, 2 * len(bodies))
    ]
    attempts += [
        download(body, station="LATE") for body in [None, "ERROR"] * 3 + bodies[:1]
    ]
    attempts += [download(body, station="../UP") for body in ["ERROR"] * 5 + bodies[:2]]
    return with_ids(attempts, "attempt_id")


def _generate_stations() -> list[dict]:
    columns = ("station_id", "network", "longitude", "latitude", "time_zone", "tracked")
    rows = [
        ("HOT", "Coast", 179.95, 37.5, "Asia/Kathmandu", True),
        ("A", "coast", -179.95, 37.55, "America/New_York", True),
        ("a", None, 180.0, 37.73, "america/denver", False),
        ("～", "unknown", 10.0, 89.95, "PST", None),
        ("\U0001f32b", "Coast", -170.0, 89.95, "UTC", True),
        ("ONCE", "Coast", 180.01, 37.5, "+02:00", True),
        ("UNTIMED", "Coast", None, None, None, True),
        ("IDLE", "Inland", 179.95, 37.5, "America/Los_Angeles", True),
    ]
    return [dict(zip(columns, values), station_name="Made-up Point") for values in rows]


def _generate_requests(rng: random.Random) -> list[dict]:
    def make_random_body(**overrides) -> str:
        return make_request_body(
            **{name: round(rng.gauss(10, 4), 3) for name in FEATURES} | overrides
        )

    valid_body = make_request_body()
    models = ("random_forest", "logistic", "logistic_v2", "Random_Forest", None, 3)
    values = (
        True,
        False,
        "12.5",
        " -1e2 ",
        10**30,
        1e-300,
        "true",
        "nan",
        "",
        None,
        [1],
        {},
    )
    bodies = [
        *(make_random_body(model=model) for model in (*models, ["random_forest"]) * 6),
        *(make_random_body(**{rng.choice(FEATURES): value}) for value in values * 2),
        *(
            make_request_body(without=rng.sample(FEATURES, 2), model=model)
            for model in models
        ),
        *(
            None,
            "",
            "null",
            "12",
            '"text"',
            "{}",
            f"[{valid_body}]",
            valid_body[:-9],
            valid_body + valid_body,
        ),
        *(
            valid_body + " x",
            valid_body + "]",
            f"{valid_body},{valid_body}",
            f" \n{valid_body}\t",
            valid_body.replace('"', "'"),
        ),
        make_request_body(without=["month"], temp_c="warm"),
        make_request_body(without=["temp_c"], TEMP_C=1, month=None),
        make_request_body(without=["month"], nested={"month": 1}, note="x" * 5000),
        make_request_body(marker="1"),
        valid_body[:-1]
        + ', "temp_c": 30, "model": "logistic", "model": "random_forest"}',
        valid_body[:-1] + ', "temp_c": null}',
        '{"temp_c": "cold", ' + valid_body[1:],
        valid_body.replace("temp_c", "temp\\u005fc"),
    ]
    start = utc("2024-01-31 22:00")
    times = (start + dt.timedelta(minutes=rng.randrange(300)) for _ in bodies)
    rows = with_ids(
        ({"received_at": t, "body": b} for t, b in zip(times, bodies)), "request_id"
    )
    return rng.sample(rows + rows[::7] + rows[:1] * 50, len(rows) + len(rows[::7]) + 50)


def _generate_forms(rng: random.Random) -> list[dict]:
    input_values = (8.0, 10.0, 10.0, 12.5) * 5 + (950.0, None)
    form_states = [
        {"submitted_at": utc("2024-05-01"), "n_clicks": rng.choice((0, 1, 1, 2, -1))}
        | {name: rng.choice(input_values) for name in FORM_INPUTS}
        for _ in range(60)
    ]
    rows = with_ids(form_states + form_states[:15], "form_id")
    return rows + rows[::5]


def _generate_scores(rng: random.Random) -> list[dict]:
    default_scores = (0.0, 0.1, 0.3, 0.5, 0.5, 0.7, 0.99, 1.0, None)
    run_specs = {
        1: (60, (0, 1, None), [n / 500 for n in range(501)]),
        2: (20, (0, 1, None), default_scores),
        3: (5, (1,), default_scores),
        4: (5, (0,), (0.1, 0.5)),
        5: (10, (0, 1), (0.2,)),
        6: (2, (None,), default_scores),
        99: (10, (0, 1), default_scores),
    }
    rows = [
        {
            "run_id": run_id,
            "station_id": station,
            "local_date": dt.date(2020, 1, 1) + dt.timedelta(days=day_offset),
            "label": rng.choice(labels),
            "score": rng.choice(scores),
        }
        for run_id, (n_days, labels, scores) in run_specs.items()
        for station in STATIONS
        for day_offset in range(n_days)
    ]
    return rows + rows[::4]


def _generate_training_runs() -> list[dict]:
    names = (
        "logistic",
        "logistic",
        "random_forest",
        "random_forest",
        "logistic",
        "Logistic",
        "x",
    )
    times = (utc(f"2020-06-0{day}") for day in (3, 1, 1, 1, 1, 2, 2))
    return [
        {"model_name": name, "trained_at": time} for name, time in zip(names, times)
    ]


def _generate_models(rng: random.Random) -> list[dict]:
    return [
        {
            "model_name": name,
            "features": list(FEATURES),
            "means": [rng.uniform(8, 12) for _ in FEATURES],
            "scales": [rng.uniform(2, 4) for _ in FEATURES],
            "coefficients": [
                rng.gauss(0, 0.3) for _ in FEATURES if name != "random_forest"
            ],
            "intercept": rng.gauss(0, 1),
        }
        for name in ("random_forest", "logistic", "logistic_v2")
    ]


def _generate_tree(rng: random.Random, depth: int) -> dict:
    nodes = []

    def build_subtree(levels: int) -> int:
        index = len(nodes)
        nodes.append((-1, 0.0, -1, -1, rng.random()))
        if levels > 0:
            split = (rng.randrange(len(FEATURES)), rng.gauss(0, 1))
            nodes[index] = (
                *split,
                build_subtree(levels - 1),
                build_subtree(levels - rng.choice((1, 2))),
                0.5,
            )
        return index

    build_subtree(depth)
    columns = ("split_feature", "threshold", "left_child", "right_child", "fog_share")
    return dict(zip(columns, map(list, zip(*nodes))))

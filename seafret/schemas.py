"""Column names and declared schemas of the input tables."""

# Raw report columns, in the order the weather service sends them.
RAW_COLUMNS = (
    "station",
    "valid",
    "lon",
    "lat",
    "tmpf",
    "dwpf",
    "relh",
    "drct",
    "sknt",
    "p01i",
    "alti",
    "mslp",
    "vsby",
    "gust",
    "skyc1",
    "skyc2",
    "skyc3",
    "skyc4",
    "skyl1",
    "skyl2",
    "skyl3",
    "skyl4",
    "wxcodes",
    "ice_accretion_1hr",
    "ice_accretion_3hr",
    "ice_accretion_6hr",
    "peak_wind_gust",
    "peak_wind_drct",
    "peak_wind_time",
    "feel",
    "metar",
    "snowdepth",
)

# Raw columns retained by cleaning, mapped to their warehouse name and type.
RAW_COLUMN_MAPPING = {
    "station": ("station_id", "string"),
    "valid": ("timestamp", "timestamp"),
    "lon": ("longitude", "double"),
    "lat": ("latitude", "double"),
    "tmpf": ("temp_f", "double"),
    "dwpf": ("dewpoint_f", "double"),
    "relh": ("humidity_percent", "double"),
    "drct": ("wind_direction_deg", "double"),
    "sknt": ("wind_speed_kt", "double"),
    "p01i": ("precip_1hr_in", "double"),
    "alti": ("altimeter_inhg", "double"),
    "vsby": ("visibility_miles", "double"),
    "gust": ("wind_gust_kt", "double"),
    "skyc1": ("sky_cover_1", "string"),
    "skyc2": ("sky_cover_2", "string"),
    "skyc3": ("sky_cover_3", "string"),
    "skyl1": ("sky_altitude_1_ft", "double"),
    "skyl2": ("sky_altitude_2_ft", "double"),
    "skyl3": ("sky_altitude_3_ft", "double"),
    "wxcodes": ("weather_codes", "string"),
    "feel": ("feels_like_f", "double"),
}

CLEAN_COLUMNS = tuple(name for name, _ in RAW_COLUMN_MAPPING.values())
STAGED_COLUMNS = tuple(name for name in CLEAN_COLUMNS if name != "feels_like_f")
NUMERIC_COLUMNS = tuple(
    name for name, dtype in RAW_COLUMN_MAPPING.values() if dtype == "double"
)
SKY_LAYERS = tuple((f"sky_cover_{n}", f"sky_altitude_{n}_ft") for n in (1, 2, 3))
ALTITUDE_COLUMNS = tuple(altitude for _, altitude in SKY_LAYERS)

OBSERVATION_KEY = ("station_id", "timestamp")
EVENING_KEY = ("local_date", "station_id")
# Sort order of readings within a station; null timestamps sort first.
READING_ORDER = ("timestamp", "reading_id")

LABEL = "is_foggy_at_7pm"

# Names of the two served models. Requests that specify neither default to the logistic model.
LOGISTIC, FOREST = "logistic", "random_forest"

# Model features, in the order used by saved models and scoring requests.
FEATURES = (
    "temp_c",
    "dewpoint_c",
    "humidity_percent",
    "wind_speed_mps",
    "wind_direction_deg",
    "visibility_km",
    "altimeter_inhg",
    "precip_1hr_in",
    "temp_c_lag_1hr",
    "humidity_lag_1hr",
    "visibility_lag_1hr",
    "temp_delta_1hr",
    "humidity_delta_1hr",
    "visibility_delta_1hr",
    "temp_avg_3hr",
    "humidity_avg_3hr",
    "visibility_avg_3hr",
    "is_night",
    "month",
    "temp_c_7pm_yesterday",
    "dewpoint_c_7pm_yesterday",
    "humidity_7pm_yesterday",
    "visibility_7pm_yesterday",
    "is_foggy_at_7pm_yesterday",
)
FORM_INPUTS = FEATURES[: FEATURES.index("temp_c_lag_1hr")]
YESTERDAY_FEATURES = tuple(name for name in FEATURES if name.endswith("_yesterday"))

# Columns copied into a training row from the evening's representative reading.
EVENING_CONDITIONS = (*FEATURES[: FEATURES.index("month")], "season", "month")
TRAINING_COLUMNS = (
    *EVENING_KEY,
    *EVENING_CONDITIONS,
    LABEL,
    "fog_fraction",
    *YESTERDAY_FEATURES,
)

_TRAINING_TYPES = dict.fromkeys(TRAINING_COLUMNS, "double") | {
    "local_date": "date",
    "station_id": "string",
    "is_night": "boolean",
    "season": "string",
    "month": "int",
    LABEL: "boolean",
    "is_foggy_at_7pm_yesterday": "boolean",
}

_CLEAN_FIELDS = ", ".join(
    f"{name} {dtype}" for name, dtype in RAW_COLUMN_MAPPING.values()
)
_RAW_FIELDS = ", ".join(f"{name} string" for name in RAW_COLUMNS)
_FORM_FIELDS = ", ".join(f"{name} double" for name in FORM_INPUTS)

TABLE_SCHEMAS = {
    "readings": f"reading_id bigint, {_CLEAN_FIELDS}, loaded_at timestamp",
    "raw_reports": f"report_id bigint, {_RAW_FIELDS}",
    "downloads": (
        "attempt_id bigint, station string, range_start date, range_end date, "
        "fetched_at timestamp, body string"
    ),
    "stations": (
        "station_id string, station_name string, network string, longitude double, "
        "latitude double, time_zone string, tracked boolean"
    ),
    "evening_archive": ", ".join(
        f"{name} {dtype}" for name, dtype in _TRAINING_TYPES.items()
    ),
    "score_requests": "request_id bigint, received_at timestamp, body string",
    "whatif_forms": f"form_id bigint, submitted_at timestamp, n_clicks int, {_FORM_FIELDS}",
    "holdout_scores": "run_id bigint, station_id string, local_date date, label int, score double",
    "model_runs": "run_id bigint, model_name string, trained_at timestamp",
    "saved_models": (
        "model_name string, features array<string>, means array<double>, scales array<double>, "
        "coefficients array<double>, intercept double"
    ),
    "saved_trees": (
        "tree_id bigint, split_feature array<int>, threshold array<double>, "
        "left_child array<int>, right_child array<int>, fog_share array<double>"
    ),
}

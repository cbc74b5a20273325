"""Validate the JSON bodies of scoring requests and monitor data quality, drift and traffic.

Bodies are parsed in the stage that reads them. Requests are deduplicated afterwards, on the few
narrow columns that each result needs, so bodies are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    posexplode,
    sequence,
    substr,
    trunc,
    when,
)

from seafret.functions import json_fields
from seafret.functions.clock import HOUR, WallClock, floor_timestamp
from seafret.functions.expressions import nested_literal, evaluate_once
from seafret.ml.scaler import Scaler
from seafret.schemas import FEATURES, FOREST, LOGISTIC
from seafret.session import create_local_dataframe

ERROR_KINDS = BAD_BODY, MISSING_FIELD, BAD_VALUE = (
    "bad_body",
    "missing_field",
    "bad_value",
)
OUTLIER_Z_SCORE = 3

_STATE_COUNTS = {
    "n_missing": json_fields.MISSING,
    "n_number": json_fields.NUMBER,
    "n_coerced": json_fields.COERCED,
    "n_bad_value": json_fields.UNUSABLE,
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request with its ``model_name`` and either its 24 ``features`` or an error.

    The first invalid feature, in feature order, determines ``error_kind`` and ``failed_field``.
    """
    failed_field = col("failed_field")
    kind = col("error_kind")
    error_kind_expr = (
        when(isnull("states"), BAD_BODY)
        .when(
            _feature_state(_count_leading_valid_features()) == json_fields.MISSING,
            MISSING_FIELD,
        )
        .when(failed_field.isNotNull(), BAD_VALUE)
    )
    error_message = (
        when(kind == BAD_BODY, "The body is not a JSON object")
        .when(kind == MISSING_FIELD, format_string("Missing field: '%s'", failed_field))
        .when(
            kind == BAD_VALUE, format_string("Not a finite number: '%s'", failed_field)
        )
    )
    model_name = when(col("tag") == FOREST, FOREST).when(isnotnull("states"), LOGISTIC)
    return (
        _parse_requests(requests)
        .withColumn("failed_field", _feature_name(_count_leading_valid_features()))
        .withColumn("error_kind", error_kind_expr)
        .select(
            "request_id",
            "received_at",
            model_name.alias("model_name"),
            when(kind.isNull(), col("numbers")).alias("features"),
            kind,
            failed_field,
            error_message.alias("error"),
        )
    )


def build_field_report(requests: DataFrame) -> DataFrame:
    """Count the JSON objects in which each feature is missing, numeric, coerced or invalid."""
    pattern_counts = (
        _parse_requests(requests)
        .filter(isnotnull("states"))
        .groupBy("states")
        .agg(count_distinct("request_id").alias("n"))
    )
    # A zero-count placeholder keeps every feature in the report even when no body is valid.
    zero_rows = [(json_fields.NUMBER * len(FEATURES), 0)]
    zero_df = create_local_dataframe(
        requests.sparkSession, zero_rows, "states string, n bigint"
    )
    index = col("index")
    checks = {
        name: _feature_state(index) == state for name, state in _STATE_COUNTS.items()
    }
    checks["n_first_failure"] = _count_leading_valid_features() == index
    return (
        pattern_counts.unionByName(zero_df)
        .withColumn("index", explode(sequence(lit(0), lit(len(FEATURES) - 1))))
        .groupBy(_feature_name(index).alias("feature"), (index + 1).alias("position"))
        .agg(
            *(
                F.sum(col("n") * cond.cast("int")).alias(name)
                for name, cond in checks.items()
            )
        )
    )


def compute_feature_drift(requests: DataFrame, scaler: Scaler) -> DataFrame:
    """Measure the drift of valid requests from the scaler's means, per UTC month and feature."""
    month = trunc(WallClock("received_at").date, "month").alias("month_start")
    index, value = col("index"), col("value")
    z_score = scaler.standardise_value(value, index)
    return (
        validate_requests(requests)
        .filter(isnull("error_kind"))
        .select("request_id", month, "features")
        .distinct()
        .select("month_start", posexplode("features").alias("index", "value"))
        .groupBy("month_start", index)
        .agg(
            _feature_name(index).alias("feature"),
            count("*").alias("n_requests"),
            avg(value).alias("mean_value"),
            avg(z_score).alias("mean_z"),
            count_if(F.abs(z_score) > OUTLIER_Z_SCORE).alias("n_outliers"),
        )
        .drop("index")
    )


def aggregate_hourly_traffic(outcomes: DataFrame) -> DataFrame:
    """Count requests per UTC hour: total, successful, by error kind and served by the forest.

    ``outcomes`` must already be validated and deduplicated.
    """
    kind = col("error_kind")
    return outcomes.groupBy(
        floor_timestamp("received_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("n_requests"),
        count_if(kind.isNull()).alias("n_ok"),
        *(count_if(kind == name).alias(f"n_{name}") for name in ERROR_KINDS),
        count_if(kind.isNull() & (col("model_name") == FOREST)).alias("n_forest"),
    )


def _feature_name(index: Column) -> Column:
    return get(nested_literal(FEATURES, "array<string>"), index)


def _feature_state(index: Column) -> Column:
    return substr("states", index + 1, lit(1))


def _count_leading_valid_features() -> Column:
    """Count the features before the first invalid one."""
    return length("states") - length(
        ltrim("states", lit(json_fields.NUMBER + json_fields.COERCED))
    )


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each body into the ``numbers`` and ``states`` of its features and its model ``tag``."""
    fields = json_fields.parse_numeric_fields(col("body"), FEATURES, tag="model")
    parsed = requests.withColumn("fields", evaluate_once(fields))
    return parsed.select("request_id", "received_at", "fields.*")

"""Features for the model that updates the evening's fog probability throughout the day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, tanh

from seafret.functions.clock import pacific_clock
from seafret.functions.fog import EVENING_MINUTES
from seafret.ml.embeddings import DIMENSIONS
from seafret.operators import evenings, trends
from seafret.schemas import EVENING_KEY, LABEL

# The (centre, scale) of each feature. Scaled values pass through tanh so that outliers from a
# faulty sensor cannot dominate. Missing values become 0.
_INPUT_SCALING = {
    "temp_c": (13, 8),
    "dewpoint_c": (10, 8),
    "humidity_percent": (80, 25),
    "wind_speed_mps": (4, 5),
    "visibility_km": (10, 10),
    "altimeter_inhg": (30, 0.3),
    "pressure_delta_1": (0, 0.05),
    "pressure_delta_3": (0, 0.05),
    "inhg_per_hour": (0, 0.05),
    "is_foggy": (0.5, 1),
    "foggy_share_3": (0.5, 1),
    "foggy_share_24": (0.5, 1),
    "minutes_since_fog": (720, 1440),
    **{
        f"{measure}_delta_{hours}h": (0, scale)
        for hours in trends.DELTA_HOURS
        for measure, scale in (("temp", 8), ("humidity", 25), ("visibility", 10))
    },
}
# The effect of these features on the evening forecast depends on the time of the observation.
_TIME_INTERACTION_FEATURES = (
    "humidity_percent",
    "visibility_km",
    "is_foggy",
    "foggy_share_3",
)


def build_daytime_rows(readings: DataFrame) -> DataFrame:
    """Return readings from midnight until evening, with trends and that evening's ``label``."""
    label = col(LABEL).cast("int").alias("label")
    labels_df = evenings.label_evenings(readings).select(*EVENING_KEY, label)
    daytime_df = (
        trends.with_all_trends(readings)
        .filter(pacific_clock().minute_of_day < EVENING_MINUTES[0])
        .select("reading_id", "timestamp", *EVENING_KEY, *_INPUT_SCALING)
    )
    return daytime_df.join(labels_df, list(EVENING_KEY), "left")


def build_input_columns() -> dict[str, Column]:
    """Build non-null model inputs for ``build_daytime_rows`` output with an ``hour_embedding``."""
    scaled_features = {
        f"{name}_input": coalesce(
            tanh((col(name).cast("double") - centre) / scale), lit(0.0)
        )
        for name, (centre, scale) in _INPUT_SCALING.items()
    }
    time_weight = (pacific_clock().minute_of_day / EVENING_MINUTES[0]) ** 2
    interactions = {
        f"late_{name}": scaled_features[f"{name}_input"] * time_weight
        for name in _TIME_INTERACTION_FEATURES
    }
    hour_features = {f"hour_{i}": col("hour_embedding")[i] for i in range(DIMENSIONS)}
    return scaled_features | interactions | hour_features | {"lateness": time_weight}

"""The features model: the fog flag, lags, deltas, rolling means and calendar features.

Despite the ``hr`` in their names, lags and means use row-based windows. See ``trends`` for the
time-based versions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, lit

from seafret.functions.clock import season
from seafret.functions.fog import is_foggy
from seafret.operators.slices import Slices
from seafret.operators.staging import CORE_MEASURES
from seafret.schemas import READING_ORDER

DESCRIPTION = (
    "Each staged reading with its fog flag, lags, deltas, means and calendar context."
)

# Column name prefixes for the lagged measures, followed by the lag offsets and rolling window size.
LAG_PREFIXES = {
    "temp_c": "temp_c",
    "dewpoint_c": "dewpoint_c",
    "humidity_percent": "humidity",
    "wind_speed_mps": "wind_speed",
    "visibility_km": "visibility",
}
LAG_STEPS = (1, 2, 3, 12, 24)
ROLLING_MEAN_ROWS = 3
LAST_NIGHT_HOUR = 5

MAX_LAG = max(LAG_STEPS)


def add_features(
    staged: DataFrame, order_by: Sequence[str] = READING_ORDER
) -> DataFrame:
    """Add all 27 feature columns, ordering each station's staged rows by ``order_by``."""
    flagged = staged.withColumn("is_foggy", is_foggy())
    return add_calendar_features(add_row_windows(flagged, order_by))


def add_row_windows(
    df: DataFrame, order_by: Sequence[str] = READING_ORDER
) -> DataFrame:
    """Add the 17 lags, three deltas and three rolling means in one shuffle."""
    slices = Slices.plan(df, ["station_id"], order_by, reach=MAX_LAG)
    return slices.finish(slices.look_back(df, row_windows))


def row_windows(
    series: WindowSpec, lag_steps: Sequence[int] = LAG_STEPS
) -> dict[str, Column]:
    """Build the lag, delta and mean columns over a per-station window. Lags do not skip nulls."""
    lag_specs = [(measure, 1) for measure in LAG_PREFIXES]
    lag_specs += [
        (measure, offset)
        for measure in CORE_MEASURES
        for offset in lag_steps
        if offset > 1
    ]
    columns = {
        f"{LAG_PREFIXES[measure]}_lag_{offset}hr": lag(measure, offset).over(series)
        for measure, offset in lag_specs
    }
    for measure, prefix in CORE_MEASURES.items():
        columns[f"{prefix}_delta_1hr"] = col(measure) - lag(measure).over(series)
    for measure, prefix in CORE_MEASURES.items():
        rolling_window = series.rowsBetween(1 - ROLLING_MEAN_ROWS, 0)
        columns[f"{prefix}_avg_{ROLLING_MEAN_ROWS}hr"] = avg(measure).over(
            rolling_window
        )
    return columns


def add_calendar_features(staged: DataFrame) -> DataFrame:
    """Add ``is_night``, ``month`` and ``season``. Null timestamps default to daytime and fall."""
    month = F.month("local_date")
    is_night = col("local_hour_of_day") <= LAST_NIGHT_HOUR
    return staged.withColumns(
        {
            "is_night": coalesce(is_night, lit(False)),
            "month": month,
            "season": season(month),
        }
    )

"""Rules for classifying readings and labelling evenings as foggy."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from seafret.functions.cells import MISSING_PLACEHOLDER
from seafret.functions.clock import WallClock
from seafret.functions.logic import any_of
from seafret.functions.numbers import KM_PER_MILE
from seafret.schemas import SKY_LAYERS

# Thresholds and codes used by the fog rule.
OVERCAST = "OVC"
CEILING_FT = 1500
FOG_VISIBILITY_KM = 0.5
FOG_CODE = "FG"

# Evening window (18:30 to 20:59), its target hour (7 pm) and the minimum percentage of foggy
# readings needed to label it foggy.
EVENING_MINUTES = (18 * 60 + 30, 20 * 60 + 59)
TARGET_HOUR = 19
FOGGY_PERCENT = 70

# A model predicts fog when its probability exceeds this threshold.
DECISION_THRESHOLD = 0.5


def build_fog_rule(
    ceiling_ft: int = CEILING_FT,
) -> dict[str, tuple[Column, bool | None]]:
    """Return the fog rule's branches in evaluation order, as ``{name: (condition, label)}``.

    Low overcast counts as fog. Visibility and the weather code are fallbacks used only when sky
    cover is reported missing. If neither indicates fog, the reading is unknown rather than clear.
    """
    sky_missing = col("sky_cover_1") == MISSING_PLACEHOLDER
    low_overcast = any_of(
        (col(cover) == OVERCAST) & (col(altitude) < ceiling_ft + 0.5)
        for cover, altitude in SKY_LAYERS
    )
    low_visibility = col("visibility_miles") * KM_PER_MILE <= FOG_VISIBILITY_KM
    return {
        "low_overcast": (low_overcast, True),
        "low_visibility": (sky_missing & low_visibility, True),
        "fog_code": (sky_missing & (col("weather_codes") == FOG_CODE), True),
        "unknown": (sky_missing, None),
        "clear": (lit(True), False),
    }


def is_foggy(ceiling_ft: int = CEILING_FT) -> Column:
    """Classify a reading as foggy (true), clear (false) or unknown (null)."""
    first_branch, *other_branches = build_fog_rule(ceiling_ft).values()
    label = when(*first_branch)
    for branch in other_branches:
        label = label.when(*branch)
    return label


def in_evening_window(clock: WallClock) -> Column:
    """Return true if the local time is within the evening window."""
    return clock.minute_of_day.between(*EVENING_MINUTES)


def hours_from_target(clock: WallClock) -> Column:
    """Return the absolute hour difference from 7 pm: 18:59 gives 1 and 19:50 gives 0."""
    return F.abs(clock.hour - TARGET_HOUR)


def evening_label(
    n_foggy: Column, n_known: Column, min_percent: int = FOGGY_PERCENT
) -> Column:
    """Return whether at least ``min_percent`` of known readings are foggy; null if none is known."""
    return when(n_known > 0, n_foggy * 100 >= n_known * min_percent)


def predicts_fog(probability: Column) -> Column:
    """Return true if the fog probability exceeds the decision threshold."""
    return probability > DECISION_THRESHOLD

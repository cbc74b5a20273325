"""Training data preparation, train/test splits and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from seafret.functions.logic import all_not_null, any_of
from seafret.operators.slices import with_row_number
from seafret.schemas import EVENING_KEY, FEATURES, LABEL
from seafret.session import checkpointed

SEED = 42
TEST_FRACTION = 0.2

_SPLIT_HASH_BIN_BITS = 14


def select_complete_rows(days: DataFrame) -> DataFrame:
    """Drop rows containing any null and add ``label`` as 0 or 1."""
    return days.filter(all_not_null(days.columns)).withColumn(
        "label", col(LABEL).cast("int")
    )


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Assemble the feature columns into an array of doubles; booleans become 0 and 1."""
    values = ", ".join(f"double(`{name}`)" for name in features)
    return expr(f"array({values})")


def count_by_class(rows: DataFrame) -> tuple[int, int]:
    """Return the (clear, foggy) row counts."""
    label = col("label")
    return tuple(rows.agg(count_if(label == 0), count_if(label == 1)).first())


def with_test_flag(
    rows: DataFrame, share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test`` for a stratified split: ``share`` of each label, exact to the nearest row.

    The rows with the lowest evening-key hashes form the test set, so row order and file layout do
    not matter. Hashes are uniform, so a histogram locates the narrow bin containing each label's
    cutoff row. Only that bin is ranked, which avoids shuffling the full dataset.
    """
    label = col("label")
    sort_cols = ["ticket", *EVENING_KEY]
    hashed = rows.withColumn("ticket", _split_hash(seed))
    hash_bin = shiftright("ticket", 64 - _SPLIT_HASH_BIN_BITS)
    label_window = Window.partitionBy(label)
    n_preceding = F.sum("count").over(label_window.orderBy("bin")) - col("count")
    cutoff_bins = (
        hashed.groupBy(label, hash_bin.alias("bin"))
        .count()
        .withColumn(
            "place", F.round(F.sum("count").over(label_window) * share) - n_preceding
        )
        .filter(col("place").between(1, col("count")))
        .collect()
    )
    cutoff_rows = (
        hashed.filter(
            any_of((label == b.label) & (hash_bin == b.bin) for b in cutoff_bins)
        )
        .select(
            label,
            *sort_cols,
            row_number().over(label_window.orderBy(*sort_cols)).alias("place"),
        )
        .filter(
            any_of((label == b.label) & (col("place") == b.place) for b in cutoff_bins)
        )
        .collect()
    )
    is_test = any_of(
        (label == cutoff.label)
        & (
            struct(*sort_cols)
            <= struct(*(lit(cutoff[name]).alias(name) for name in sort_cols))
        )
        for cutoff in cutoff_rows
    )
    return hashed.withColumn("is_test", is_test).drop("ticket")


def in_stable_holdout(share: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Flag about ``share`` of the evenings by key hash; membership is stable as the table grows."""
    return pmod(_split_hash(seed), lit(10_000)) < share * 10_000


def with_station_folds(rows: DataFrame, n_folds: int) -> DataFrame:
    """Add ``fold`` by assigning stations to folds round-robin, in code-point order."""
    stations = checkpointed(
        rows.select("station_id").distinct().withColumn("deck", lit(0))
    )
    numbered_stations = with_row_number(stations, ["deck"], ["station_id"], "number")
    fold = ((col("number") - 1) % n_folds).cast("int")
    return rows.join(
        numbered_stations.select("station_id", fold.alias("fold")), "station_id"
    )


def _split_hash(seed: int) -> Column:
    return xxhash64(lit(seed), *EVENING_KEY)

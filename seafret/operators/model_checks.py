"""Validation checks to run on saved models before using them or switching versions.

The probabilities being compared are kept in the same row, so no check needs a self-join.
"""

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    trunc,
)

from seafret.functions.expressions import evaluate_once
from seafret.functions.fog import predicts_fog
from seafret.ml.store import Model
from seafret.operators import metrics, scoring

_ROUNDING_DECIMALS = 12


def compare_models(labelled_df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compare the errors, Brier scores and predicted probabilities of each pair of models."""
    columns = {
        name: f"_probability_{index}" for index, name in enumerate(sorted(models))
    }
    label = col("label")

    def compare_pair(model_a: str, model_b: str) -> Column:
        p_a = col(columns[model_a])
        p_b = col(columns[model_b])
        a_correct, b_correct = (predicts_fog(p) == (label == 1) for p in (p_a, p_b))
        return struct(
            lit(model_a).alias("model_a"),
            lit(model_b).alias("model_b"),
            count("*").alias("n_rows"),
            count_if(a_correct & ~b_correct).alias("only_a_right"),
            count_if(b_correct & ~a_correct).alias("only_b_right"),
            count_if(~a_correct & ~b_correct).alias("both_wrong"),
            avg((p_a - label) ** 2).alias("brier_a"),
            avg((p_b - label) ** 2).alias("brier_b"),
            avg(F.abs(p_a - p_b)).alias("mean_abs_difference"),
        )

    comparisons = array(
        *itertools.starmap(compare_pair, itertools.combinations(columns, 2))
    )
    return (
        labelled_df.withColumns(
            {column: models[name].probability() for name, column in columns.items()}
        )
        .agg(comparisons.alias("duels"))
        .select(inline("duels"))
        .filter(col("n_rows") > 0)
    )


def evaluate_by_month(labelled_df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute each model's accuracy, Brier score and AUC per calendar month."""
    keys = ["month_start", "model_name"]
    with_month = labelled_df.withColumn("month_start", trunc("local_date", "month"))
    scores = scoring.score_by_model(with_month, models, ["month_start", "label"])
    # Round so that floating-point summation order across a forest's trees cannot break ties.
    scores = scores.withColumn("score", F.round("probability", _ROUNDING_DECIMALS))
    return metrics.build_scorecard(metrics.sweep_thresholds(scores, keys), keys)


def compare_shadow_predictions(
    validated_requests: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Compare each served model's predictions on valid requests with those of every other model."""
    served_score = col("scores")[col("served_model")].alias("served")
    return (
        validated_requests.filter(isnull("error_kind"))
        .select(
            "request_id",
            col("model_name").alias("served_model"),
            evaluate_once(scoring.build_probability_map(models, "features")).alias(
                "scores"
            ),
        )
        .select("*", served_score, explode("scores").alias("shadow_model", "shadow"))
        .filter(col("shadow_model") != col("served_model"))
        .drop("scores")
        .dropDuplicates(["request_id", "served_model", "shadow_model"])
        .groupBy("served_model", "shadow_model")
        .agg(
            count("*").alias("n_requests"),
            *_prediction_change_aggregates(col("served"), col("shadow")),
        )
    )


def evaluate_form_imputation(
    labelled_df: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Measure how the what-if form's imputed features affect predictions, per model and season."""
    with_full_scores = labelled_df.withColumn(
        "full", scoring.build_probability_map(models)
    )
    full_score = col("full")[col("model_name")]
    form_score = col("probability")
    label = col("label")
    imputed_df = scoring.impute_form_features(with_full_scores)
    return (
        scoring.score_by_model(imputed_df, models, ["season", "label", "full"])
        .groupBy("model_name", "season")
        .agg(
            count("*").alias("n_rows"),
            *_prediction_change_aggregates(full_score, form_score),
            avg((full_score - label) ** 2).alias("brier_full"),
            avg((form_score - label) ** 2).alias("brier_form"),
        )
    )


def _prediction_change_aggregates(before: Column, after: Column) -> list[Column]:
    """Return aggregates for the number of flipped predictions and the change in probability."""
    return [
        count_if(predicts_fog(after) & ~predicts_fog(before)).alias("n_to_foggy"),
        count_if(predicts_fog(before) & ~predicts_fog(after)).alias("n_to_clear"),
        avg(after - before).alias("mean_change"),
        F.max(F.abs(after - before)).alias("largest_change"),
    ]

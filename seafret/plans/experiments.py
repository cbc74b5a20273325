"""Cross-validation, backtesting, hyperparameter tuning and feature experiments."""

import datetime as dt
import itertools
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count_if,
    datediff,
    get,
    lead,
    trunc,
    when,
)

from seafret.functions.expressions import nested_literal
from seafret.ml.dataset import select_complete_rows, with_station_folds
from seafret.ml.forest import FittedForest, grow_forest, grow_forests
from seafret.ml.logistic import FitSpec, fit_logistic, predict_by_model_index
from seafret.ml.reports import report
from seafret.ml.store import probability_or_null
from seafret.operators import metrics, trends
from seafret.schemas import EVENING_KEY, FEATURES, FOREST, LABEL, LOGISTIC
from seafret.session import checkpointed, run_concurrently, create_local_dataframe
from seafret.sources.inputs import read_table
from seafret.sources.tables import Workspace

N_FOLDS = 5
MIN_BACKTEST_ROWS = 50
STRENGTH_GRID = (0.001, 0.01, 1.0, 100.0)
DEPTH_GRID = (4, 8, 12)

# Start dates of the holdout periods for the archive and the readings.
ARCHIVE_TEST_FROM = dt.date(2022, 9, 1)
READINGS_TEST_FROM = dt.date(2024, 6, 1)


def cross_validate_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation for both classifiers, with folds grouped by station.

    Writes accuracy and AUC per fold and model to ``cross_validation_report``.
    """
    workspace = Workspace(spark, out_dir)
    df = checkpointed(
        with_station_folds(_read_complete_evenings(spark, data_dir), N_FOLDS)
    )
    fold = col("fold")

    def score_forest_fold(fold_index: int, forest: FittedForest | None) -> DataFrame:
        holdout_df = df.filter(fold == fold_index)
        if forest is None:
            return holdout_df.withColumn(
                "forest_probability", probability_or_null(None)
            )
        return forest.score(holdout_df, "forest_probability")

    train_filters = [fold != fold_index for fold_index in range(N_FOLDS)]
    logistic_models, forests = run_concurrently(
        spark,
        [
            partial(fit_logistic, df, [*map(FitSpec, train_filters)]),
            partial(grow_forests, df, train_filters),
        ],
    )
    scored_folds = itertools.starmap(score_forest_fold, enumerate(forests))
    predictions = reduce(DataFrame.unionByName, scored_folds).select(
        *EVENING_KEY,
        fold,
        "label",
        predict_by_model_index(logistic_models, fold).alias("logistic_probability"),
        "forest_probability",
    )
    stored_df = workspace.table("cross_validation").replace(predictions)
    columns = {LOGISTIC: "logistic_probability", FOREST: "forest_probability"}
    report(
        workspace,
        "cross_validation_report",
        metrics.evaluate_probability_columns(stored_df, columns, ["fold"]),
    )
    return stored_df


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each quarter with a logistic model trained only on earlier evenings.

    Writes accuracy and AUC per quarter to ``backtest_report``.
    """
    workspace = Workspace(spark, out_dir)
    df = _read_complete_evenings(spark, data_dir).withColumn(
        "quarter_start", trunc("local_date", "quarter")
    )
    quarter_counts = sorted(df.groupBy("quarter_start").count().collect())
    prior_counts = itertools.accumulate(
        (count for _, count in quarter_counts), initial=0
    )
    n_train = {
        start: n
        for (start, _), n in zip(quarter_counts, prior_counts)
        if n >= MIN_BACKTEST_ROWS
    }
    models = fit_logistic(df, [FitSpec(col("local_date") < start) for start in n_train])
    quarter_models = {start: model for start, model in zip(n_train, models) if model}

    quarter_starts = nested_literal(
        [start.isoformat() for start in quarter_models], "array<date>"
    )
    model_index = (array_position(quarter_starts, col("quarter_start")) - 1).cast("int")
    training_sizes = nested_literal(
        [n_train[start] for start in quarter_models], "array<bigint>"
    )
    predictions = df.filter(model_index >= 0).select(
        *EVENING_KEY,
        "quarter_start",
        get(training_sizes, model_index).alias("n_train"),
        "label",
        predict_by_model_index(list(quarter_models.values()), model_index).alias(
            "probability"
        ),
    )
    stored_df = workspace.table("backtest").replace(predictions)
    metrics_df = metrics.evaluate_probability_columns(
        stored_df, {LOGISTIC: "probability"}, ["quarter_start"]
    )
    report(workspace, "backtest_report", metrics_df)
    return stored_df


def tune_models(
    spark: SparkSession, data_dir: str, validate_from: dt.date = ARCHIVE_TEST_FROM
) -> DataFrame:
    """Grid-search four logistic penalties and three forest depths by Brier score on later dates."""
    df = _read_complete_evenings(spark, data_dir)
    is_train = col("local_date") < validate_from
    n_train, n_validation = df.agg(count_if(is_train), count_if(~is_train)).first()
    brier_scores = (
        _run_grid_search(df.filter(is_train), df.filter(~is_train))
        if n_validation
        else {}
    )
    results = [
        (
            name,
            float(setting),
            n_train,
            n_validation,
            brier,
            setting == min(scores, key=scores.get),
        )
        for name, scores in brier_scores.items()
        for setting, brier in scores.items()
    ]
    return create_local_dataframe(
        spark,
        results,
        "model_name string, setting double, n_train bigint, n_validation bigint, brier double, "
        "is_best boolean",
    )


def extended_feature_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: dt.date = READINGS_TEST_FROM,
) -> DataFrame:
    """Score held-out evenings with and without pressure trend, fog history and long-range deltas.

    Writes ``extended_training``, and both models' accuracy and AUC to ``extended_report``.
    """
    workspace = Workspace(spark, out_dir)
    extended_df = trends.build_extended_training_rows(
        read_table(spark, data_dir, "readings")
    )
    df = select_complete_rows(workspace.table("extended_training").replace(extended_df))
    is_train = col("local_date") < test_from
    specs = {
        "base": FitSpec(),
        "extended": FitSpec(features=(*FEATURES, *trends.TREND_FEATURES)),
    }
    models = fit_logistic(df.filter(is_train), list(specs.values()))
    columns = {name: f"{name}_probability" for name in specs}
    predictions = df.filter(~is_train).select(
        *EVENING_KEY,
        "label",
        *(
            probability_or_null(model).alias(c)
            for model, c in zip(models, columns.values())
        ),
    )
    report(
        workspace,
        "extended_report",
        metrics.evaluate_probability_columns(predictions, columns),
    )
    return predictions


def next_evening_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: dt.date = ARCHIVE_TEST_FROM,
) -> DataFrame:
    """Forecast the next evening's fog, one day ahead of the label window.

    Fits a logistic model on the current evening's features, label and fog fraction. ``baseline``
    is the training set's next-evening fog rate given the current label. Writes metrics for both
    to ``next_evening_report``.
    """
    station_window = Window.partitionBy("station_id").orderBy("local_date")
    evenings = read_table(spark, data_dir, "evening_archive").select(
        "*",
        lead("local_date").over(station_window).alias("target_date"),
        lead(LABEL).over(station_window).alias("next_label"),
    )
    pairs = checkpointed(
        select_complete_rows(evenings)
        .filter(datediff("target_date", "local_date") == 1)
        .withColumn("label", col("next_label").cast("int"))
    )
    is_train = col("target_date") < test_from
    spec = FitSpec(features=(*FEATURES, LABEL, "fog_fraction"))
    (model,) = fit_logistic(pairs.filter(is_train), [spec])
    fog_rates = dict(pairs.filter(is_train).groupBy(LABEL).avg("label").collect())
    baseline = when(col(LABEL), fog_rates.get(True)).otherwise(fog_rates.get(False))
    forecasts = pairs.filter(~is_train).select(
        "station_id",
        "target_date",
        "label",
        probability_or_null(model).alias("probability"),
        baseline.cast("double").alias("baseline"),
    )
    metrics_df = metrics.evaluate_probability_columns(
        forecasts, {LOGISTIC: "probability", "baseline": "baseline"}
    )
    report(Workspace(spark, out_dir), "next_evening_report", metrics_df)
    return forecasts


def _read_complete_evenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_complete_rows(read_table(spark, data_dir, "evening_archive"))


def _run_grid_search(
    train: DataFrame, validation: DataFrame
) -> dict[str, dict[float, float]]:
    """Return Brier scores by model and hyperparameter value, or ``{}`` if ``train`` lacks a class.

    The logistic fits share passes over the data. Only the deepest forest is trained, as truncating
    it yields the shallower ones.
    """
    spark = train.sparkSession
    logistic_models, fitted_forest = run_concurrently(
        spark,
        [
            partial(
                fit_logistic,
                train,
                [FitSpec(strength=strength) for strength in STRENGTH_GRID],
            ),
            partial(grow_forest, train, depth=max(DEPTH_GRID)),
        ],
    )
    if fitted_forest is None:
        return {}
    forest = fitted_forest.as_table(spark)
    probabilities = [model.probability() for model in logistic_models]
    probabilities += [forest.probability(depth=depth) for depth in DEPTH_GRID]
    squared_errors = (
        (probability - col("label")) ** 2 for probability in probabilities
    )
    brier_scores = iter(validation.agg(*map(avg, squared_errors)).first())
    return {
        LOGISTIC: dict(zip(STRENGTH_GRID, brier_scores)),
        FOREST: dict(zip(DEPTH_GRID, brier_scores)),
    }

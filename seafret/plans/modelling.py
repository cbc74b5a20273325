"""Training jobs for the fog classifiers.

Training jobs read from ``evening_archive``, from the ``training`` table built in
``warehouse_dir``, or from the catalog table ``training_table``. They save to the ``models`` store
under ``out_dir``, which the scoring jobs take as their ``model_dir``.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    when,
)

from seafret.functions.fog import predicts_fog
from seafret.functions.logic import all_not_null
from seafret.ml import reports
from seafret.ml.dataset import select_complete_rows, with_test_flag
from seafret.ml.forest import DEFAULT_DEPTH, grow_forest
from seafret.ml.logistic import fit_logistic, fit_per_station
from seafret.ml.scaler import Scaler, build_statistics_table
from seafret.ml.store import Model, ModelStore, probability_or_null
from seafret.operators import requests, scoring
from seafret.plans import warehouse
from seafret.schemas import EVENING_KEY, FOREST, LABEL, LOGISTIC
from seafret.session import run_concurrently
from seafret.sources.inputs import read_table
from seafret.sources.tables import Workspace

log = logging.getLogger(__name__)


def scaler_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each feature's mean, population standard deviation and scale over complete evenings."""
    stats_df = build_statistics_table(_read_complete_evenings(spark, data_dir))
    return Workspace(spark, out_dir).table("scaler_statistics").replace(stats_df)


def scaled_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 0/1 label and the 24 standardised features for each complete evening."""
    complete_df = _read_complete_evenings(spark, data_dir)
    return complete_df.select(
        *EVENING_KEY, "label", Scaler.fit(complete_df).standardise().alias("features")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible random 20% of the evenings as the test set, stratified by label."""
    return with_test_flag(_read_complete_evenings(spark, data_dir)).select(
        *EVENING_KEY, "label", "is_test"
    )


def train_logistic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    warehouse_dir: str | None = None,
    training_table: str | None = None,
) -> DataFrame:
    """Train, save and evaluate the logistic model using an 80/20 train/test split.

    Returns the prediction of the saved and reloaded model for every complete evening.
    """
    split_df, scaler, n_rows = _split_evenings(
        spark, data_dir, warehouse_dir, training_table
    )
    (model,) = fit_logistic(split_df.filter(~col("is_test")), scaler=scaler)
    ranking_df = reports.rank_features(
        spark, model and model.coefficients, "coefficient", n_rows
    )
    return _save_and_evaluate(
        Workspace(spark, out_dir), LOGISTIC, model, split_df, ranking_df
    )


def train_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    warehouse_dir: str | None = None,
    depth: int = DEFAULT_DEPTH,
    training_table: str | None = None,
) -> DataFrame:
    """Train, save and evaluate the 100-tree random forest using an 80/20 train/test split.

    Returns the prediction of the saved and reloaded forest for every complete evening.
    """
    split_df, scaler, n_rows = _split_evenings(
        spark, data_dir, warehouse_dir, training_table
    )
    forest = grow_forest(split_df.filter(~col("is_test")), scaler, depth)
    ranking_df = reports.rank_features(
        spark, forest and forest.importances, "importance", n_rows
    )
    model = forest and forest.as_table(spark)
    return _save_and_evaluate(
        Workspace(spark, out_dir), FOREST, model, split_df, ranking_df
    )


def top_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by coefficient magnitude in a model fitted on all complete evenings."""
    complete_df = _read_complete_evenings(spark, data_dir)
    (model,) = fit_logistic(complete_df)
    coefficients = model and model.coefficients
    ranking_df = reports.rank_features(
        spark, coefficients, "coefficient", complete_df.count()
    )
    intercept = lit(model and model.intercept).cast("double").alias("intercept")
    return ranking_df.select(
        *ranking_df.columns[:2], intercept, *ranking_df.columns[2:]
    )


def top_forest_importances(
    spark: SparkSession, data_dir: str, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Rank features by Gini importance in a random forest trained on all complete evenings."""
    forest = grow_forest(_read_complete_evenings(spark, data_dir), depth=depth)
    importances, n_rows = (forest.importances, forest.n_rows) if forest else (None, 0)
    return reports.rank_features(spark, importances, "importance", n_rows)


def per_station_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a separate logistic model and scaler for each station with enough history."""
    models_df = fit_per_station(_read_complete_evenings(spark, data_dir))
    table = Workspace(spark, out_dir).table("station_models")
    audit_columns = {
        "version": lit(table.version + 1),
        "trained_at": current_timestamp(),
    }
    return table.replace(models_df.withColumns(audit_columns)).drop(*audit_columns)


def readings_to_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the training table, fit and save a logistic model, and score the requests with it.

    Returns the valid requests. Invalid ones are written with their errors to a separate partition
    of ``forecasts``.
    """
    workspace = Workspace(spark, out_dir)
    training_df = select_complete_rows(
        warehouse.training_table(spark, data_dir, workspace.root)
    )
    n_rows = training_df.count()
    (model,) = fit_logistic(training_df)
    model = _save_and_reload(workspace, LOGISTIC, model, n_training_rows=n_rows)
    responses_df = requests.validate_requests(
        read_table(spark, data_dir, "score_requests")
    ).select(
        "request_id",
        lit(n_rows).cast("bigint").alias("n_training_rows"),
        scoring.round_probability(probability_or_null(model, "features")),
        *scoring.ERROR_COLUMNS,
        when(isnull("error_kind"), "answered").otherwise("invalid").alias("outcome"),
    )
    forecasts_df = workspace.table("forecasts").replace(
        responses_df.distinct(), folder_by=["outcome"]
    )
    return forecasts_df.filter(col("outcome") == "answered").drop(
        "outcome", *scoring.ERROR_COLUMNS
    )


def _read_complete_evenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_complete_rows(read_table(spark, data_dir, "evening_archive"))


def _split_evenings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    training_table: str | None,
) -> tuple[DataFrame, Scaler, int]:
    """Return complete evenings with ``is_test``, a scaler fitted on them all, and their count."""
    if training_table:
        evenings_df = spark.table(training_table)
    elif warehouse_dir:
        evenings_df = Workspace(spark, warehouse_dir).table("training").read()
    else:
        evenings_df = read_table(spark, data_dir, "evening_archive")
    complete_df = select_complete_rows(evenings_df)
    counts_df = evenings_df.agg(
        count("*"), count(LABEL), count_if(all_not_null(evenings_df.columns))
    )
    split_df, scaler, counts = run_concurrently(
        spark,
        [
            partial(with_test_flag, complete_df),
            partial(Scaler.fit, complete_df),
            counts_df.first,
        ],
    )
    log.info("%d evenings, %d of them labelled, %d complete", *counts)
    return split_df, scaler, counts[-1]


def _store(workspace: Workspace) -> ModelStore:
    return ModelStore(workspace.spark, workspace.path("models"))


def _save_and_reload(
    workspace: Workspace, model_name: str, model: Model | None, **metadata: object
) -> Model | None:
    if model is None:
        log.warning(
            "no %s model was fitted: the training rows lack a class", model_name
        )
        return None
    store = _store(workspace)
    return store.load(model_name, store.save(model_name, model, **metadata))


def _save_and_evaluate(
    workspace: Workspace,
    model_name: str,
    model: Model | None,
    rows: DataFrame,
    ranking_df: DataFrame,
) -> DataFrame:
    model = _save_and_reload(workspace, model_name, model)
    probability = probability_or_null(model).alias("probability")
    scored_df = rows.select(*EVENING_KEY, "label", "is_test", probability)
    predictions_df = workspace.table(f"{model_name}_predictions").replace(
        scored_df.withColumn("prediction", predicts_fog(col("probability")).cast("int"))
    )
    if model is not None:
        metadata = _store(workspace).details()[model_name]
        reports.report_test_quality(
            workspace,
            model_name,
            metadata,
            predictions_df.filter("is_test"),
            ranking_df,
        )
    return predictions_df

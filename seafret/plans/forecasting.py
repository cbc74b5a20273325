"""Jobs that train, save and serve models that go beyond the 24 shared features.

Each job fits its model, saves it to ``out_dir`` and scores with the reloaded copy. Passing that
directory as ``model_dir`` skips training and serves the latest model, or the given ``version``.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from seafret.functions.clock import pacific_clock
from seafret.functions.logic import all_not_null, first_null_column
from seafret.ml import outlook
from seafret.ml.dataset import select_complete_rows
from seafret.ml.embeddings import (
    collect_hour_vectors,
    learn_hour_embeddings,
    with_hour_embedding,
)
from seafret.ml.logistic import FitSpec, fit_logistic, predict_with_station_model
from seafret.ml.reports import report
from seafret.ml.store import Model, ModelStore, load_models, probability_or_null
from seafret.operators import cleaning, metrics, scoring, training, trends
from seafret.plans import modelling
from seafret.plans.experiments import READINGS_TEST_FROM
from seafret.schemas import EVENING_KEY, FEATURES, LABEL, LOGISTIC
from seafret.session import at_least, compute_task_count
from seafret.sources.inputs import read_table
from seafret.sources.tables import Workspace

_EXTENDED = "extended_logistic"
_OUTLOOK = "daytime_logistic"
_EXTENDED_FEATURES = (*FEATURES, *trends.TREND_FEATURES)


def serve_extended_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Score evenings from the raw reports with the 32-feature model trained on the readings.

    Writes ``extended_answers`` and ``rejected_reports``, and each version's AUC to
    ``extended_quality``.
    """
    workspace = Workspace(spark, out_dir)
    if model_dir:
        model, metadata = _load(Workspace(spark, model_dir), _EXTENDED, version)
    else:
        extended_df = trends.build_extended_training_rows(
            read_table(spark, data_dir, "readings")
        )
        rows = select_complete_rows(
            workspace.table("extended_training").replace(extended_df)
        )
        (model,) = fit_logistic(rows, [FitSpec(features=_EXTENDED_FEATURES)])
        model, metadata = _save_and_reload(
            workspace, _EXTENDED, model, n_training_rows=rows.count()
        )

    reports = read_table(spark, data_dir, "raw_reports")
    workspace.table("rejected_reports").store(cleaning.get_rejected_reports(reports))
    incoming_df = (
        cleaning.clean(reports).distinct().withColumnRenamed("report_id", "reading_id")
    )
    evenings = trends.build_extended_training_rows(
        workspace.table("served_readings").replace(incoming_df)
    )
    predictions = workspace.table("extended_answers").replace(
        evenings.select(
            *EVENING_KEY,
            lit(metadata["n_training_rows"]).cast("bigint").alias("n_training_rows"),
            col(LABEL).cast("int").alias("label"),
            scoring.round_probability(probability_or_null(model)),
            first_null_column(_EXTENDED_FEATURES).alias("failed_field"),
        )
    )
    if model is not None:
        metrics_df = metrics.evaluate_probability_columns(
            predictions.dropna(subset="label"), {_EXTENDED: "probability_of_fog"}
        )
        metrics_df = metrics_df.withColumn("version", lit(metadata["version"]))
        if (metrics_table := workspace.table("extended_quality")).exists():
            metrics_df = metrics_df.unionByName(
                metrics_table.read().filter(col("version") != metadata["version"])
            )
        report(workspace, "extended_quality", metrics_df)
    return predictions


def serve_station_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Score evenings from the readings with per-station models, falling back to the shared model.

    Models are joined to the evenings, so this scales to any number of them. Writes
    ``station_scores`` and ``station_report``, which compares the station and shared models on
    labelled evenings scored by both.
    """
    workspace = Workspace(spark, out_dir)
    if not model_dir:
        modelling.per_station_logistic(spark, data_dir, workspace.root)
    models = (
        Workspace(spark, model_dir or workspace.root)
        .table("station_models")
        .read(version)
    )
    shared_probability = load_models(spark, data_dir, names=[LOGISTIC])[
        LOGISTIC
    ].probability()
    evenings = training.build_from_readings(read_table(spark, data_dir, "readings"))
    scores = workspace.table("station_scores").replace(
        evenings.filter(all_not_null(FEATURES))
        .join(models, "station_id", "left")
        .select(
            *EVENING_KEY,
            col(LABEL).cast("int").alias("label"),
            when(isnull("intercept"), "shared")
            .otherwise("station")
            .alias("model_used"),
            coalesce(predict_with_station_model(), shared_probability).alias(
                "probability"
            ),
            shared_probability.alias("shared_probability"),
        )
    )
    eval_df = scores.filter("model_used = 'station' AND label IS NOT NULL")
    columns = {"station": "probability", "shared": "shared_probability"}
    report(
        workspace,
        "station_report",
        metrics.evaluate_probability_columns(eval_df, columns),
    )
    return scores


def daytime_fog_outlook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    version: int | None = None,
    serve_from: dt.date = READINGS_TEST_FROM,
) -> DataFrame:
    """Predict same-day evening fog probability per daytime reading, training on earlier dates.

    ``baseline`` is the evening fog rate for training readings with the same fog flag. Writes
    ``daytime_outlooks``, and the model's and baseline's AUC and Brier score per local hour to
    ``outlook_report``.
    """
    workspace = Workspace(spark, out_dir)
    readings = read_table(spark, data_dir, "readings")
    # Size the shuffle for two joins over nearly every reading and all its trend columns.
    with at_least(
        spark,
        "spark.sql.shuffle.partitions",
        compute_task_count(spark, readings.count()),
    ):
        rows = workspace.table("daytime_rows").replace(
            outlook.build_daytime_rows(readings)
        )
    if model_dir:
        model, metadata = _load(Workspace(spark, model_dir), _OUTLOOK, version)
    else:
        hour_vectors = collect_hour_vectors(
            learn_hour_embeddings(readings.filter(pacific_clock().date < serve_from))
        )
        train_df = rows.filter((col("local_date") < serve_from) & isnotnull("label"))
        model, metadata = _train_outlook(workspace, train_df, hour_vectors)

    is_foggy = col("is_foggy")
    fog_rates = dict(metadata["fog_after"])
    baseline = when(is_foggy, fog_rates.get(True)).when(~is_foggy, fog_rates.get(False))
    outlooks = workspace.table("daytime_outlooks").replace(
        with_hour_embedding(
            rows.filter(col("local_date") >= serve_from), metadata["hour_vectors"]
        )
        .withColumns(outlook.build_input_columns())
        .select(
            *("reading_id", "station_id", "timestamp", "local_date", "label"),
            probability_or_null(model).alias("probability"),
            baseline.otherwise(fog_rates.get(None)).cast("double").alias("baseline"),
        )
    )
    eval_df = outlooks.dropna().withColumn("local_hour", pacific_clock().hour)
    columns = {_OUTLOOK: "probability", "baseline": "baseline"}
    report(
        workspace,
        "outlook_report",
        metrics.evaluate_probability_columns(eval_df, columns, ["local_hour"]),
    )
    return outlooks


def _train_outlook(
    workspace: Workspace, rows: DataFrame, hour_vectors: list[list[float]]
) -> tuple[Model | None, dict]:
    fog_rates = rows.groupBy("is_foggy").avg("label").collect()
    n_rows, n_evenings = rows.agg(count("*"), count_distinct(*EVENING_KEY)).first()
    feature_columns = outlook.build_input_columns()
    # A station-day's readings share one label, so regularize as if they were a single example.
    spec = FitSpec(
        features=tuple(feature_columns), strength=n_evenings / max(n_rows, 1)
    )
    (model,) = fit_logistic(
        with_hour_embedding(rows, hour_vectors).withColumns(feature_columns), [spec]
    )
    return _save_and_reload(
        workspace, _OUTLOOK, model, hour_vectors=hour_vectors, fog_after=fog_rates
    )


def _save_and_reload(
    workspace: Workspace, name: str, model: Model | None, **metadata: object
) -> tuple[Model | None, dict]:
    if model is None:
        return None, metadata
    version = ModelStore(workspace.spark, workspace.path(name)).save(
        name, model, **metadata
    )
    return _load(workspace, name, version)


def _load(workspace: Workspace, name: str, version: int | None) -> tuple[Model, dict]:
    model = load_models(workspace.spark, workspace.path(name), version)[name]
    return (
        model,
        ModelStore(workspace.spark, workspace.path(name)).details(version)[name],
    )

"""Jobs that score requests and forms with saved models and monitor incoming requests.

``model_dir`` is a model directory or the ``models`` store of a training job. If it is omitted,
models are loaded from the ``saved_models`` and ``saved_trees`` tables in ``data_dir``. See
``load_models`` for how ``version`` selects among them.
"""

from pyspark.sql import DataFrame, SparkSession

from seafret.ml.store import load_models, list_servable_versions
from seafret.operators import requests, scoring
from seafret.schemas import FOREST, LOGISTIC
from seafret.session import create_local_dataframe
from seafret.sources.inputs import read_table
from seafret.sources.tables import Workspace

_HUMIDITY_GRID = (50, 60, 70, 80, 90, 100)


def score_requests_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Write one response per request: the selected model's fog probability, or an error."""
    models = load_models(spark, model_dir or data_dir, version, [LOGISTIC, FOREST])
    validated_df = requests.validate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    responses_df = scoring.answer_requests(validated_df, models).distinct()
    return Workspace(spark, out_dir).table("answers").replace(responses_df)


def score_whatif_forms(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Return the logistic model's probability as a percentage for each submitted what-if form."""
    model = load_models(spark, model_dir or data_dir, version, [LOGISTIC])[LOGISTIC]
    return scoring.score_forms(read_table(spark, data_dir, "whatif_forms"), model)


def whatif_response_curves(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Score all submitted forms with every saved model, sweeping humidity from 50% to 100%."""
    forms_df = read_table(spark, data_dir, "whatif_forms")
    models = load_models(spark, model_dir or data_dir, version)
    return scoring.compute_humidity_sensitivity(forms_df, models, _HUMIDITY_GRID)


def score_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Write every saved model's probability for each archived evening with no missing features."""
    models = load_models(spark, model_dir or data_dir, version)
    scores_df = scoring.score_evenings(
        read_table(spark, data_dir, "evening_archive"), models
    )
    return Workspace(spark, out_dir).table("archive_scores").replace(scores_df)


def score_by_version(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all requests and forms with every version in a model directory, for comparison.

    Writes responses to ``versioned_answers`` and each version's models to ``servable_versions``.
    """
    workspace = Workspace(spark, out_dir)
    model_path = model_dir or data_dir
    models_by_version = list_servable_versions(spark, model_path)
    version_rows = [
        (version, *entry)
        for version, models in models_by_version.items()
        for entry in models.items()
    ]
    version_rows = create_local_dataframe(
        spark, version_rows, "version int, family string, model_name string"
    )
    workspace.table("servable_versions").store(version_rows.coalesce(1))
    responses_df = scoring.score_across_versions(
        requests.validate_requests(read_table(spark, data_dir, "score_requests")),
        read_table(spark, data_dir, "whatif_forms"),
        load_models(spark, model_path),
        models_by_version,
    )
    return workspace.table("versioned_answers").replace(responses_df)


def explain_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Write each feature's exact Shapley value for every model and evening.

    The model's saved mean is used as the baseline for an excluded feature.
    """
    models = load_models(spark, model_dir or data_dir, version)
    explanations_df = scoring.explain_evenings(
        read_table(spark, data_dir, "evening_archive"), models
    )
    return Workspace(spark, out_dir).table("explanations").replace(explanations_df)


def request_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, malformed values and type mismatches per request feature."""
    return requests.build_field_report(read_table(spark, data_dir, "score_requests"))


def request_feature_drift(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Compute monthly drift of request features against the logistic model's training data."""
    scaler = load_models(spark, model_dir or data_dir, version, [LOGISTIC])[
        LOGISTIC
    ].scaler
    return requests.compute_feature_drift(
        read_table(spark, data_dir, "score_requests"), scaler
    )

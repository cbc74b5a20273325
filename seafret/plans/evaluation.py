"""Jobs that evaluate model predictions on held-out evenings."""

from pyspark.sql import DataFrame, SparkSession

from seafret.ml.dataset import select_complete_rows
from seafret.ml.store import load_models
from seafret.operators import metrics, model_checks, requests, training
from seafret.sources.inputs import read_table
from seafret.sources.tables import Workspace

_RUN_KEY = ["run_id"]


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, accuracy, precision and recall."""
    return metrics.compute_precision_recall(
        _read_valid_scores(spark, data_dir), _RUN_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall, F1 and support per class, with their averages."""
    return metrics.build_classification_report(
        _read_valid_scores(spark, data_dir), _RUN_KEY
    )


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC."""
    return metrics.compute_roc_auc(_load_threshold_sweep(spark, data_dir), _RUN_KEY)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, with one point per distinct score."""
    return metrics.compute_roc_points(_load_threshold_sweep(spark, data_dir), _RUN_KEY)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each run's ROC curve at 101 points for plotting, and include its AUC."""
    return metrics.interpolate_roc_curve(
        _load_threshold_sweep(spark, data_dir), _RUN_KEY
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fog warning threshold that maximizes F1 for each run."""
    return metrics.find_best_f1_threshold(
        _load_threshold_sweep(spark, data_dir), _RUN_KEY
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with the observed fog rate, in ten bins."""
    return metrics.compute_calibration(_read_valid_scores(spark, data_dir), _RUN_KEY)


def station_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run per station and rank its stations from worst to best."""
    runs = read_table(spark, data_dir, "model_runs")
    return metrics.evaluate_by_station(_read_valid_scores(spark, data_dir), runs)


def model_run_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert logged runs into ``run_registry`` with version and AUC, flagging each model's best.

    Re-registering a run replaces its row. Runs that are no longer in the log are retained.
    """
    registry = Workspace(spark, out_dir).table("run_registry")
    logged_runs = read_table(spark, data_dir, "model_runs")
    runs = metrics.with_run_metrics(logged_runs, _read_valid_scores(spark, data_dir))
    if registry.exists():
        retained_runs = registry.read().join(logged_runs, "run_id", "left_anti")
        runs = runs.unionByName(retained_runs.select(*runs.columns))
    return registry.replace(metrics.assign_run_versions(runs))


def compare_saved_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the saved models pairwise on the complete archived evenings."""
    evenings = select_complete_rows(read_table(spark, data_dir, "evening_archive"))
    return model_checks.compare_models(
        evenings, load_models(spark, model_dir or data_dir)
    )


def saved_model_decay(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate saved models by month on evenings built from readings, to decide when to retrain."""
    evenings = select_complete_rows(
        training.build_from_readings(read_table(spark, data_dir, "readings"))
    )
    return model_checks.evaluate_by_month(
        evenings, load_models(spark, model_dir or data_dir)
    )


def shadow_score_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Shadow-score real requests and count the predictions another saved model would change."""
    validated = requests.validate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return model_checks.compare_shadow_predictions(
        validated, load_models(spark, model_dir or data_dir)
    )


def whatif_assumption_error(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the what-if form's error from imputing 16 of 24 features, on archived evenings."""
    evenings = select_complete_rows(read_table(spark, data_dir, "evening_archive"))
    return model_checks.evaluate_form_imputation(
        evenings, load_models(spark, model_dir or data_dir)
    )


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline a model must beat: predicting the previous evening's label."""
    return metrics.evaluate_persistence_baseline(
        read_table(spark, data_dir, "evening_archive")
    )


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def _load_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sweep_thresholds(_read_valid_scores(spark, data_dir), _RUN_KEY)

"""Model evaluation reports for a training run, written to tables and the log."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seafret.operators import metrics
from seafret.schemas import FEATURES
from seafret.session import run_concurrently, create_local_dataframe
from seafret.sources.tables import Workspace

log = logging.getLogger(__name__)

TOP_FEATURES = 10

_LOGGED_ROWS = 50


def rank_features(
    spark: SparkSession, values: Sequence[float] | None, value_column: str, n_rows: int
) -> DataFrame:
    """Rank features by descending absolute value, then name. Return no rows without ``values``."""
    ranked = sorted(
        zip(FEATURES, values or ()), key=lambda pair: (-abs(pair[1]), pair[0])
    )
    return create_local_dataframe(
        spark,
        [
            (*pair, rank, rank <= TOP_FEATURES, n_rows)
            for rank, pair in enumerate(ranked, start=1)
        ],
        f"feature string, {value_column} double, influence_rank int, is_top_10 boolean, n_rows bigint",
    )


def report(workspace: Workspace, name: str, rows: DataFrame) -> None:
    """Overwrite the table ``name`` with ``rows`` and log up to ``_LOGGED_ROWS`` of them."""
    stored_df = workspace.table(name).replace(rows)
    if log.isEnabledFor(logging.INFO):
        for row in stored_df.take(_LOGGED_ROWS):
            log.info("%s: %s", name, row.asDict())


def report_test_quality(
    workspace: Workspace,
    model_name: str,
    metadata: dict,
    test_df: DataFrame,
    ranking_df: DataFrame,
) -> None:
    """Report a model's confusion matrix, metrics, per-class report, ROC curve and top features.

    The metrics table keeps one row per version, with the training time from its ``metadata``.
    """
    keys = ["model_name"]
    scores_df = test_df.select(
        lit(model_name).alias("model_name"), "label", col("probability").alias("score")
    )
    thresholds_df = metrics.sweep_thresholds(scores_df, keys)
    metrics_df = metrics.compute_precision_recall(scores_df, keys).withColumns(
        {
            "auc": lit(metrics.compute_roc_auc(thresholds_df, []).first().auc).cast(
                "double"
            ),
            "version": lit(metadata["version"]),
            "trained_at": lit(metadata["trained_at"]).cast("timestamp"),
        }
    )
    if (metrics_table := workspace.table(f"{model_name}_metrics")).exists():
        metrics_df = metrics_df.unionByName(metrics_table.read()).coalesce(1)
    tables = {
        "metrics": metrics_df,
        "class_report": metrics.build_classification_report(scores_df, keys),
        "top_features": ranking_df.filter("is_top_10").coalesce(1),
    }
    roc_table = workspace.table(f"{model_name}_roc_points")
    run_concurrently(
        workspace.spark,
        [
            partial(report, workspace, f"{model_name}_{name}", df)
            for name, df in tables.items()
        ]
        + [partial(roc_table.store, metrics.compute_roc_points(thresholds_df, keys))],
    )

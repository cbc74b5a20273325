"""Classifier metrics over rows of ``label`` (0 or 1) and ``score``, grouped by ``keys``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from seafret.functions.fog import predicts_fog
from seafret.functions.logic import all_not_null
from seafret.functions.numbers import ratio_or_zero
from seafret.operators.slices import Slices, with_row_number
from seafret.schemas import LABEL
from seafret.session import checkpointed

CALIBRATION_BINS = 10

_CLASS_METRICS = ("precision", "recall", "f1")
# Pair counts are products of row counts and overflow a bigint at a few billion rows.
_COUNT_DECIMAL_TYPE = "decimal(19, 0)"


def get_valid_scores(holdout_scores: DataFrame) -> DataFrame:
    """Return deduplicated holdout predictions with a non-null label and score."""
    return holdout_scores.filter(all_not_null(["label", "score"])).distinct()


def compute_confusion_matrix(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, the confusion matrix (``tn``, ``fp``, ``fn``, ``tp``) and accuracy."""
    is_foggy = col("label") == 1
    predicted_foggy = predicts_fog(col("score"))
    return scores.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count_if(~is_foggy & ~predicted_foggy).alias("tn"),
        count_if(~is_foggy & predicted_foggy).alias("fp"),
        count_if(is_foggy & ~predicted_foggy).alias("fn"),
        count_if(is_foggy & predicted_foggy).alias("tp"),
        (count_if(is_foggy == predicted_foggy) / count("*")).alias("accuracy"),
    )


def compute_precision_recall(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix with fog-class precision and recall, 0 where undefined."""
    metrics = _compute_class_metrics(*map(col, ("tp", "fp", "fn")))
    return compute_confusion_matrix(scores, keys).withColumns(
        {name: metrics[name] for name in _CLASS_METRICS[:2]}
    )


def build_classification_report(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report precision, recall, F1 and support per class present, plus averages and accuracy."""
    tn, fp, fn, tp, n_rows = map(col, ("tn", "fp", "fn", "tp", "n_rows"))
    clear_metrics = _compute_class_metrics(tn, fn, fp)
    fog_metrics = _compute_class_metrics(tp, fp, fn)
    has_clear, has_fog = tp < n_rows, tn < n_rows
    n_classes = has_clear.cast("int") + has_fog.cast("int")

    def build_entry(name: str, metrics: dict[str, Column], support: Column) -> Column:
        values = [
            metrics.get(m, lit(None).cast("double")).alias(m) for m in _CLASS_METRICS
        ]
        return struct(lit(name).alias("entry"), *values, support.alias("support"))

    weighted_avg = {
        m: (clear_metrics[m] * (tn + fp) + fog_metrics[m] * (tp + fn)) / n_rows
        for m in _CLASS_METRICS
    }
    entries = array(
        when(has_clear, build_entry("0", clear_metrics, tn + fp)),
        when(has_fog, build_entry("1", fog_metrics, tp + fn)),
        build_entry(
            "macro avg",
            {
                m: (clear_metrics[m] + fog_metrics[m]) / n_classes
                for m in _CLASS_METRICS
            },
            n_rows,
        ),
        build_entry("weighted avg", weighted_avg, n_rows),
        build_entry("accuracy", {"f1": col("accuracy")}, n_rows),
    )
    return (
        compute_confusion_matrix(scores, keys)
        .select(*keys, inline(entries))
        .filter(isnotnull("entry"))
    )


def sweep_thresholds(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the class counts at each distinct score, the input to all ROC metrics.

    ``positives`` and ``negatives`` count the rows at this ``threshold``, ``tp`` and ``fp`` those at
    or above it, and ``n_positive`` and ``n_negative`` those of the whole group.
    """
    counts = checkpointed(
        scores.groupBy(*keys, col("score").alias("threshold")).agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
        )
    ).withColumn("descending", -col("threshold"))
    positives = col("positives")
    negatives = col("negatives")
    slices = Slices.plan(counts, keys, ["descending"])
    cumulative_counts = slices.running_sums(
        counts,
        so_far={"tp": positives, "fp": negatives},
        totals={"n_positive": positives, "n_negative": negatives},
    )
    return slices.finish(cumulative_counts).drop("descending")


def compute_roc_points(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute every point of the exact ROC curve; a rate is null if its class is absent."""
    return sweep.select(
        *keys,
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "n_positive").alias("tpr"),
        try_divide("fp", "n_negative").alias("fpr"),
    )


def compute_roc_auc(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the class counts and exact ROC AUC, giving tied scores half weight."""
    return sweep.groupBy(*keys).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        _auc_expr().alias("auc"),
    )


def interpolate_roc_curve(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Interpolate the TPR at each integer FPR percentage, for groups with both classes.

    Each grid point is assigned to the one curve segment that spans it, so all but about a
    hundred segments per group are discarded before the shuffle.
    """
    fp = col("fp")
    negatives = col("negatives")
    n_negative = col("n_negative")
    first_pct = expr("if(fp = negatives, 0, 100 * (fp - negatives) div n_negative + 1)")
    last_pct = expr("100 * fp div n_negative")

    def interpolate(fpr_percent: Column) -> Column:
        remaining_fraction = (100 * fp - fpr_percent * n_negative) / (100 * negatives)
        tpr = (col("tp") - remaining_fraction * col("positives")) / col("n_positive")
        return struct(fpr_percent.cast("int").alias("fpr_percent"), tpr.alias("tpr"))

    points = when(
        (negatives > 0) & (first_pct <= last_pct),
        transform(sequence(first_pct, last_pct), interpolate),
    )
    return (
        sweep.filter((col("n_positive") > 0) & (n_negative > 0))
        .groupBy(*keys)
        .agg(flatten(collect_list(points)).alias("points"), _auc_expr().alias("auc"))
        .select(*keys, inline("points"), "auc")
    )


def find_best_f1_threshold(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the highest threshold that maximizes F1, along with the F1 at the default threshold."""
    threshold = col("threshold")
    candidates = sweep.filter(col("n_positive") > 0).withColumn(
        "fn", col("n_positive") - col("tp")
    )
    candidates = candidates.withColumn(
        "f1", _compute_class_metrics(*map(col, ("tp", "fp", "fn")))["f1"]
    )
    default_f1 = min_by("f1", when(predicts_fog(threshold), threshold))
    return (
        candidates.groupBy(*keys)
        .agg(
            F.max(struct("f1", threshold, "tp", "fp", "fn")).alias("best"),
            coalesce(default_f1, lit(0.0)).alias("default_f1"),
        )
        .select(
            *keys,
            "best.threshold",
            "best.tp",
            "best.fp",
            "best.fn",
            "best.f1",
            "default_f1",
        )
    )


def build_scorecard(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, foggy row count, accuracy, Brier score and AUC for each group."""
    score = col("threshold")
    positives = col("positives")
    negatives = col("negatives")
    n_rows = F.sum(positives + negatives)
    n_correct = when(predicts_fog(score), positives).otherwise(negatives)
    return sweep.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        F.sum(positives).alias("n_foggy"),
        (F.sum(n_correct) / n_rows).alias("accuracy"),
        (F.sum(positives * (1 - score) ** 2 + negatives * score**2) / n_rows).alias(
            "brier"
        ),
        _auc_expr().alias("auc"),
    )


def evaluate_probability_columns(
    df: DataFrame, models: dict[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Build a scorecard per ``keys`` and model; ``models`` maps names to probability columns."""
    wide_scores = df.select(
        *keys, "label", *(col(c).alias(name) for name, c in models.items())
    )
    scores = wide_scores.unpivot([*keys, "label"], list(models), "model_name", "score")
    group_keys = [*keys, "model_name"]
    return build_scorecard(
        sweep_thresholds(scores.filter(isnotnull("score")), group_keys), group_keys
    )


def compute_calibration(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare predicted probability with observed fog frequency across ten score bins."""
    score, label = col("score"), col("label")
    score_bin = least(floor(score * CALIBRATION_BINS), lit(CALIBRATION_BINS - 1)).cast(
        "int"
    )
    return scores.groupBy(*keys, score_bin.alias("score_bin")).agg(
        count("*").alias("n_rows"),
        F.sum(label).alias("n_foggy"),
        avg(score).alias("mean_score"),
        avg(label).alias("foggy_share"),
        avg((score - label) ** 2).alias("brier"),
    )


def evaluate_by_station(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Build a scorecard per run and station, ranking each run's stations by ascending accuracy."""
    keys = ["run_id", "station_id"]
    scorecards = checkpointed(build_scorecard(sweep_thresholds(scores, keys), keys))
    with_sort_key = scorecards.withColumn("larger_first", -col("n_rows"))
    ranked = with_row_number(
        with_sort_key, ["run_id"], ["accuracy", "larger_first", "station_id"], "rank"
    )
    return ranked.join(runs, "run_id", "left").select(
        *keys,
        "model_name",
        *scorecards.drop(*keys).columns,
        col("rank").cast("int").alias("worst_rank"),
    )


def with_run_metrics(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the holdout score count and AUC to each training run."""
    scorecards = build_scorecard(sweep_thresholds(scores, ["run_id"]), ["run_id"])
    return runs.join(scorecards, "run_id", "left").select(
        *runs.columns, coalesce("n_rows", lit(0)).alias("n_scored"), "auc"
    )


def assign_run_versions(runs: DataFrame) -> DataFrame:
    """Version each model's runs by training time and flag the best by AUC, the latest on a tie."""
    model_window = Window.partitionBy("model_name")
    auc_rank = row_number().over(
        model_window.orderBy(*map(desc, ("auc", "trained_at", "run_id")))
    )
    return runs.select(
        "run_id",
        "model_name",
        "trained_at",
        row_number()
        .over(model_window.orderBy("trained_at", "run_id"))
        .alias("version"),
        "n_scored",
        "auc",
        (isnotnull("auc") & (auc_rank == 1)).alias("is_best"),
    )


def evaluate_persistence_baseline(daily_features: DataFrame) -> DataFrame:
    """Evaluate the previous evening's label as a forecast, per station and season."""
    forecasts = daily_features.select(
        "station_id",
        "season",
        col(LABEL).cast("int").alias("label"),
        col("is_foggy_at_7pm_yesterday").cast("double").alias("score"),
    ).filter(all_not_null(["label", "score"]))
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    return compute_confusion_matrix(forecasts, ["station_id", "season"]).withColumns(
        {
            "majority_accuracy": greatest(tn + fp, fn + tp) / col("n_rows"),
            "fog_after_fog": try_divide(tp, tp + fp),
            "fog_after_clear": try_divide(fn, fn + tn),
        }
    )


def _compute_class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _auc_expr() -> Column:
    """Aggregate a sweep into AUC: the fraction of concordant pairs, with ties counting as half."""
    twice_concordant = col("negatives").cast(_COUNT_DECIMAL_TYPE) * (
        2 * col("tp") - col("positives")
    )
    twice_pairs = 2.0 * F.sum("positives") * F.sum("negatives")
    return try_divide(F.sum(twice_concordant).cast("double"), twice_pairs)

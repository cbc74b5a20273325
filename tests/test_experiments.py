"""Tests comparing the experiments with exact in-memory models fit on leakage-free training splits."""

import datetime as dt
import random

import numpy as np
import pytest
from numpy.testing import assert_allclose

from seafret.jobs import build_sql_statement
from seafret.operators.trends import TREND_FEATURES
from seafret.plans import experiments
from seafret.schemas import FEATURES, LABEL
from seafret.sources.tables import Workspace
from tests.brute_force import (
    ReferenceLogisticRegression,
    to_sorted_pandas,
    load_complete_evenings,
    pairwise_auc,
)
from tests.comparison import assert_matches_sql, run_sql
from tests.odd_tables import STATIONS, generate_training_rows
from tests.rows import append_input_file


@pytest.fixture(scope="module")
def archive(sample_dir):
    return load_complete_evenings(sample_dir)


def brier(probabilities, labels) -> float:
    return float(np.mean((probabilities - labels) ** 2))


def test_cross_validation_makes_out_of_fold_predictions_by_station(
    spark, sample_dir, out_dir, archive
):
    result = to_sorted_pandas(
        experiments.cross_validate_models(spark, sample_dir, out_dir)
    )
    folds = archive.station_id.map(sorted(set(archive.station_id)).index) % 5
    assert result.fold.tolist() == folds.tolist()
    report = Workspace(spark, out_dir).table("cross_validation_report").read().collect()
    aucs = {(row.fold, row.model_name): row.auc for row in report}
    for fold, rows in result.groupby("fold"):
        expected = ReferenceLogisticRegression(archive[folds != fold]).probability(
            archive[folds == fold]
        )
        assert_allclose(rows.logistic_probability, expected, atol=1e-5)
        forest_auc = pairwise_auc(rows.label, rows.forest_probability)
        assert aucs[fold, "random_forest"] == pytest.approx(forest_auc)
    humidity_auc = pairwise_auc(archive.label, archive.humidity_percent)
    assert pairwise_auc(result.label, result.forest_probability) > humidity_auc


def test_fold_containing_all_positive_labels_has_null_probabilities(
    cramped_spark, data_dir
):
    rows = generate_training_rows(random.Random(2), STATIONS, 15)
    rows = [row if row["station_id"] == "a" else row | {LABEL: False} for row in rows]
    append_input_file(data_dir, "evening_archive", rows)
    result = to_sorted_pandas(
        experiments.cross_validate_models(cramped_spark, data_dir)
    )
    assert result.groupby("station_id").fold.first().tolist() == [0, 1, 2, 3, 4, 0]
    for column in ("logistic_probability", "forest_probability"):
        assert result[column].isna().tolist() == (result.station_id == "a").tolist()


def test_backtest_trains_only_on_prior_quarters(spark, sample_dir, out_dir, archive):
    result = to_sorted_pandas(
        experiments.walk_forward_backtest(spark, sample_dir, out_dir)
    )
    quarters = archive.local_date.map(
        lambda d: dt.date(d.year, (d.month - 1) // 3 * 3 + 1, 1)
    )
    for start, rows in archive.groupby(quarters):
        train = archive[archive.local_date < start]
        predictions = result[result.quarter_start == start]
        if len(train) < 50 or train.label.nunique() < 2:
            assert predictions.empty
            continue
        assert set(predictions.n_train) == {len(train)}
        assert_allclose(
            predictions.probability,
            ReferenceLogisticRegression(train).probability(rows),
            atol=1e-5,
        )
    report_df = Workspace(spark, out_dir).table("backtest_report").read()
    assert report_df.count() == result.quarter_start.nunique()


def test_tuning_scores_each_hyperparameter_value_on_validation_set(
    spark, sample_dir, archive
):
    result = to_sorted_pandas(
        experiments.tune_models(spark, sample_dir), ["model_name", "setting"]
    )
    is_train = archive.local_date < experiments.ARCHIVE_TEST_FROM
    train = archive[is_train]
    validation = archive[~is_train]
    assert result.setting.tolist() == [0.001, 0.01, 1, 100, 4, 8, 12]
    assert set(zip(result.n_train, result.n_validation)) == {
        (len(train), len(validation))
    }
    logistic, forests = result[:4], result[4:]
    expected = [
        ReferenceLogisticRegression(train, strength=s).probability(validation)
        for s in logistic.setting
    ]
    assert_allclose(
        logistic.brier, [brier(p, validation.label) for p in expected], rtol=1e-5
    )
    assert forests.brier.nunique() == 3
    assert forests.brier.max() < brier(train.label.mean(), validation.label)
    assert result.index[result.is_best].tolist() == [
        t.brier.idxmin() for t in (logistic, forests)
    ]


def test_tuning_with_empty_validation_set_returns_no_rows(spark, odd_dir):
    assert experiments.tune_models(spark, odd_dir, dt.date(2030, 1, 1)).collect() == []


def test_extended_model_matches_reference_with_and_without_trend_features(
    spark, sample_dir
):
    result = to_sorted_pandas(experiments.extended_feature_model(spark, sample_dir))
    rows = load_complete_evenings(sample_dir, build_sql_statement("extended_training"))
    is_train = rows.local_date < experiments.READINGS_TEST_FROM
    for name, features in {
        "base": FEATURES,
        "extended": FEATURES + TREND_FEATURES,
    }.items():
        expected = ReferenceLogisticRegression(rows[is_train], features).probability(
            rows[~is_train]
        )
        assert_allclose(result[f"{name}_probability"], expected, atol=1e-5)


def test_extended_training_table_matches_sql_on_edge_cases(
    cramped_spark, odd_dir, out_dir
):
    experiments.extended_feature_model(cramped_spark, odd_dir, out_dir)
    training_df = Workspace(cramped_spark, out_dir).table("extended_training").read()
    assert_matches_sql(training_df, odd_dir, "extended_training")


def test_next_evening_forecast_is_no_worse_than_baseline(spark, sample_dir, archive):
    keys = ["station_id", "target_date"]
    result = to_sorted_pandas(
        experiments.next_evening_forecast(spark, sample_dir), keys
    )
    targets = run_sql(
        sample_dir,
        f"""SELECT station_id, local_date AS target_date, local_date - 1 AS local_date,
                   {LABEL}::INTEGER AS label FROM evening_archive WHERE label IS NOT NULL""",
    )
    examples = to_sorted_pandas(targets, keys).merge(archive.drop(columns="label"))
    is_train = examples.target_date < experiments.ARCHIVE_TEST_FROM
    holdout = examples[~is_train]
    next_day_fog_rate = examples[is_train].groupby(LABEL).label.mean()
    assert (
        result[[*keys, "label"]].values.tolist()
        == holdout[[*keys, "label"]].values.tolist()
    )
    assert_allclose(result.baseline, holdout[LABEL].map(next_day_fog_rate))
    assert (
        brier(result.probability, result.label)
        < brier(result.baseline, result.label) + 0.01
    )

"""Tests for training jobs, using exact in-memory reference fits and held-out metrics."""

import logging
import random

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from seafret.jobs import build_sql_statement
from seafret.ml.store import ModelStore
from seafret.plans import modelling, serving
from seafret.schemas import FEATURES, LABEL
from seafret.sources.tables import Workspace
from tests.brute_force import (
    ReferenceLogisticRegression,
    to_sorted_pandas,
    load_complete_evenings,
    pairwise_auc,
)
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import STATIONS, generate_training_rows, odd_tables
from tests.rows import append_input_file, make_dataframe


@pytest.fixture(scope="module")
def archive(sample_dir):
    return load_complete_evenings(sample_dir)


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Return a workspace containing trained logistic regression and random forest models."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("trained")))
    modelling.train_logistic(spark, sample_dir, workspace.root)
    modelling.train_forest(spark, sample_dir, workspace.root)
    return workspace


@pytest.fixture
def never_foggy_dir(data_dir):
    rows = generate_training_rows(random.Random(1), STATIONS[:2], 40)
    append_input_file(
        data_dir, "evening_archive", [row | {LABEL: False} for row in rows]
    )
    return data_dir


def test_split_holds_out_20_percent_per_class_across_dates_and_stations(
    spark, sample_dir, archive
):
    split = to_sorted_pandas(modelling.stratified_split(spark, sample_dir))
    assert split.label.tolist() == archive.label.tolist()
    for _, class_rows in split.groupby("label"):
        assert abs(class_rows.is_test.sum() - len(class_rows) / 5) <= 0.5
    for sort_keys in (["local_date", "station_id"], ["station_id", "local_date"]):
        first_half = split.sort_values(sort_keys).head(len(split) // 2)
        assert abs(first_half.is_test.mean() - 0.2) < 2 / len(first_half) ** 0.5


def test_split_is_independent_of_row_order_and_partitioning(
    spark, cramped_spark, odd_dir, data_dir
):
    append_input_file(
        data_dir, "evening_archive", odd_tables()["evening_archive"][::-1]
    )
    assert_same_rows(
        modelling.stratified_split(spark, data_dir),
        modelling.stratified_split(cramped_spark, odd_dir),
    )


def test_logistic_trainer_matches_reference_fit_on_training_set(trained, archive):
    result = to_sorted_pandas(trained.table("logistic_predictions").read())
    reference = ReferenceLogisticRegression(archive[~result.is_test], scaled_on=archive)
    assert_allclose(result.probability, reference.probability(archive), atol=1e-5)
    assert result.prediction.tolist() == (result.probability > 0.5).tolist()


def test_forest_auc_exceeds_humidity_baseline_on_test_set(trained, archive):
    result = to_sorted_pandas(trained.table("random_forest_predictions").read())
    test_set = archive.assign(probability=result.probability)[result.is_test]
    assert result.probability.between(0, 1).all()
    assert pairwise_auc(test_set.label, test_set.probability) > pairwise_auc(
        test_set.label, test_set.humidity_percent
    )


@pytest.mark.parametrize("name", ["logistic", "random_forest"])
def test_reports_are_computed_on_test_set(trained, name):
    test_set = to_sorted_pandas(
        trained.table(f"{name}_predictions").read().where("is_test")
    )
    metrics = trained.table(f"{name}_metrics").read().first()
    true_positives = (test_set.label * test_set.prediction).sum()
    assert (metrics.n_rows, metrics.tp) == (len(test_set), true_positives)
    assert metrics.accuracy == pytest.approx(
        (test_set.label == test_set.prediction).mean()
    )
    assert metrics.precision == pytest.approx(
        true_positives / test_set.prediction.sum()
    )
    assert metrics.recall == pytest.approx(true_positives / test_set.label.sum())
    assert metrics.auc == pytest.approx(
        pairwise_auc(test_set.label, test_set.probability)
    )
    assert (
        trained.table(f"{name}_roc_points").read().count()
        == test_set.probability.nunique()
    )
    assert trained.table(f"{name}_class_report").read().count() == 5
    assert trained.table(f"{name}_top_features").read().count() == 10


def test_scoring_with_saved_models_reproduces_trainer_probabilities(
    spark, sample_dir, trained
):
    scores_df = serving.score_archive(
        spark, sample_dir, model_dir=trained.path("models")
    )
    columns = ["local_date", "station_id", "probability"]
    for name in ("logistic", "random_forest"):
        assert_same_rows(
            scores_df.where(scores_df.model_name == name).dropna().select(columns),
            trained.table(f"{name}_predictions").read().select(columns),
        )


def test_trainer_logs_row_counts_before_and_after_filtering(spark, odd_dir, caplog):
    rows = odd_tables()["evening_archive"]
    with caplog.at_level(logging.INFO, "seafret"):
        n_complete = modelling.train_logistic(spark, odd_dir).count()
    n_labelled = sum(row[LABEL] is not None for row in rows)
    assert (
        f"{len(rows)} evenings, {n_labelled} of them labelled, {n_complete} complete"
        in (caplog.messages)
    )


def test_retraining_on_workspace_table_adds_version_with_own_metrics(
    spark, odd_dir, out_dir
):
    modelling.train_logistic(spark, odd_dir, out_dir)
    workspace = Workspace(spark, out_dir)
    training_rows = generate_training_rows(random.Random(3), STATIONS, 20)
    workspace.table("training").replace(
        make_dataframe(spark, "evening_archive", training_rows)
    )
    assert modelling.train_logistic(spark, odd_dir, out_dir, out_dir).count() == len(
        training_rows
    )
    first, second = (
        workspace.table("logistic_metrics").read().orderBy("trained_at").collect()
    )
    assert (first.version, second.version, second.n_rows) == (
        1,
        2,
        len(training_rows) / 5,
    )


@pytest.mark.parametrize("trainer", [modelling.train_logistic, modelling.train_forest])
def test_single_class_input_returns_null_predictions(spark, never_foggy_dir, trainer):
    result = to_sorted_pandas(trainer(spark, never_foggy_dir))
    assert (len(result), result.is_test.sum()) == (80, 16)
    assert result[["probability", "prediction"]].isna().all(axis=None)


@pytest.mark.parametrize(
    "job",
    [
        modelling.top_logistic_coefficients,
        modelling.top_forest_importances,
        modelling.per_station_logistic,
    ],
)
def test_single_class_input_returns_no_rankings_or_station_models(
    spark, never_foggy_dir, job
):
    assert job(spark, never_foggy_dir).collect() == []


def test_coefficients_minimise_objective_and_are_ranked_by_magnitude(
    cramped_spark, odd_dir
):
    result = to_sorted_pandas(
        modelling.top_logistic_coefficients(cramped_spark, odd_dir), ["feature"]
    )
    rows = load_complete_evenings(odd_dir)
    weights = result.set_index("feature").coefficient
    assert (
        ReferenceLogisticRegression(rows).excess(
            weights[list(FEATURES)], result.intercept[0]
        )
        < 1e-8
    )
    assert weights["is_night"] == weights["precip_1hr_in"] == 0
    ranked = result.sort_values("influence_rank")
    assert ranked.feature.tolist() == sorted(
        FEATURES, key=lambda name: (-abs(weights[name]), name)
    )
    assert ranked.is_top_10.tolist() == [True] * 10 + [False] * 14
    assert set(result.n_rows) == {len(rows)}


def test_importances_rank_predictive_features_first(spark, odd_dir):
    result = to_sorted_pandas(
        modelling.top_forest_importances(spark, odd_dir), ["influence_rank"]
    )
    assert set(result.feature[:2]) == {"humidity_percent", "wind_speed_mps"}
    assert result.feature.tolist()[-2:] == ["is_night", "precip_1hr_in"]
    assert result.importance.tolist()[-2:] == [0, 0]
    assert result.importance.sum() == pytest.approx(1)


def test_per_station_models_match_reference_fits(spark, sample_dir, archive):
    models = to_sorted_pandas(
        modelling.per_station_logistic(spark, sample_dir), ["station_id"]
    )
    eligible_stations = {
        station: rows
        for station, rows in archive.groupby("station_id")
        if len(rows) >= 30 and rows.label.nunique() == 2
    }
    assert models.station_id.tolist() == sorted(eligible_stations)
    for model in models.itertuples():
        rows = eligible_stations[model.station_id]
        reference = ReferenceLogisticRegression(rows)
        assert (model.n_rows, model.n_foggy) == (len(rows), rows.label.sum())
        assert_allclose(
            [model.means, model.scales], [reference.means, reference.scales], atol=1e-9
        )
        assert reference.excess(model.coefficients, model.intercept) < 1e-8


def test_forecasts_match_reference_fit_on_training_table(spark, sample_dir, out_dir):
    forecasts = to_sorted_pandas(
        modelling.readings_to_forecasts(spark, sample_dir, out_dir), ["request_id"]
    )
    training_rows = load_complete_evenings(
        sample_dir, build_sql_statement("training_table")
    )
    requests = to_sorted_pandas(
        run_sql(sample_dir, build_sql_statement("validated_requests")), ["request_id"]
    )
    valid_requests = requests[requests.error_kind.isna()]
    expected = ReferenceLogisticRegression(training_rows).probability(
        pd.DataFrame(np.stack(valid_requests.features), columns=FEATURES)
    )
    assert forecasts.request_id.tolist() == valid_requests.request_id.tolist()
    assert set(forecasts.n_training_rows) == {len(training_rows)}
    assert_allclose(forecasts.probability_of_fog, expected, atol=1e-4)

    workspace = Workspace(spark, out_dir)
    invalid_df = workspace.table("forecasts").read().where("outcome = 'invalid'")
    assert invalid_df.where("error IS NOT NULL").count() == len(requests) - len(
        valid_requests
    )
    details = ModelStore(spark, workspace.path("models")).details()["logistic"]
    assert details["version"] == 1 and details["trained_at"]

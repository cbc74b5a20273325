"""Tests for model versioning, explanations, and serving saved forecasting models."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from seafret import settings
from seafret.jobs import build_sql_statement
from seafret.ml import kernels
from seafret.ml.store import load_models
from seafret.operators.trends import TREND_FEATURES
from seafret.plans import evaluation, forecasting, ingest, modelling, serving
from seafret.schemas import EVENING_KEY, FEATURES
from seafret.sources.tables import Workspace
from tests.brute_force import (
    ReferenceLogisticRegression,
    to_sorted_pandas,
    load_complete_evenings,
    pairwise_auc,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.odd_tables import odd_tables
from tests.rows import append_input_file, parse_pacific_time, reading
from tests.stages import recorded_stages


def test_loads_latest_model_per_family_up_to_requested_version(spark, sample_dir):
    saved_models = load_models(spark, sample_dir)
    assert load_models(spark, sample_dir, 1, ["logistic"]) == {
        "logistic": saved_models["logistic"]
    }
    assert load_models(spark, sample_dir, 2)["logistic"] == saved_models["logistic_v2"]
    assert load_models(spark, sample_dir, 2).keys() == {"logistic", "random_forest"}
    for job in (
        serving.score_requests_batch,
        serving.score_whatif_forms,
        serving.score_archive,
    ):
        with pytest.raises(ValueError, match="has version 3"):
            job(spark, sample_dir, version=3)


def test_score_archive_supports_many_models(spark, data_dir):
    tables = odd_tables()
    logistic = next(model for model in tables["saved_models"] if model["coefficients"])
    models = [
        logistic | {"model_name": f"model{n}", "intercept": n / 50} for n in range(65)
    ]
    append_input_file(data_dir, "saved_models", models)
    append_input_file(data_dir, "saved_trees", [])
    append_input_file(data_dir, "evening_archive", tables["evening_archive"][:20])
    assert_matches_sql(
        serving.score_archive(spark, data_dir), data_dir, "score_archive"
    )


def test_shapley_values_match_brute_force_over_all_coalitions():
    rng, n = np.random.default_rng(1), 5
    trees = [
        {
            "split_feature": [*rng.integers(0, n - 1, 63), *[-1] * 64],
            "threshold": rng.choice([-1.0, -0.5, 0.0, 0.5], 127),
            "left_child": 2 * np.arange(127) + 1,
            "right_child": 2 * np.arange(127) + 2,
            "fog_share": rng.random(127),
        }
        for _ in range(4)
    ]
    trees, z = [pa.RecordBatch.from_pylist(trees)], rng.choice(
        [-2.0, -0.5, 0.0, 0.2, 1.0], (30, n)
    )

    def coalition_value(coalition):
        return kernels.predict_forest_proba(z * np.isin(range(n), coalition), trees)

    def shapley_value(feature):
        other_features = set(range(n)) - {feature}
        coalitions = (
            subset for size in range(n) for subset in combinations(other_features, size)
        )
        return sum(
            (coalition_value([*c, feature]) - coalition_value(c))
            / n
            / math.comb(n - 1, len(c))
            for c in coalitions
        )

    expected = np.column_stack([shapley_value(feature) for feature in range(n)])
    assert_allclose(kernels.mean_shapley_values(z, trees), expected, atol=1e-12)


def test_base_value_and_contributions_sum_to_model_output(spark, odd_dir):
    explanations = to_sorted_pandas(
        serving.explain_forecasts(spark, odd_dir), [*EVENING_KEY, "model_name"]
    )
    scores = to_sorted_pandas(
        run_sql(odd_dir, build_sql_statement("score_archive")),
        [*EVENING_KEY, "model_name"],
    )
    contributions = np.stack(explanations.contributions)
    output = explanations.base_value + contributions.sum(axis=1)
    assert_allclose(
        output.where(explanations.unit == "probability", 1 / (1 + np.exp(-output))),
        scores.probability,
    )
    assert_allclose(explanations.probability, scores.probability)
    assert explanations.top_feature.tolist() == [
        FEATURES[n] for n in np.abs(contributions).argmax(axis=1)
    ]


def test_stations_use_own_saved_model_or_fall_back_to_shared_model(
    spark, sample_dir, out_dir
):
    predictions_df = forecasting.serve_station_models(spark, sample_dir, out_dir)
    rows = to_sorted_pandas(predictions_df).merge(
        to_sorted_pandas(run_sql(sample_dir, build_sql_statement("training_table")))
    )
    archive = load_complete_evenings(sample_dir)
    for station, station_rows in rows.groupby("station_id"):
        history = archive[archive.station_id == station]
        if len(history) >= 30 and history.label.nunique() == 2:
            assert_allclose(
                station_rows.probability,
                ReferenceLogisticRegression(history).probability(station_rows),
                atol=1e-4,
            )
        else:
            assert (
                station_rows.model_used == "shared"
            ).all() and station_rows.probability.equals(station_rows.shared_probability)
    eval_rows = rows[(rows.model_used == "station") & rows.label.notna()]
    aucs = dict(
        Workspace(spark, out_dir)
        .table("station_report")
        .read()
        .select("model_name", "auc")
        .collect()
    )
    assert aucs["station"] == pytest.approx(
        pairwise_auc(eval_rows.label, eval_rows.probability)
    )
    assert_same_rows(
        forecasting.serve_station_models(spark, sample_dir, None, out_dir, 1),
        predictions_df,
    )


def test_extended_model_trains_on_readings_and_scores_reports(
    spark, sample_dir, out_dir
):
    features = [*FEATURES, *TREND_FEATURES]
    predictions_df = forecasting.serve_extended_model(spark, sample_dir, out_dir)
    training_rows = load_complete_evenings(
        sample_dir, build_sql_statement("extended_training")
    )
    clean_sql = build_sql_statement("clean_reports")
    reports_sql = f"SELECT DISTINCT report_id AS reading_id, *, NULL AS loaded_at FROM ({clean_sql})"
    sql = f"WITH readings AS ({reports_sql}) FROM ({build_sql_statement('extended_training')})"
    rows = to_sorted_pandas(predictions_df)
    evenings = to_sorted_pandas(run_sql(sample_dir, sql))
    null_mask = evenings[features].isna()
    is_complete = ~null_mask.any(axis=1)
    assert set(rows.n_training_rows) == {len(training_rows)}
    assert (
        rows.failed_field.tolist()
        == null_mask.idxmax(axis=1).where(~is_complete, None).tolist()
    )
    expected = ReferenceLogisticRegression(training_rows, features).probability(
        evenings[is_complete]
    )
    assert_allclose(rows.probability_of_fog[is_complete], expected, atol=2e-4)
    assert (
        Workspace(spark, out_dir).table("extended_quality").read().first().version == 1
    )
    assert_same_rows(
        forecasting.serve_extended_model(spark, sample_dir, model_dir=out_dir),
        predictions_df,
    )


def test_outlook_join_partitions_scale_with_input_size(spark, data_dir, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(settings.TASK_ROWS.key, 50)
    mornings = [
        parse_pacific_time("2022-01-01 09:00") + dt.timedelta(days=n)
        for n in range(600)
    ]
    append_input_file(
        data_dir,
        "readings",
        [reading(time, reading_id=n) for n, time in enumerate(mornings)],
    )
    with recorded_stages(session) as stages:
        forecasting.daytime_fog_outlook(session, data_dir, out_dir)
    assert {
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() >= 600
    } == {12}
    assert session.conf.get("spark.sql.shuffle.partitions") == "2"


def test_outlook_outperforms_baseline_and_ignores_future_readings(
    spark, sample_dir, data_dir, out_dir
):
    rows = to_sorted_pandas(
        forecasting.daytime_fog_outlook(spark, sample_dir, out_dir), ["reading_id"]
    )
    eval_rows = rows.dropna()
    assert rows.probability.between(0, 1).all()
    brier_scores = (
        eval_rows[["probability", "baseline"]].sub(eval_rows.label, axis=0) ** 2
    ).mean()
    assert brier_scores.probability < brier_scores.baseline
    report_df = Workspace(spark, out_dir).table("outlook_report").read()
    assert {row.local_hour for row in report_df.collect()} == set(range(19))

    readings_before_cutoff = run_sql(
        sample_dir, "FROM readings WHERE timestamp < '2024-07-15 20:00:00+00'"
    )
    append_input_file(data_dir, "readings", readings_before_cutoff.to_pylist())
    truncated_rows = to_sorted_pandas(
        forecasting.daytime_fog_outlook(spark, data_dir, model_dir=out_dir),
        ["reading_id"],
    )
    assert 0 < len(truncated_rows) < len(rows)
    assert_allclose(
        truncated_rows.probability,
        rows[rows.reading_id.isin(truncated_rows.reading_id)].probability,
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.clean_rejects, "rejected_cells"),
        (ingest.dedupe_readings, "deduplicated_readings"),
        (modelling.scaler_statistics, "scaler_statistics"),
        (modelling.per_station_logistic, "station_models"),
        (serving.score_archive, "archive_scores"),
        (serving.score_requests_batch, "answers"),
        (evaluation.model_run_registry, "run_registry"),
    ],
)
def test_job_rerun_is_idempotent(spark, odd_dir, out_dir, job, table):
    first_run_df = job(spark, odd_dir, out_dir)
    job(spark, odd_dir, out_dir)
    assert_same_rows(
        Workspace(spark, out_dir).table(table).read(2).select(first_run_df.columns),
        first_run_df,
    )

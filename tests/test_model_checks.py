"""Tests for lag diagnostics and saved-model evaluation, using small hand-computed cases."""

import datetime as dt
import math

import pytest

from seafret.plans import evaluation, experiments, series, warehouse
from seafret.schemas import FEATURES, LABEL
from seafret.sources.tables import Workspace
from tests.brute_force import to_sorted_pandas, pairwise_auc
from tests.rows import (
    append_input_file,
    foggy_reading,
    parse_pacific_time,
    reading,
    make_request_body,
)

VALID_SENSOR_VALUES = dict.fromkeys(
    (
        "dewpoint_f",
        "wind_speed_kt",
        "wind_direction_deg",
        "altimeter_inhg",
        "precip_1hr_in",
    ),
    1.0,
)


@pytest.fixture
def models_dir(data_dir):
    """Save two models to the data directory and return its path.

    ``logistic`` predicts 3/4 after a foggy evening and 1/4 otherwise; ``contrary`` predicts the
    complement.
    """

    def make_model(name, sign):
        return {
            "model_name": name,
            "features": FEATURES,
            "means": [0.0] * 24,
            "scales": [1.0] * 24,
            "coefficients": [0.0] * 23 + [sign * math.log(9)],
            "intercept": -sign * math.log(3),
        }

    append_input_file(
        data_dir,
        "saved_models",
        [make_model("logistic", 1), make_model("contrary", -1)],
    )
    return data_dir


def test_lags_use_row_offsets_and_spans_report_elapsed_hours(spark, data_dir):
    temperatures = {"10:00": 32.0, "10:20": 41.0, "11:20": 68.0}
    rows = [
        reading(parse_pacific_time(f"2024-01-01 {time}"), temp_f=f)
        for time, f in temperatures.items()
    ]
    append_input_file(data_dir, "readings", rows)
    last_row = warehouse.features_table(spark, data_dir).where("reading_id = 3").first()
    assert (
        last_row.temp_c_lag_2hr,
        last_row.temp_delta_1hr,
        last_row.temp_avg_3hr,
    ) == (0, 15, 25 / 3)
    spans = [row[1:] for row in sorted(series.row_lag_spans(spark, data_dir).collect())]
    assert spans == [(1, 2, 1 / 3, 2 / 3, 1, 0.5), (2, 1, 4 / 3, 4 / 3, 4 / 3, 0)]


def test_model_decay_reports_monthly_metrics(spark, models_dir):
    factories = enumerate((foggy_reading, foggy_reading, reading, reading), start=1)
    rows = [
        factory(parse_pacific_time(f"2024-01-0{day} 19:00"), **VALID_SENSOR_VALUES)
        for day, factory in factories
    ]
    append_input_file(models_dir, "readings", rows)
    metrics = (
        evaluation.saved_model_decay(spark, models_dir)
        .where("model_name = 'logistic'")
        .first()
    )
    assert (metrics.accuracy, metrics.brier, metrics.auc) == pytest.approx(
        (2 / 3, 11 / 48, 0.75)
    )


def test_inverted_shadow_model_flips_every_prediction(spark, models_dir):
    bodies = [make_request_body(**{FEATURES[-1]: was_foggy}) for was_foggy in (1, 1, 0)]
    rows = [
        {"received_at": parse_pacific_time("2024-01-01"), "body": body}
        for body in bodies
    ]
    append_input_file(models_dir, "score_requests", rows)
    (row,) = evaluation.shadow_score_requests(spark, models_dir).collect()
    assert row[2:] == pytest.approx((3, 1, 2, -1 / 6, 0.5))


def test_whatif_error_reflects_assuming_previous_evening_was_foggy(spark, models_dir):
    flags = dict.fromkeys((LABEL, FEATURES[-1], "is_night"), False)
    key = {
        "local_date": dt.date(2023, 1, 1),
        "station_id": "A",
        "season": "winter",
        "month": 1,
    }
    evening = dict.fromkeys((*FEATURES, "fog_fraction"), 0.0) | flags | key
    append_input_file(models_dir, "evening_archive", [evening])
    errors_df = evaluation.whatif_assumption_error(spark, models_dir)
    row = errors_df.where("model_name = 'logistic'").first()
    assert row[2:] == pytest.approx((1, 1, 0, 0.5, 0.5, 1 / 16, 9 / 16))


@pytest.mark.parametrize(
    ("job", "table", "model", "column"),
    [
        (
            experiments.extended_feature_model,
            "extended_report",
            "extended",
            "extended_probability",
        ),
        (
            experiments.next_evening_forecast,
            "next_evening_report",
            "baseline",
            "baseline",
        ),
    ],
)
def test_experiment_auc_matches_returned_predictions(
    spark, sample_dir, out_dir, job, table, model, column
):
    predictions = to_sorted_pandas(job(spark, sample_dir, out_dir), ["station_id"])
    aucs = dict(
        Workspace(spark, out_dir)
        .table(table)
        .read()
        .select("model_name", "auc")
        .collect()
    )
    assert aucs[model] == pytest.approx(
        pairwise_auc(predictions.label, predictions[column])
    )

"""Tests for the physical plan properties that let jobs scale to large tables."""

import datetime as dt
import re

import pytest

from seafret.operators import (
    cleaning,
    evenings,
    features,
    requests,
    staging,
    station_files,
    training,
)
from seafret.plans import evaluation, ingest, inspection, labels, series, serving
from seafret.sources.inputs import read_table
from tests.rows import make_dataframe, reading, utc


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's formatted physical plan."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def table(spark, sample_dir):
    return lambda name: read_table(spark, sample_dir, name)


def parse_plan_operators(plan_text: str) -> list[str]:
    """Return the plan's operator names in data flow order."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_features_use_one_shuffle_even_when_station_is_sliced(
    plan, cramped_spark, odd_dir
):
    staged_df = staging.stage_readings(read_table(cramped_spark, odd_dir, "readings"))
    plan_text = plan(features.add_features(staged_df))
    assert re.search(r"hashpartitioning\(station_id#\d+, _slice", plan_text)
    assert [
        parse_plan_operators(plan_text).count(name)
        for name in ("Scan", "Exchange", "Sort")
    ] == [1, 1, 1]


def test_training_table_prunes_daytime_rows_before_shuffle_and_has_no_join(plan, table):
    plan_text = plan(training.build_from_readings(table("readings")))
    assert parse_plan_operators(plan_text).index(
        "WindowGroupLimit"
    ) < parse_plan_operators(plan_text).index("Exchange")
    assert "Join" not in plan_text and "longitude" not in plan_text


def test_rank_limits_apply_before_shuffle(plan, table, spark, sample_dir):
    accepted_df = station_files.select_accepted_downloads(table("downloads"))
    for df in (accepted_df, inspection.sample_readings(spark, sample_dir)):
        operators = parse_plan_operators(plan(df))
        assert operators.index("WindowGroupLimit") < operators.index("Exchange")
        assert operators.count("Exchange") == 1


def test_labels_use_partial_aggregation_and_column_pruning(plan, spark, sample_dir):
    plan_text = plan(labels.evening_fog_labels(spark, sample_dir))
    assert parse_plan_operators(plan_text).index(
        "HashAggregate"
    ) < parse_plan_operators(plan_text).index("Exchange")
    assert (
        parse_plan_operators(plan_text).count("Exchange") == 1
        and "temp_f" not in plan_text
    )


def test_clock_lags_use_one_shuffle_and_no_join(plan, spark, sample_dir):
    plan_text = plan(series.clock_hour_lags(spark, sample_dir))
    assert (
        parse_plan_operators(plan_text).count("Exchange") == 1
        and "Join" not in plan_text
    )


def test_backfill_range_filter_is_pushed_down_to_scan(plan, spark, sample_dir):
    plan_text = plan(ingest.download_backfill_plan(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp,.*LessThan\(timestamp,",
        plan_text,
    )


def test_cleaning_validation_and_logistic_scoring_use_no_python_udfs(
    plan, table, spark, sample_dir
):
    validated_df = requests.validate_requests(table("score_requests"))
    scored_forms_df = serving.score_whatif_forms(spark, sample_dir)
    for df in (cleaning.clean(table("raw_reports")), validated_df, scored_forms_df):
        assert not [
            name
            for name in parse_plan_operators(plan(df))
            if "Python" in name or "Arrow" in name
        ]


def test_filtering_validated_requests_does_not_reparse_json(plan, table):
    validated_df = requests.validate_requests(table("score_requests"))
    filtered_df = validated_df.filter("error_kind IS NULL AND model_name = 'logistic'")
    assert plan(filtered_df).count("from_json") == plan(validated_df).count("from_json")


@pytest.mark.parametrize(
    "job", [serving.whatif_response_curves, evaluation.shadow_score_requests]
)
def test_forest_udf_is_evaluated_once_per_row(plan, spark, sample_dir, job):
    assert plan(job(spark, sample_dir)).count("forest_probability(") == 1


def test_station_zones_are_broadcast_only_below_size_threshold(
    plan, spark, cramped_spark, odd_dir
):
    assert "BroadcastHashJoin" in plan(labels.station_zone_labels(spark, odd_dir))
    assert "Broadcast" not in plan(labels.station_zone_labels(cramped_spark, odd_dir))


def test_extract_is_aggregated_by_station_and_time_before_join(
    plan, cramped_spark, odd_dir
):
    plan_text = plan(ingest.station_range_extract(cramped_spark, odd_dir))
    after_join = parse_plan_operators(plan_text)[
        parse_plan_operators(plan_text).index("SortMergeJoin") :
    ]
    assert "HashAggregate" not in after_join and re.search(
        r"hashpartitioning\(station#\d+, _g", plan_text
    )


def test_readings_are_aggregated_per_quarter_hour_before_zone_join(
    cramped_spark, monkeypatch
):
    rows = [
        reading(utc("2024-01-02 03:00") + dt.timedelta(seconds=n)) for n in range(3600)
    ]
    readings_df = make_dataframe(cramped_spark, "readings", rows)
    join_inputs = []
    stations_df = make_dataframe(
        cramped_spark, "stations", [{"station_id": "A", "time_zone": "America/Denver"}]
    )
    original_join = type(readings_df).join
    monkeypatch.setattr(
        type(readings_df),
        "join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    assert (
        evenings.label_by_station_zone(readings_df, stations_df)
        .first()
        .total_valid_points
        == 3600
    )
    assert [df.count() for df in join_inputs] == [4]

"""Tests comparing the sampling and approximation jobs with exact results."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql.functions import broadcast

from seafret.operators import profiling
from seafret.plans import evaluation, inspection
from seafret.schemas import CLEAN_COLUMNS
from tests.brute_force import to_sorted_pandas, pairwise_auc
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import odd_tables
from tests.rows import append_input_file, make_dataframe, reading, utc
from tests.stages import recorded_stages


@pytest.fixture(
    params=[("spark", "sample_dir"), ("cramped_spark", "odd_dir")], ids=lambda p: p[1]
)
def inputs(request):
    """Return a (Spark session, data directory) pair."""
    return tuple(map(request.getfixturevalue, request.param))


def test_approx_quantile_rank_error_is_within_one_percent(inputs):
    result = to_sorted_pandas(
        inspection.approx_reading_quantiles(*inputs), ["station_id", "measure"]
    )
    readings = run_sql(inputs[1], "FROM readings").to_pandas()
    unpivoted = readings.melt(
        "station_id", sorted(set(result.measure)), "measure"
    ).dropna()
    groups = unpivoted.groupby(["station_id", "measure"]).value
    assert result.measure.nunique() == 6
    for row, (key, values) in zip(result.itertuples(), groups, strict=True):
        assert (row.station_id, row.measure, row.n_values) == (*key, len(values))
        tolerance = len(values) / 100 + 1
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_monthly_coverage_is_within_five_percent(inputs):
    result = to_sorted_pandas(
        inspection.approx_monthly_coverage(*inputs), ["month_start"]
    )
    exact = run_sql(
        inputs[1],
        """SELECT date_trunc('month', day)::DATE AS month_start, count(*),
                  count(DISTINCT station_id), count(DISTINCT (station_id, day)),
                  count(DISTINCT (station_id, timestamp))
           FROM (SELECT *, timezone('UTC', timestamp)::DATE AS day FROM readings)
           WHERE day IS NOT NULL GROUP BY 1 ORDER BY 1""",
    ).to_pandas()
    assert result.values[:, :2].tolist() == exact.values[:, :2].tolist()
    np.testing.assert_allclose(result.iloc[:, 2:], exact.iloc[:, 2:], rtol=0.05)


def test_approx_distinct_counts_ignore_duplicates_at_high_cardinality(spark, data_dir):
    timestamps = [utc("2024-01-01") + dt.timedelta(seconds=n) for n in range(150_000)]
    append_input_file(data_dir, "readings", map(reading, timestamps))
    (before,) = inspection.approx_monthly_coverage(spark, data_dir).collect()
    append_input_file(data_dir, "readings", map(reading, timestamps[::-3]))
    (after,) = inspection.approx_monthly_coverage(spark, data_dir).collect()
    assert before.n_reports == pytest.approx(len(timestamps), rel=0.05)
    assert after.asDict() == before.asDict() | {"n_readings": 200_000}


def test_approx_roc_points_lie_on_exact_curve(inputs):
    result = to_sorted_pandas(
        evaluation.approx_roc_curve(*inputs), ["run_id", "fpr_percent"]
    )
    scores = (
        run_sql(inputs[1], "SELECT DISTINCT * FROM holdout_scores")
        .drop_null()
        .to_pandas()
    )
    runs = {
        run_id: rows
        for run_id, rows in scores.groupby("run_id")
        if rows.label.nunique() == 2
    }
    assert set(result.run_id) == set(runs)
    for run_id, points in result.groupby("run_id"):
        counts = (
            runs[run_id].groupby(["score", "label"]).size().unstack(fill_value=0)[::-1]
        )
        fpr, tpr = (
            np.append(0, counts[label].cumsum() / counts[label].sum())
            for label in (0, 1)
        )
        min_tpr, max_tpr = (
            np.interp(points.fpr_percent / 100 + d, fpr, tpr) for d in (-1e-9, 1e-9)
        )
        assert points.fpr_percent.tolist() == list(range(101))
        assert points.tpr.between(min_tpr - 1e-9, max_tpr + 1e-9).all()
        assert points.tpr.is_monotonic_increasing and points.tpr.between(0, 1).all()
        np.testing.assert_allclose(
            points.auc, pairwise_auc(runs[run_id].label, runs[run_id].score)
        )


def test_uniformly_samples_five_unmodified_readings_per_station(inputs):
    sample = inspection.sample_readings(*inputs).toArrow()
    columns = ", ".join(("reading_id", *CLEAN_COLUMNS))
    sample_filter = f"reading_id IN {tuple(sample['reading_id'].to_pylist())}"
    expected_sql = f"""SELECT (row_number() OVER (PARTITION BY station_id ORDER BY reading_id))::INT
                   AS draw, {columns} FROM readings WHERE {sample_filter}"""
    assert_same_rows(sample, run_sql(inputs[1], expected_sql))

    readings = run_sql(
        inputs[1], f"SELECT *, {sample_filter} AS drawn FROM readings"
    ).to_pandas()
    by_station = readings.groupby("station_id")
    assert by_station.drawn.sum().tolist() == by_station.size().clip(upper=5).tolist()
    relative_ranks = (
        by_station.reading_id.rank() - 0.5
    ) / by_station.reading_id.transform("size")
    assert abs(relative_ranks[readings.drawn].mean() - 0.5) < 1.5 / len(sample) ** 0.5


def test_sample_prunes_candidates_before_shuffle(spark, cramped_spark):
    def build_sample(session):
        values_df = make_dataframe(session, "readings", [reading(None)]).drop(
            "reading_id"
        )
        readings_df = (
            session.range(0, 20_000, 1, 40)
            .toDF("reading_id")
            .join(broadcast(values_df))
        )
        return profiling.sample_per_station(readings_df, 5, 42)

    sample_df = build_sample(spark)
    with recorded_stages(spark) as stages:
        sampled_rows = sample_df.collect()
    assert 5 <= sum(stage.shuffleWriteRecords() for stage in stages) < 40
    assert sorted(sampled_rows) == sorted(build_sample(cramped_spark).collect())


def test_sample_ignores_row_order(spark, odd_dir, data_dir):
    append_input_file(data_dir, "readings", odd_tables()["readings"][::-1])
    assert_same_rows(
        *(inspection.sample_readings(spark, path) for path in (odd_dir, data_dir))
    )

"""Tests for model parity with Spark ML, model persistence, and hour embeddings."""

import random

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, dayofmonth, when

from seafret import settings
from seafret.ml import embeddings
from seafret.ml.dataset import select_complete_rows
from seafret.ml.forest import ForestModel, grow_forest, grow_forests
from seafret.ml.logistic import LogisticModel, fit_logistic
from seafret.ml.scaler import Scaler
from seafret.ml.store import ModelStore, load_models
from seafret.plans import series
from seafret.sources.inputs import read_table
from tests.brute_force import ReferenceLogisticRegression, to_sorted_pandas
from tests.rows import (
    append_input_file,
    foggy_reading,
    make_dataframe,
    parse_pacific_time,
    reading,
)


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return select_complete_rows(read_table(spark, odd_dir, "evening_archive"))


@pytest.fixture(scope="module")
def forest(rows):
    return grow_forest(rows, Scaler.fit(rows), depth=4)


def test_logistic_fit_matches_spark_ml(rows):
    (model,) = fit_logistic(rows)
    training_df = rows.select(
        array_to_vector(model.scaler.standardise()).alias("features"), "label"
    )
    estimator = LogisticRegression(
        regParam=1 / rows.count(), standardization=False, tol=1e-12
    )
    expected = estimator.fit(training_df)
    assert_allclose(model.coefficients, expected.coefficients.toArray(), atol=1e-4)
    assert model.intercept == pytest.approx(expected.intercept, abs=1e-4)


def test_logistic_fit_converges_on_separable_data_partitioned_by_label(rows):
    outlier = when(col("temp_c") > 17, 1e12).otherwise(col("dewpoint_c"))
    separable_df = rows.withColumns(
        {"label": (col("temp_c") > 14).cast("int"), "dewpoint_c": outlier}
    )
    (model,) = fit_logistic(separable_df.repartitionByRange(2, "label"))
    assert (
        ReferenceLogisticRegression(to_sorted_pandas(separable_df)).excess(
            model.coefficients, model.intercept
        )
        < 1e-8
    )


def test_tree_table_probabilities_match_spark_ml(spark, rows, forest):
    table_scores_df = rows.withColumn(
        "from_table", forest.as_table(spark).probability()
    )
    scores = to_sorted_pandas(forest.score(table_scores_df, "from_model"))
    assert_allclose(scores.from_table, scores.from_model, atol=1e-12)


def test_forest_is_independent_of_input_partitioning(rows, forest):
    refitted = grow_forest(rows.repartition(5), forest.scaler, depth=4)
    assert refitted.importances == forest.importances


def test_large_forests_train_sequentially_and_match_parallel_fits(
    spark, odd_dir, rows, monkeypatch
):
    subsets = [dayofmonth("local_date") % 3 != fold for fold in range(3)]
    parallel_forests = grow_forests(rows, subsets, depth=3)
    original_fit = RandomForestClassifier.fit
    active_fits = []
    active_counts = []

    def tracked_fit(classifier, training_df):
        active_fits.append(classifier)
        active_counts.append(len(active_fits))
        model = original_fit(classifier, training_df)
        active_fits.remove(classifier)
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", tracked_fit)
    session = spark.newSession()
    session.conf.set(settings.FOREST_ROWS.key, 1)
    reloaded_df = select_complete_rows(read_table(session, odd_dir, "evening_archive"))
    sequential_forests = grow_forests(reloaded_df, subsets, depth=3)
    assert active_counts == [1, 1, 1]
    assert [f.importances for f in sequential_forests] == [
        f.importances for f in parallel_forests
    ]


def test_tree_branches_left_at_threshold_and_respects_depth_limit(spark):
    tree = {
        "split_feature": [0, -1, 0, -1, -1],
        "threshold": [1.0, 0.0, 2.0, 0.0, 0.0],
        "left_child": [1, -1, 3, -1, -1],
        "right_child": [2, -1, 4, -1, -1],
        "fog_share": [0.5, 0.1, 0.7, 0.6, 0.9],
    }
    model = ForestModel(
        Scaler(("id",), (0.0,), (1.0,)), make_dataframe(spark, "saved_trees", [tree])
    )
    scores_df = spark.range(1, 4).select(
        model.probability(), model.probability(depth=1)
    )
    assert scores_df.collect() == [(0.1, 0.1), (0.6, 0.7), (0.9, 0.7)]


def test_model_store_loads_latest_or_earlier_version_per_name(spark, out_dir):
    scaler = Scaler(("temp_c",), (0.1 + 0.2,), (3.0,))
    first, other, second = (
        LogisticModel(scaler, (weight,), -1.5) for weight in (1.0, 2.0, 3.0)
    )
    store = ModelStore(spark, out_dir)
    versions = [
        store.save("a", first),
        store.save("b", other),
        store.save("a", second, auc=0.9),
    ]
    assert versions == [1, 2, 3]
    assert load_models(spark, out_dir) == {"a": second, "b": other}
    assert load_models(spark, out_dir, version=2) == {"a": first, "b": other}
    assert store.details()["a"]["auc"] == 0.9


def test_hours_with_correlated_fog_have_similar_embeddings(spark, data_dir):
    rng = random.Random(4)
    foggy_hours_by_station = {"dawn": range(4, 8), "dusk": range(18, 22)}
    readings = [
        (
            foggy_reading
            if rng.random() < (0.9 if hour in foggy_hours else 0.05)
            else reading
        )(
            parse_pacific_time(f"2024-{month:02d}-{day} {hour:02d}:10"),
            station_id=station,
        )
        for station, foggy_hours in foggy_hours_by_station.items()
        for month in (1, 2, 6)
        for day in range(11, 26)
        for hour in range(23)
    ]
    append_input_file(data_dir, "readings", [*readings, reading(None)])
    embeddings_df = series.time_of_day_embeddings(spark, data_dir)
    hours = to_sorted_pandas(embeddings_df, ["local_hour"])
    assert hours.n_readings.tolist() == [90] * 23 + [0]

    def cosine_similarity(hour_a: int, hour_b: int) -> float:
        u = hours.embedding[hour_a]
        v = hours.embedding[hour_b]
        return u @ v / np.linalg.norm(u) / np.linalg.norm(v)

    assert (
        min(cosine_similarity(4, 7), cosine_similarity(18, 21)) > 0.9
        and cosine_similarity(5, 19) < 0
    )
    assert hours.explained_share[5] > 0.9

    input_df = make_dataframe(
        spark,
        "readings",
        [reading(parse_pacific_time("2024-07-01 05:59")), reading(None)],
    )
    result = embeddings.with_hour_embedding(
        input_df, embeddings.collect_hour_vectors(embeddings_df)
    ).collect()
    assert [row.hour_embedding for row in result] == [list(hours.embedding[5]), None]

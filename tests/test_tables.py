"""Tests for table overwrites, incremental updates and the shared checkpoint directory."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, timestamp_seconds, when

from seafret import settings
from seafret.session import get_checkpoint_dir, create_local_dataframe
from seafret.sources import incremental
from seafret.sources.tables import Workspace
from tests.comparison import assert_same_rows
from tests.rows import utc
from tests.stages import recorded_stages

KEYS = ["station_id", "local_date"]
JANUARY = dt.date(2024, 1, 1)
JULY = dt.date(2024, 7, 1)


@pytest.fixture
def workspace(spark, out_dir):
    return Workspace(spark, out_dir)


@pytest.fixture
def days(spark):
    """Return a factory that builds a DataFrame from (station, date, count) tuples."""
    return lambda *rows: create_local_dataframe(
        spark, rows, "station_id string, local_date date, n bigint"
    )


def add_up(rows):
    return rows.groupBy(*KEYS).agg(F.sum("n").alias("n"))


def make_minute_series(spark, n_rows):
    return spark.range(n_rows).select(
        timestamp_seconds(60 * col("id")).alias("timestamp"), col("id").alias("n")
    )


def test_failed_overwrite_preserves_existing_rows(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(3))
    failing_df = spark.range(100).select(
        when(col("id") > 90, raise_error("lost")).otherwise(1)
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert workspace.table("numbers").read().count() == 3


def test_self_overwrite_keeps_previous_snapshot_readable(spark, workspace):
    table = workspace.table("numbers")
    initial_df = table.replace(spark.range(3))
    initial_dirs = table.folders()
    table.replace(initial_df.union(initial_df))
    assert (initial_df.count(), table.read().count()) == (3, 6)
    assert table.superseded_folders() == initial_dirs


def test_reading_missing_table_raises_file_not_found(workspace):
    with pytest.raises(FileNotFoundError, match="no table has been written"):
        workspace.table("nothing").read()


def test_csv_round_trip_preserves_rows(spark, workspace):
    texts = [
        "<NA>",
        "nan",
        "NaN",
        "null",
        " ",
        '"',
        '""',
        ",",
        "\\",
        "\\n",
        "\n",
        "\r",
        "#",
        "é🌫",
    ]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, None]
    timestamps = [
        utc("2023-11-05 08:30:00.000001"),
        utc("1500-01-01"),
        utc("9999-12-31"),
        None,
    ]
    rows = [(text, numbers[n % 5], timestamps[n % 4]) for n, text in enumerate(texts)]
    input_df = create_local_dataframe(
        spark, rows, "text string, number double, time timestamp"
    )
    assert_same_rows(workspace.table("odd").replace(input_df, "csv"), input_df)


def test_merge_rewrites_only_partitions_with_matched_rows(workspace, days):
    table = incremental.get_station_day_table(workspace, "counts")
    table.merge(days(("A", JANUARY, 1), ("A", JULY, 1), ("A", None, 1)), KEYS, add_up)
    dirs_before = set(table.folders())
    table.merge(days(("B", JANUARY, 5), ("A", None, 2), ("A", None, 3)), KEYS, add_up)
    assert len(dirs_before - set(table.folders())) == 1
    assert_same_rows(
        table.read(),
        days(("A", JANUARY, 1), ("B", JANUARY, 5), ("A", JULY, 1), ("A", None, 6)),
    )


def test_high_frequency_data_uses_intraday_partitions_to_prune_reads(
    cramped_spark, out_dir
):
    midnight = int(utc("2024-01-01").timestamp())
    full_day_df = cramped_spark.range(0, 86_400, 50).select(
        timestamp_seconds(midnight + col("id")).alias("timestamp"), lit(1).alias("n")
    )
    table = incremental.get_time_partitioned_table(
        Workspace(cramped_spark, out_dir), "dense"
    )
    table.append(full_day_df)
    last_minutes_df = full_day_df.filter(col("timestamp") >= utc("2024-01-01 23:55"))
    assert table.read_near(last_minutes_df).count() < full_day_df.count() / 10
    table.upsert(last_minutes_df.withColumn("n", lit(2)), ["timestamp"])
    assert dict(table.read().groupBy("n").count().collect()) == {
        1: full_day_df.count() - 6,
        2: 6,
    }


def test_growing_partitions_split_regardless_of_first_batch_size(
    cramped_spark, out_dir
):
    input_df = cramped_spark.range(0, 20_000, 10).select(
        timestamp_seconds(1_700_000_000 + 60 * col("id")).alias("timestamp"),
        col("id").alias("n"),
    )
    table = incremental.get_time_partitioned_table(
        Workspace(cramped_spark, out_dir), "growing"
    )
    for batch_filter in ("n = 0", "n BETWEEN 1 AND 2500", "n > 2500"):
        table.append(input_df.filter(batch_filter))
    dirs_before = set(table.folders())
    late_df = input_df.filter("n = 1230").withColumn("n", -col("n"))
    assert table.read_near(late_df).count() <= 300
    table.upsert(late_df, ["timestamp"])
    assert (
        cramped_spark.read.parquet(*set(table.folders()) - dirs_before).count() <= 300
    )
    assert_same_rows(table.read(), input_df.filter("n != 1230").union(late_df))


def test_compaction_of_small_appends_skips_large_directory(
    workspace, days, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_APPENDS", 3)
    table = incremental.get_station_day_table(workspace, "counts")
    table.append(days(*[("A", JULY, 0)] * 50))
    (large_dir,) = table.folders()
    for n in range(3):
        table.append(days(("A", JULY, n)))
    assert table.folders()[0] == large_dir and (
        len(table.folders()),
        table.read().count(),
    ) == (2, 53)


def test_skips_writes_at_or_below_committed_progress(workspace, days):
    table = incremental.get_station_day_table(workspace, "counts")
    table.append(days(("A", JULY, 1)), progress=4)
    table.append(days(("B", JULY, 1)), progress=4)
    table.merge(days(("A", JULY, 1)), KEYS, add_up, progress=3)
    table.upsert(days(("A", JULY, 7)), KEYS, progress=4)
    assert (table.read().collect(), table.progress) == ([("A", JULY, 1)], 4)


def test_partition_is_compacted_when_max_appends_is_exceeded(
    workspace, days, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_APPENDS", 3)
    table = incremental.get_station_day_table(workspace, "counts")
    dir_counts = []
    for n in range(5):
        table.append(days(("A", JULY, n)))
        dir_counts.append(len(table.folders()))
    assert dir_counts == [1, 2, 3, 1, 2]
    assert sorted(row.n for row in table.read().collect()) == [0, 1, 2, 3, 4]


def test_initially_empty_table_supports_merge_and_upsert(workspace, days):
    table = incremental.get_station_day_table(workspace, "counts")
    table.merge(days(), KEYS, add_up)
    table.merge(days(("A", JULY, 1)), KEYS, add_up)
    table.upsert(days(("A", JULY, 9)), KEYS)
    assert table.read().collect() == [("A", JULY, 9)]


@pytest.mark.parametrize(("n_versions", "n_shuffles"), [(2, 1), (1000, 2)])
def test_seed_shuffles_once_unless_keys_are_skewed(
    cramped_spark, out_dir, n_versions, n_shuffles
):
    timestamps = [utc("2024-01-01") + dt.timedelta(hours=n) for n in range(600)]
    rows = [(ts, 1) for ts in timestamps[1:] + timestamps[:1] * n_versions]
    table = incremental.get_time_partitioned_table(
        Workspace(cramped_spark, out_dir), "hours"
    )
    with mock.patch.object(table, "_write", wraps=table._write) as write_spy:
        table.seed(
            create_local_dataframe(
                cramped_spark, rows, "timestamp timestamp, n bigint"
            ),
            ["timestamp"],
            lambda df: df.groupBy("timestamp").agg(F.sum("n").alias("n")),
        )
    plan = write_spy.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == n_shuffles
    assert [row.n for row in sorted(table.read().collect())] == [n_versions] + [1] * 599
    assert len(table.folders()) > 3


@pytest.mark.parametrize("step", [100, 1000])
def test_upsert_above_broadcast_threshold_avoids_full_table_shuffle(
    spark, out_dir, step
):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES.key, 20_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = incremental.get_time_partitioned_table(
        Workspace(session, out_dir), "minutes"
    )
    table.append(make_minute_series(session, 50_000))
    input_df = make_minute_series(session, 50_500)
    is_upserted = expr(f"n % {step} = 1 OR n >= 50000")
    updates_df = input_df.filter(is_upserted).withColumn("n", -col("n"))
    with recorded_stages(session) as stages:
        table.upsert(updates_df, ["timestamp"])
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 15_000
    assert_same_rows(table.read(), input_df.filter(~is_upserted).union(updates_df))


def test_seed_sort_task_count_scales_with_row_count(spark, out_dir):
    session = spark.newSession()
    n_tasks = spark.sparkContext.defaultParallelism + 10
    session.conf.set(settings.TASK_ROWS.key, 100)
    input_df = make_minute_series(session, 100 * n_tasks)
    table = incremental.get_time_partitioned_table(
        Workspace(session, out_dir), "minutes"
    )
    with recorded_stages(session) as stages:
        table.seed(input_df, ["timestamp"], lambda df: df.dropDuplicates(["timestamp"]))
    assert [stage.numTasks() for stage in stages if stage.outputRecords()] == [n_tasks]
    assert_same_rows(table.read(), input_df)


def test_partitioned_write_does_not_sort(spark, workspace):
    table = incremental.get_time_partitioned_table(workspace, "minutes")
    with recorded_stages(spark) as stages:
        table.append(make_minute_series(spark, 100_000))
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0]
    assert (len(table.folders()), table.read().count()) == (2, 100_000)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_default_workspace_is_under_checkpoint_dir(spark):
    assert Path(Workspace(spark).root).parent == Path(get_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

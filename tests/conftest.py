"""Shared Spark session and directory fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from seafret import settings
from tests.odd_tables import odd_tables
from tests.rows import append_input_file

pytest.register_assert_rewrite("tests.comparison")

# Test queries are too short to benefit from the JVM's optimising compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with a half-hour offset and daylight saving.

    Results must not depend on the session time zone, so every test runs in an unusual one.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample dataset of about 30,000 readings."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Create a session with low thresholds so that small inputs exercise large-table code paths."""
    session = spark.newSession()
    limits = {
        settings.MIN_SLICE_ROWS.key: 10,
        settings.PARTITION_ROWS.key: 150,
        settings.BROADCAST_BYTES.key: 1,
        settings.LARGE_FILE_BYTES.key: 1000,
        settings.BATCH_BYTES.key: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in limits.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write each edge-case table as two files so that a stream can read it in two micro-batches."""
    input_dir = str(tmp_path_factory.mktemp("odd"))
    for name, rows in odd_tables().items():
        append_input_file(input_dir, name, rows[0::2])
        append_input_file(input_dir, name, rows[1::2])
    return input_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create an input directory in which all tables except the saved models are empty."""
    input_dir = str(tmp_path_factory.mktemp("empty"))
    for name, rows in odd_tables().items():
        append_input_file(input_dir, name, rows if name.startswith("saved_") else [])
    return input_dir


@pytest.fixture
def data_dir(tmp_path):
    """Return a temporary path for a test's own input tables."""
    return str(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path):
    """Return an unused temporary output path."""
    return str(tmp_path / "out")

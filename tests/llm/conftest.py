"""Spark settings tuned for small test tables."""

import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """Use few partitions and small Arrow batches so that tasks process multiple batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    return session

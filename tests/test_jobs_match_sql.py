"""Tests that every job with an exactly specified result matches its reference SQL query.

Each job runs on sample data, empty tables, and edge-case data partitioned like a very large table.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from seafret.jobs import get_all_jobs, get_sql_statements
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, cramped_spark, sample_dir, odd_dir, empty_dir):
    """Run the selected tests' comparisons concurrently, since each leaves most cores idle."""
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (cramped_spark, odd_dir),
        "empty": (spark.newSession(), empty_dir),
    }

    def run_comparison(name: str, data: str) -> None:
        session, data_dir = inputs[data]
        assert_matches_sql(get_all_jobs()[name](session, data_dir), data_dir, name)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        test.name: pool.submit(run_comparison, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", get_sql_statements())
def test_job_matches_reference_sql(comparisons, request, name, data):
    comparisons[request.node.name].result()

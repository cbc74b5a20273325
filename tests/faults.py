"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from seafret.sources.versions import VersionLog

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_publishing(table_name: str) -> Iterator[None]:
    """The block must fail when the named table has been written but not yet published."""
    with _inject_publish_failure(lambda root: root.endswith(f"/{table_name}")):
        with pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE):
            yield


def run_with_failure_after_each_publish(job: Callable[[], DataFrame]) -> DataFrame:
    """Retry ``job`` until it completes, letting each attempt publish only one table."""
    for _ in range(20):
        counter = itertools.count()
        try:
            with _inject_publish_failure(
                lambda root, counter=counter: next(counter) > 0
            ):
                return job()
        except Exception as error:
            if _INJECTED_FAILURE_MESSAGE not in str(error):
                raise
    raise AssertionError("the job repeats steps that it has completed")


def _inject_publish_failure(should_fail: Callable[[str], bool]):
    original_publish = VersionLog.publish

    def publish_or_fail(version_log: VersionLog, record: dict) -> int:
        if should_fail(version_log.root):
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return original_publish(version_log, record)

    return mock.patch.object(VersionLog, "publish", publish_or_fail)

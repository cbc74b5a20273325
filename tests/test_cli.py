"""Tests for the command-line interface."""

import datetime as dt
import logging

import pyarrow.parquet as pq
import pytest

from seafret import cli
from seafret.jobs import get_all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_accepts_options_and_writes_result(
    spark, odd_dir, out_dir, monkeypatch, caplog
):
    # The CLI increases log verbosity; caplog restores the original level after the test.
    caplog.set_level(logging.INFO, "seafret")
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)
    options = ["--start", "2020-01-01", "--end", "2020-01-11", "--result-dir", out_dir]
    cli.main(["download_backfill_plan", odd_dir, *options])
    ranges = {
        (row["range_start"], row["n_days"])
        for row in pq.read_table(out_dir).to_pylist()
    }
    assert ranges == {(dt.date(2020, 1, 1), 10)}

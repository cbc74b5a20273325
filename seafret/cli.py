"""Command-line interface: ``seafret JOB DATA_DIR [options]``."""

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from seafret.jobs import Job, get_all_jobs
from seafret.session import build_session

_OPTION_HELP = {
    "out_dir": "where tables are stored; otherwise a new folder under spark.checkpoint.dir",
    "model_dir": "a model folder or a trainer's store; otherwise the input folder",
    "version": "serve the models as they were at this version",
    "source": "read the readings from this catalog table or folder instead",
    "database": "the catalog database to publish in; otherwise the current one",
    "training_table": "train on this catalog table instead of on evening_archive",
    "warehouse_dir": "train on the table built in this folder instead of on evening_archive",
    "landing_dir": "read station files from this folder instead of from downloads",
    "every": "keep polling at this interval, such as '1 minute', instead of ending when caught up",
}


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run one of ``jobs`` (default: the fog jobs) and show its result or write it as Parquet."""
    jobs = jobs or get_all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    master, conf, result_dir, n_rows = map(
        options.pop, ("master", "conf", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("seafret").setLevel(logging.INFO)
    result_df = job(build_session(master, dict(conf)), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(n_rows, truncate=False)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "seafret", description="Run an analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder that holds the input tables")
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is not parameter.empty:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_get_type_converter(parameter.annotation),
                default=parameter.default,
                help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
            )
    parser.add_argument(
        "--result-dir", help="write the result here as Parquet; must not exist"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise show this many rows"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def _get_type_converter(annotation: type) -> Callable[[str], object]:
    base_type = next(iter(typing.get_args(annotation)), annotation)
    return {dt.date: dt.date.fromisoformat, dt.datetime: _parse_timestamp}.get(
        base_type, base_type
    )


def _parse_timestamp(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.UTC)


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value

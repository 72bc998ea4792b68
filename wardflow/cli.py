"""Run a batch job, or start a stream that reads from a landing folder."""

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from wardflow.ingest.landing import LAYOUTS
from wardflow.jobs import JOBS, STREAMS
from wardflow.plans.metric_jobs import METRICS
from wardflow.plans.nightly import nightly_run
from wardflow.scope import Scope
from wardflow.session import build_session
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.database import Database
from wardflow.streaming.feeds import start_stream

# Sensitive columns that are never printed.
_SECRET_COLUMNS = ("password", "payload")


def _load_database_config(settings_file: str) -> Database:
    return Database(**json.loads(Path(settings_file).read_text(encoding="utf-8")))


def _parse_source(place: str) -> Source:
    return _load_database_config(place) if place.endswith(".json") else place


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(","))


# argparse settings for each supported job parameter. Dates are required so that no run falls back on a default.
_OPTIONS = {
    "source": {
        "type": _parse_source,
        "required": True,
        "help": "folder of Parquet tables, or database settings as .json",
    },
    "output": {
        "required": True,
        "help": "folder for the job's tables, ledger and logs",
    },
    "database": {
        "type": _load_database_config,
        "help": "JSON file with the settings of the destination database",
    },
    "facilities": {
        "type": _parse_names,
        "help": "facility codes joined by commas; default all",
    },
    "as_of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day on which the job runs",
    },
    "day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the local day to work on",
    },
    "since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "show what has changed since this time",
    },
    "arrived_from": {
        "type": date.fromisoformat,
        "help": "look for new rows from this day on; default all days",
    },
    "open_from": {
        "type": date.fromisoformat,
        "help": "leave this day and later ones open; default close all",
    },
    "first_load_at": {
        "type": datetime.fromisoformat,
        "default": datetime.max,
        "help": "cut-off for a new table",
    },
    "repeats": {
        "type": int,
        "default": 0,
        "help": "write the reload this many more times, as a rehearsal",
    },
    "stop_after_loads": {
        "type": int,
        "default": 0,
        "help": "rehearse a crash after this many months",
    },
    "table": {"required": True, "help": "the source table to copy"},
    "into": {
        "help": "the database table, with or without a schema; default the source table's name"
    },
    "columns": {
        "type": _parse_names,
        "help": "the files' fields in order, joined by commas",
    },
    "folder": {"required": True, "help": "folder in which the files to load appear"},
    "layout": {"choices": LAYOUTS, "required": True, "help": "what the files hold"},
    "separator": {
        "default": ",",
        "help": "what separates the fields of text files; default a comma",
    },
    "metric": {
        "choices": METRICS,
        "required": True,
        "metavar": "NAME",
        "help": "the scheduled metric to export",
    },
    "header": {"action": "store_true", "help": "start each file with the column names"},
    "schema": {
        "help": "the schema of the session's catalog to use when there is no database"
    },
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of only setting it aside",
    },
    "addresses": {
        "required": True,
        "help": "text file or folder with one address per line",
    },
    "landing": {"required": True, "help": "folder in which new Parquet files land"},
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in (JOBS | STREAMS).items():
        description = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        (_add_job_options if name in JOBS else _add_stream_options)(command, function)
    return parser


def _add_option(command: ArgumentParser, name: str) -> None:
    command.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])


def _add_job_options(command: ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "scope":
            date_kwargs = {
                "type": date.fromisoformat,
                "required": parameter.default is parameter.empty,
            }
            command.add_argument("--start", help="the first day", **date_kwargs)
            command.add_argument("--end", help="the day after the last", **date_kwargs)
            _add_option(command, "facilities")
        elif name in _OPTIONS:
            _add_option(command, name)
    command.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing its top",
    )


def _add_stream_options(command: ArgumentParser, stream: Callable) -> None:
    _add_option(command, "landing")
    _add_option(command, "output")
    if "payment_modes" in inspect.signature(stream).parameters:
        _add_option(command, "source")
    command.add_argument(
        "--every",
        type=int,
        help="seconds between batches; default take what has landed and stop",
    )
    command.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )


def _run_job(spark: SparkSession, job: Callable, options: dict) -> int:
    result_path = options.pop("result")
    if "start" in options:
        options["scope"] = Scope(
            options.pop("start"), options.pop("end"), options.pop("facilities")
        )
    result = job(spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.drop(*_SECRET_COLUMNS).show(truncate=40)
    return 1 if job is nightly_run and not result.where("NOT matched").isEmpty() else 0


def _run_stream(spark: SparkSession, stream: Callable, options: dict) -> int:
    job = (
        stream(read_source(spark, options["source"], "payment_modes"))
        if "source" in options
        else stream()
    )
    trigger_interval = timedelta(seconds=options["every"]) if options["every"] else None
    start_stream(
        spark,
        job,
        options["landing"],
        options["output"],
        trigger_interval,
        options["files_per_batch"],
    ).awaitTermination()
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code, which is 1 if any job in the nightly run failed."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command in JOBS:
        return _run_job(build_session(), JOBS[command], options)
    return _run_stream(build_session(), STREAMS[command], options)

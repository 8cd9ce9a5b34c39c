"""Command-line interface for running jobs. Arguments are generated from each job's signature."""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

from holdshort.jobs import (
    audits,
    baselines,
    datasets,
    departures,
    feedback,
    flights,
    linear,
    live,
    loading,
    refresh,
    release,
    reports,
    searches,
    surface,
    trees,
)
from holdshort.session import build_session

_JOB_MODULES = (
    *(loading, surface, flights, departures, refresh, audits),
    *(datasets, baselines, linear, trees, searches, feedback, release, reports, live),
)


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions in the job modules whose first parameter is ``spark``, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(job).parameters)) == "spark"
    }


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _json_file(path: str) -> dict:
    """Read settings from a JSON file, which keeps passwords out of the process list."""
    return json.loads(Path(path).read_text())


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif typing.get_origin(arg_type) is Mapping:
        parser.add_argument(option, type=_json_file, metavar="JSON_FILE")
    elif typing.get_origin(parameter.annotation) is Sequence:
        parser.add_argument(option, type=arg_type, nargs="+", default=parameter.default)
    else:
        parser.add_argument(
            option,
            type=_utc_time if arg_type is datetime else arg_type,
            default=parameter.default,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdshort", description="Airport surface analytics and taxi-time prediction."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet table instead of showing it",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result = job(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=False)

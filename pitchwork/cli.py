"""Command-line interface: one subcommand per job, with job parameters exposed as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import get_type_hints

from pyspark.sql import DataFrame

from pitchwork import jobs, streaming
from pitchwork.errors import PitchworkError
from pitchwork.session import build_session
from pitchwork.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the job packages' public `(spark, data_dir, ...)` functions, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (jobs, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="pitchwork", description="Run a football statistics job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder to read")
        _add_job_arguments(subparser, job)
        _add_common_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on a `PitchworkError`."""
    options = vars(build_parser().parse_args(argv))
    job, show, csv_dir, level = (
        options.pop(name) for name in ("job", "show", "csv", "log_level")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(level)
    spark = build_session(settings=dict(options.pop("conf")))
    try:
        result = job(spark, **options)
        if csv_dir:
            log.info(
                "exported to %s",
                Warehouse(spark, csv_dir).export_csv(job.__name__, result),
            )
    except PitchworkError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    if show:
        result.show(show, truncate=40)
    return 0


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=int if type_hints[name] in (int, int | None) else str,
            nargs="+" if type_hints[name] == Sequence[str] else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    def setting(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    parser.add_argument("--csv", metavar="FOLDER", help="also export the result as CSV")
    parser.add_argument(
        "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )

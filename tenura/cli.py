"""Command-line interface: ``python -m tenura <job> --source <folder> [options]``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tenura.operators.quality import all_passed
from tenura.plans import JOBS, checking, housekeeping, loading
from tenura.session import build_session
from tenura.sources.csv_files import write_csv

COMMANDS = JOBS | {"superseded_folders": housekeeping.superseded_folders}
# Jobs that report failures as rows, each mapped to a predicate that checks its result for success.
SUCCESS_CHECKS = {
    checking.run_checks: all_passed,
    loading.load_raw_tables: loading.is_up_to_date,
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = COMMANDS,
) -> int:
    """Run a job and show or write its result. Return exit status 1 if the result reports a failure, otherwise 0."""
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tenura").setLevel(logging.INFO)
    job = jobs[options["job"]]
    result = job(
        build_session(),
        **{
            parameter.name: _resolve_argument(parameter, options)
            for parameter in _get_job_parameters(job)
        },
    )
    if not options["output"]:
        result.show(options["show"], truncate=60)
    elif options["format"] == "csv":
        write_csv(result, options["output"])
    else:
        result.write.parquet(options["output"])
    return 1 if job in SUCCESS_CHECKS and not SUCCESS_CHECKS[job](result) else 0


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenura", description="Subscription retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--output",
            help="a new folder to write the result to, instead of showing it",
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="default: parquet",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    if kind is bool:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            action=argparse.BooleanOptionalAction,
            default=default,
        )
        return
    if isinstance(kind, UnionType):
        kind = get_args(kind)[0]
    nargs = {Sequence: "*", tuple: len(get_args(kind))}.get(get_origin(kind))
    value_type = get_args(kind)[0] if nargs else kind
    required = default is inspect.Parameter.empty
    display_default = (
        " | ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=date.fromisoformat if value_type is date else value_type,
        nargs=nargs,
        required=required,
        default=default,
        help=(
            None
            if required or display_default in (None, "")
            else f"default: {display_default}"
        ),
    )


def _resolve_argument(parameter: inspect.Parameter, options: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(parameter.default):
        fields = dataclasses.fields(parameter.default)
        return dataclasses.replace(
            parameter.default, **{field.name: options[field.name] for field in fields}
        )
    return options[parameter.name]

"""Command-line interface with one subcommand per job registered in :mod:`tickloom.commands`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from pyspark.errors import AnalysisException

from tickloom.commands import COMMANDS
from tickloom.errors import InputError
from tickloom.session import build_session
from tickloom.sources.workspace import tidying_up


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print the first rows of its report and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    n_preview_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = build_session(f"tickloom {_to_kebab_case(command.__name__)}")
    try:
        with tidying_up(spark):
            report_df = command(spark, **options)
            if report_df is not None and n_preview_rows:
                report_df.show(n_preview_rows)
    except InputError as error:
        return _report_error(error)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return _report_error(error)
    return 0


def _report_error(error: Exception) -> int:
    print(f"tickloom: {error}", file=sys.stderr)
    return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickloom", description="Market data jobs on Spark."
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the job's report to print"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add an option for each parameter after the SparkSession, required unless it has a default."""
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        param_type = parameter.annotation
        type_args = get_args(parameter.annotation)
        if param_type is bool:
            option_kwargs = {"action": "store_true"}
        elif get_origin(param_type) is Literal:
            option_kwargs = {"choices": type_args}
        else:
            param_type = type_args[0] if type_args else param_type
            option_kwargs = {
                "type": date.fromisoformat if param_type is date else param_type
            }
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}",
            required=is_required,
            default=None if is_required else parameter.default,
            **option_kwargs,
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")

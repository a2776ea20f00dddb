"""Command-line interface: run ``python -m martloom <job> [options]`` or use ``spark-submit``.

Each job's options are generated from its keyword-only parameters, which keeps the two in sync.
"""

from __future__ import annotations

import argparse
import configparser
import inspect
import logging
import typing
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from martloom.jobs import JOBS
from martloom.periods import parse_day
from martloom.session import build_session
from martloom.sources.inputs import Inputs
from martloom.sources.schemas import INPUT_COLUMNS
from martloom.sources.sinks import write_table

Jobs = Mapping[str, Callable[..., DataFrame]]

CONFIG_SECTION = "PATHS"

_SHORT_OPTIONS = {
    "part_date": "-pd",
    "dm_currency": "-dc",
    "loyalty_level": "-ll",
    "check_prev_dates": "-cpd",
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="martloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--inputs", help="folder that holds the input tables under their own names"
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="where one table is",
        )
        subparser.add_argument("--output", help="folder for the results")
        subparser.add_argument(
            "--config",
            help=f"INI file whose [{CONFIG_SECTION}] give inputs, tables and output",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print the first rows of the result",
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs = JOBS,
    tables: Collection[str] = INPUT_COLUMNS,
) -> None:
    """Run one job. If it has no ``output`` parameter, write its result to ``<output>/<job>`` as Parquet."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        inputs, output = _resolve_paths(args, tables)
    except (OSError, ValueError, configparser.Error) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("martloom").setLevel(logging.INFO)

    job = jobs[args.job]
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _job_parameters(job)
    }
    spark = build_session(args.job)
    if "output" in inspect.signature(job).parameters:
        result = job(spark, inputs, output, **job_kwargs)
    else:
        result = write_table(job(spark, inputs, **job_kwargs), f"{output}/{args.job}")
    if args.show:
        result.show(args.show, truncate=False)


def _job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in _job_parameters(job):
        flags = list(
            filter(None, [_SHORT_OPTIONS.get(parameter.name), f"--{parameter.name}"])
        )
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        value_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if value_type is bool:
            subparser.add_argument(*flags, action="store_true")
        elif parameter.name == "part_date":
            subparser.add_argument(
                *flags, type=_validate_date, metavar="yyyy-MM-dd", **option_kwargs
            )
        elif typing.get_origin(parameter.annotation) is Sequence:
            subparser.add_argument(*flags, type=value_type, nargs="+", **option_kwargs)
        else:
            subparser.add_argument(*flags, type=value_type, **option_kwargs)


def _validate_date(text: str) -> str:
    """Validate a date argument so that invalid input fails before the Spark session starts."""
    try:
        return parse_day(text).isoformat()
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_paths(
    args: argparse.Namespace, tables: Collection[str]
) -> tuple[Inputs, str]:
    """Resolve the input paths and output folder. Command-line arguments override the config file."""
    paths = {}
    if args.config:
        config = configparser.ConfigParser(interpolation=None)
        with open(args.config, encoding="utf-8") as file:
            config.read_file(file)
        paths.update(config.items(CONFIG_SECTION))
    for table_spec in args.table:
        name, _, path = table_spec.partition("=")
        paths[name] = path
    configured_inputs = paths.pop("inputs", None)
    configured_output = paths.pop("output", None)
    input_folder = args.inputs or configured_inputs
    output = args.output or configured_output

    if invalid_names := sorted(
        name for name, path in paths.items() if name not in tables or not path
    ):
        raise ValueError(
            f"expected NAME=PATH with a name among {', '.join(tables)}; got {', '.join(invalid_names)}"
        )
    if bool(input_folder) == bool(paths):
        raise ValueError("give either a folder of inputs or the path of each table")
    if not output:
        raise ValueError("give an output folder")
    return input_folder or paths, output

"""Command-line interface: one subcommand per job, with an option per keyword-only parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from playtally.jobs import Job, discover_jobs, writes_output, get_job_summary
from playtally.session import build_session
from playtally.sources import filesystem
from playtally.sources.csv_files import write_csv
from playtally.sources.parquet_files import write_table
from playtally.sources.tables import find_tables

# Maps each input table to the CLI option that sets its path.
_TABLE_OPTIONS = {
    "listening_logs": "--logs",
    "songs_metadata": "--songs",
    "incoming_plays": "--incoming",
    "song_updates": "--updates",
    "user_preferences": "--preferences",
    "catalog_terms": "--terms",
    "log_csv_lines": "--raw-logs",
    "song_csv_lines": "--raw-songs",
    "erasure_requests": "--erasures",
}
_DEFAULT_HELP = "default: %(default)s"


def build_parser(
    jobs: Mapping[str, Job] | None = None,
    table_options: Mapping[str, str] = _TABLE_OPTIONS,
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job (default: all) and an option per input table."""
    parser = argparse.ArgumentParser(
        prog="playtally", description="Run a job on Spark."
    )
    parser.set_defaults(tables=list(table_options))
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        subparser = subparsers.add_parser(
            name, help=get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="where to write"
        )
        if not writes_output(job):
            subparser.add_argument(
                "--format", choices=("parquet", "csv"), default="parquet"
            )
        for parameter in _get_job_options(job):
            _add_job_option(subparser, parameter)
        input_group = subparser.add_argument_group("input tables")
        input_group.add_argument(
            "--data", metavar="PATH", help="a folder with the tables by name"
        )
        for table, option in table_options.items():
            input_group.add_argument(
                option, dest=table, metavar="PATH", help=f"the table {table}"
            )
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_job_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type, *_ = typing.get_args(parameter.annotation) or (parameter.annotation,)
    option = f"--{parameter.name.replace('_', '-')}"
    add_arg = partial(
        subparser.add_argument, option, default=parameter.default, help=_DEFAULT_HELP
    )
    if param_type is bool:
        add_arg(action=argparse.BooleanOptionalAction)
    else:
        add_arg(type=date.fromisoformat if param_type is date else param_type)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write its result, unless the job writes its own output."""
    job, arg_values, output = args.job, vars(args), args.output
    paths = find_tables(spark, args.data, args.tables) if args.data else {}
    paths |= {table: arg_values[table] for table in args.tables if arg_values[table]}
    for table, path in paths.items():
        if filesystem.contains(spark, output, path):
            raise ValueError(
                f"writing to {output} could replace the input table {table}"
            )
    job_kwargs = {
        parameter.name: arg_values[parameter.name]
        for parameter in _get_job_options(job)
    }
    if writes_output(job):
        job(spark, paths, output, **job_kwargs)
    else:
        write = write_csv if args.format == "csv" else write_table
        write(job(spark, paths, **job_kwargs), output)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command line, start a Spark session and run the job."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    with build_session(f"playtally {args.job.__name__}") as spark:
        run(spark, args)

"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from subtide.catalog import Jobs, discover_jobs
from subtide.reporting import sort_report, log
from subtide.session import build_session
from subtide.storage.warehouse import Warehouse

DESCRIPTION = "Subscription analytics on Spark."


def read_properties(path: str) -> dict[str, str]:
    """Parse a properties file of `name=value` lines. Using a file keeps passwords off the command line."""
    entries = [
        line.partition("=")
        for line in Path(path).read_text().splitlines()
        if not line.startswith("#")
    ]
    return {
        name.strip(): value.strip() for name, separator, value in entries if separator
    }


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
        return
    arg_type = parameter.annotation
    is_tuple = typing.get_origin(arg_type) is tuple
    if is_tuple or isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    display_default = (
        " ".join(map(str, parameter.default)) if is_tuple else parameter.default
    )
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type={date: date.fromisoformat, dict[str, str]: read_properties}.get(
            arg_type, arg_type
        ),
        nargs="+" if is_tuple else None,
        default=parameter.default,
        help=f"default: {display_default}",
    )


def build_parser(
    jobs: Jobs | None = None, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser whose subcommands, help text and options are derived from the job functions."""
    parser = argparse.ArgumentParser(prog="subtide", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (jobs or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        common_args = subparser.add_argument_group("for every job")
        common_args.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        common_args.add_argument(
            "--save",
            metavar="FOLDER",
            help="publish the result here, under the job's name",
        )
        common_args.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print; default: 20",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs | None = None,
    description: str = DESCRIPTION,
) -> None:
    """Run the selected job from `jobs` (the CRM jobs by default) and show the first rows of its result."""
    jobs = jobs or discover_jobs()
    options = vars(build_parser(jobs, description).parse_args(argv))
    job_name, cores, save_dir, num_rows = (
        options.pop(option) for option in ("job", "local", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if options.get("output_dir", "") is None:
        log.warning("no --output-dir: the job's tables are discarded when Spark stops")

    spark = build_session(cores)
    result_df = jobs[job_name](spark, **options)
    if save_dir:
        result_df = Warehouse(spark, save_dir).publish(job_name, result_df)
    if num_rows:
        # Preserve the row order of user-supplied queries.
        (result_df if "query" in options else sort_report(job_name, result_df)).show(
            num_rows, truncate=40
        )

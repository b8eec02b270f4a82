"""Command-line interface: one subcommand per job, with the job's parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from admart.catalog import JOBS, Job
from admart.quality.report import all_passed
from admart.session import create_session
from admart.sources.csv_export import DIALECT, read_export

EXIT_CHECKS_FAILED = 1


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser from each job's signature and docstring."""
    parser = argparse.ArgumentParser(prog="admart", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument(
            "source_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", help="also write the result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is False:
            subparser.add_argument(flag, action="store_true")
            continue
        subparser.add_argument(
            flag,
            type=parameter.annotation if parameter.annotation in (int, float) else str,
            nargs="+" if isinstance(default, tuple) else None,
            default=default,
            help=None if default is None else f"default: {default}",
        )


def _write_result(result: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write the result to `path`, which must not exist yet, and read it back."""
    if file_format == "csv":
        result.write.csv(path, mode="errorifexists", **DIALECT)
        return read_export(result.sparkSession, path, result.schema)
    result.write.parquet(path, mode="errorifexists")
    return result.sparkSession.read.schema(result.schema).parquet(path)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job. The exit status is 1 if its result is a check report with a failure."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, file_format, num_rows = map(
        options.pop, ("job", "output", "format", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = create_session(f"admart {job_name}")
    result: DataFrame = jobs[job_name](spark, **options)
    if output_path:
        result = _write_result(result, output_path, file_format)
    if num_rows:
        result.show(num_rows, truncate=40)
    return (
        EXIT_CHECKS_FAILED
        if "passed" in result.columns and not all_passed(result)
        else 0
    )

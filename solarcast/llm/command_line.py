"""Command-line runner for corpus jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from solarcast.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def run_job_cli(jobs: Sequence[Job], argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet. A single job needs no subcommand."""
    parser = argparse.ArgumentParser(description="Prepare a text corpus on Spark.")
    subparsers = (
        parser.add_subparsers(metavar="JOB", required=True) if len(jobs) > 1 else None
    )
    for job in jobs:
        help_text = inspect.getdoc(job).replace("%", "%%")
        job_parser = (
            subparsers.add_parser(job.__name__, help=help_text)
            if subparsers
            else parser
        )
        job_parser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session("solarcast corpus"), options.input).write.parquet(
        options.output
    )

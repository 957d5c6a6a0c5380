"""Command-line interface: `python -m solarcast JOB --input DIR [--output DIR] [--as-of DATE]`."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from solarcast import plans
from solarcast.session import build_session
from solarcast.sources.outputs import Outputs


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public functions in `solarcast.plans` with a `spark` parameter."""
    module_names = (
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in map(import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _names(text: str) -> list[str]:
    return text.replace(",", " ").split()


class _AddFeatureSet(argparse.Action):
    def __call__(self, parser, namespace, value, option_string=None):
        name, _, features = value.partition("=")
        setattr(
            namespace,
            self.dest,
            getattr(namespace, self.dest, {}) | {name: _names(features)},
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="solarcast", description="Solar production forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs().items():
        docstring = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        if "data_dir" in parameters:
            subparser.add_argument(
                "--input",
                dest="data_dir",
                required=True,
                help="folder of the input tables",
            )
        needs_output = (
            "output_dir" in parameters and parameters["output_dir"].default is not None
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=needs_output,
            help="folder for what the job stores; without it nothing is kept",
        )
        if "landing_dir" in parameters:
            subparser.add_argument(
                "--landing", dest="landing_dir", help="folder in which new files arrive"
            )
        if "as_of" in parameters:
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=date.today(),
                help="the day of the run (today)",
            )
        if "features" in parameters:
            subparser.add_argument(
                "--features",
                type=_names,
                default=argparse.SUPPRESS,
                help="the model's inputs, with commas between",
            )
        if "feature_sets" in parameters:
            subparser.add_argument(
                "--feature-set",
                dest="feature_sets",
                metavar="NAME=FEATURES",
                action=_AddFeatureSet,
                default=argparse.SUPPRESS,
                help="a named list of features to try; give it once for each list",
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many rows of each table to print (20)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it writes no output itself and `--output` is set, save its result under the job name."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("solarcast").setLevel(logging.INFO)
    job = jobs()[options["job"]]
    parameters = inspect.signature(job).parameters
    spark = build_session(f"solarcast {options['job']}")
    result = job(
        spark, **{name: value for name, value in options.items() if name in parameters}
    )
    if options["output_dir"] and "output_dir" not in parameters:
        result = Outputs(spark, options["output_dir"]).save(options["job"], result)
    if options["show"]:
        result.show(options["show"], truncate=False)

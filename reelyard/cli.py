"""Command-line interface. Each job, stream and report is a subcommand with one option per parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelyard.crawl import queries as crawl_reports
from reelyard.metadata import queries as metadata_reports
from reelyard.models import queries as model_reports
from reelyard.people import queries as people_reports
from reelyard.plans import all_stages, crawl, metadata, ratings, scoring, statements
from reelyard.ratings import queries as rating_reports
from reelyard.session import build_session
from reelyard.streaming import jobs as streams
from reelyard.streaming.runner import Pace

JOBS = [ratings, crawl, metadata, scoring, all_stages, statements, streams]
REPORTS = [
    rating_reports,
    crawl_reports,
    metadata_reports,
    people_reports,
    model_reports,
]


def discover_commands(
    modules: Sequence[ModuleType] = (*JOBS, *REPORTS)
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    commands = {}
    for module in modules:
        for name, function in vars(module).items():
            is_module_function = (
                inspect.isfunction(function) and function.__module__ == module.__name__
            )
            if (
                is_module_function
                and not name.startswith("_")
                and next(iter(inspect.signature(function).parameters)) == "spark"
            ):
                commands[name] = function
    return commands


def main(
    argv: Sequence[str] | None = None, functions: Mapping[str, Callable] | None = None
) -> None:
    options = vars(_build_parser(functions or discover_commands()).parse_args(argv))
    function, master, spark_conf, output_path, show_rows = map(
        options.pop, ("function", "master", "conf", "output", "show")
    )
    if "input" in options and (named_inputs := options.pop("input")):
        options["inputs"] = named_inputs
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))

    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelyard").setLevel(logging.INFO)
    result = function(
        SparkSession.getActiveSession() or build_session(master, spark_conf), **options
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(show_rows, truncate=40)


class _Assignments(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _build_parser(functions: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reelyard", description="Run one job, stream or report on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--output",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="or else show this many rows",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--conf",
            nargs="+",
            action=_Assignments,
            metavar="NAME=VALUE",
            help="Spark settings",
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.name == "inputs":
        input_group = parser.add_mutually_exclusive_group(required=True)
        input_group.add_argument(
            option,
            metavar="FOLDER",
            help="the folder that holds the inputs under their names",
        )
        input_group.add_argument(
            "--input",
            nargs="+",
            action=_Assignments,
            metavar="NAME=PATH",
            help="or a path for each",
        )
    elif parameter.name == "pace":
        parser.add_argument(
            "--interval",
            help="keep running and look for files this often, such as '1 minute'",
        )
        parser.add_argument("--files-per-batch", type=int)
    elif isinstance(parameter.default, bool):
        parser.add_argument(option, action="store_true")
    elif isinstance(parameter.default, int):
        parser.add_argument(option, type=int, default=parameter.default)
    elif isinstance(parameter.default, Mapping):
        parser.add_argument(
            option,
            nargs="+",
            action=_Assignments,
            metavar="NAME=VALUE",
            default=parameter.default,
        )
    else:
        parser.add_argument(
            option,
            required=parameter.default is parameter.empty,
            default=parameter.default,
        )

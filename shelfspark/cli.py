"""CLI that exposes each job and query as a subcommand, with keyword-only parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfspark import plans
from shelfspark.jobs import clustering, rating_classifier, recommender, refresh
from shelfspark.jobs.requests import requests_for
from shelfspark.sources.folders import scratch_scope
from shelfspark.sources.outputs import VersionedFolder
from shelfspark.sources.schemas import get_table_schema

Command = Callable[..., DataFrame]

JOBS: dict[str, Command] = {
    "recommender": recommender.run_recommender,
    "clustering": clustering.run_clustering,
    "choose_cluster_count": clustering.choose_cluster_count_job,
    "classifier": rating_classifier.run_classifier,
    "refresh": refresh.model_refresh_job,
}

OPTION_HELP = {
    "batch_size": "examples per training step",
    "centres_dir": "folder of saved versions of cluster centres; the newest is used",
    "cluster_counts": "numbers of clusters to try",
    "csv": "the data folder holds CSV files, not Parquet tables",
    "csv_path": "CSV file or folder to read in place of the csv_lines table",
    "epochs": "passes over the train set",
    "every": "keep running, with this trigger interval, such as '1 minute'",
    "exclude_self": "keep each book off its own list",
    "files_per_batch": "most new files that one batch of the stream reads",
    "hidden": "units of each hidden layer",
    "inertia": "how strongly a vector resists being moved by one step",
    "iterations": "iterations of alternating least squares",
    "k": "length of each ranked list",
    "model_dir": "folder of saved model versions; the newest is used",
    "n_clusters": "number of clusters",
    "n_rows": "number of rows",
    "out_dir": "folder for the written tables (default: a new one under spark.checkpoint.dir)",
    "rank": "values per vector",
    "ranks": "ranks to try",
    "recall": "share of the true best matches to aim for",
    "reg": "penalty per rating on a vector's squared length",
    "regs": "penalties to try",
    "replace": "start the table afresh in place of adding to it",
    "seed": "seed of the random choices",
    "split_seed": "seed of the division into train and test",
    "threshold": "standard deviations beyond which a value is an outlier",
    "training_rounds": "k-means rounds that shape the cells of the index",
    "trial_queries": "queries answered exactly to measure the effort that the recall takes",
    "window_hours": "event time that one training step covers",
}


def get_commands() -> dict[str, Command]:
    """Return the jobs, followed by the public functions of the `plans` modules."""
    commands = dict(JOBS)
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            continue
        for name, member in vars(importlib.import_module(module.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.name
            )
            if is_module_function and not name.startswith("_"):
                commands[name] = member
    return commands


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and queries."""
    return build_command_parser(
        "shelfspark", "Book recommendation on Spark.", get_commands(), OPTION_HELP
    )


def build_command_parser(
    program: str,
    summary: str,
    commands: Mapping[str, Command],
    option_help: Mapping[str, str],
) -> argparse.ArgumentParser:
    """Build a parser for `commands`; `option_help` maps their parameter names to help text."""
    parser = argparse.ArgumentParser(prog=program, description=summary)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in commands.items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.add_argument(
            "--result-dir", help="also write the result as a version here"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        type_hints = typing.get_type_hints(command)
        for parameter in _get_keyword_parameters(command).values():
            _add_option(subparser, parameter, type_hints[parameter.name], option_help)
    return parser


def _get_keyword_parameters(command: Command) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(command).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }


def _add_option(
    parser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    type_hint: type,
    option_help: Mapping[str, str],
) -> None:
    if parameter.name == "requests":
        group = parser.add_mutually_exclusive_group()
        group.add_argument(
            "--requests-table", help="Parquet table in the form of score_requests"
        )
        group.add_argument(
            "--request",
            nargs=2,
            type=int,
            action="append",
            default=[],
            metavar=("USER", "BOOK"),
            help="a pair to report on; may be repeated (default: the sample user and book)",
        )
        return
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = option_help[parameter.name]
    if type_hint is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
        return
    parser.add_argument(
        flag,
        type=(typing.get_args(type_hint) or [type_hint])[0],
        nargs="+" if typing.get_origin(type_hint) is tuple else None,
        default=parameter.default,
        help=(
            help_text
            if parameter.default is None
            else f"{help_text} (default: %(default)s)"
        ),
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, print the first result rows, and clean up its scratch tables."""
    values = vars(args)
    if values.get("requests_table"):
        reader = spark.read.schema(get_table_schema("score_requests"))
        values["requests"] = reader.parquet(args.requests_table)
    elif "request" in values:
        values["requests"] = requests_for(spark, *args.request)
    options = {name: values[name] for name in _get_keyword_parameters(args.command)}
    with scratch_scope(spark):
        result = args.command(spark, args.data_dir, **options)
        if args.result_dir:
            result = VersionedFolder(spark, args.result_dir).publish(result)
        result.show(args.show, truncate=120, vertical=len(result.columns) > 7)


def launch(args: argparse.Namespace) -> None:
    """Set up logging and run a parsed command in a session using any `spark-submit` config."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfspark").setLevel(logging.INFO)
    with SparkSession.builder.appName("shelfspark").getOrCreate() as spark:
        run(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    launch(build_parser().parse_args(argv))

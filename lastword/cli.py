"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from lastword.feeds import Feed, feed_named
from lastword.jobs import JOBS
from lastword.session import build_session, tidy_scratch
from lastword.sinks.output import Output
from lastword.sinks.publish import publish_table

CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Feed: feed_named,
}

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lastword").setLevel(logging.INFO)
    spark = build_session(args.local_cores)
    try:
        run(spark, args)
    finally:
        spark.stop()


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="lastword", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    args = parser.parse_args(argv)
    if args.save_as and not args.root:
        parser.error("--save-as needs --root")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job. Publish its result if `--save-as` is set, otherwise display it."""
    output = Output(args.root, args.tenant) if args.root else None
    kwargs = vars(args) | {"spark": spark, "output": output}
    parameters = inspect.signature(args.job).parameters
    with tidy_scratch(spark):
        result = args.job(
            **{name: kwargs[name] for name in parameters if name in kwargs}
        )
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif args.save_as:
            publish_table(result, output.table(args.save_as))
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=False)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    parser.set_defaults(job=job)
    for parameter in parameters.values():
        _add_parameter(parser, parameter)
    parser.add_argument(
        "--root", required="output" in parameters, help="folder of all tenants"
    )
    parser.add_argument(
        "--tenant", default=Output.tenant, help="the tenant's folder in the root"
    )
    parser.add_argument(
        "--save-as", metavar="TABLE", help="publish the result as this table"
    )
    parser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on this machine"
    )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job parameter, skipping types that can only be passed from Python."""
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    is_list = get_origin(param_type) is Sequence
    if is_list or isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in CONVERTERS:
        has_numeric_default = isinstance(parameter.default, (int, float))
        parser.add_argument(
            flag,
            type=CONVERTERS[param_type],
            nargs="+" if is_list else None,
            # Date defaults are only examples, so scheduled runs must pass dates explicitly.
            required=parameter.default is parameter.empty
            or isinstance(parameter.default, date),
            default=argparse.SUPPRESS,
            help=f"default: {parameter.default}" if has_numeric_default else None,
        )

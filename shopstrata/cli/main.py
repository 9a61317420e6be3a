"""One command per job. The exit code is 1 if a build, a data test or a comparison fails."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shopstrata.cli import building, landing, reporting, upkeep
from shopstrata.cli.commands import (
    WAREHOUSE_ARG,
    CommandContext,
    argument,
    key_value_argument,
)
from shopstrata.plans.sql_models import BuildError
from shopstrata.schemas import FEEDS
from shopstrata.session import build_session
from shopstrata.sources.scratch import clear_scratch
from shopstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CONF_ARG = key_value_argument("--conf", "a Spark setting")
_PREFIX_ARG = argument(
    "--prefix", default="", help="prefix of the warehouse's catalog namespaces"
)
_FORMAT_ARG = argument(
    "--format", default="parquet", help="the warehouse's file format, such as orc"
)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(prog="shopstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (landing, building, reporting, upkeep):
        for name, (handler, arguments) in module.commands.declared.items():
            subparser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            subparser.set_defaults(handler=handler, command=name)
            common_args = (
                [_PREFIX_ARG, _FORMAT_ARG, _CONF_ARG]
                if WAREHOUSE_ARG in arguments
                else [_CONF_ARG]
            )
            for flag, options in (*arguments, *common_args):
                subparser.add_argument(flag, **options)
    return parser


def run(spark: SparkSession, call: CommandContext) -> int:
    """Run a parsed command in the given Spark session and return its exit code."""
    call.spark = spark
    if call.root:
        call.warehouse = Warehouse(spark, call.root, call.prefix, call.format)
    for feed, source in zip(FEEDS, call.bronze, strict=False):
        call.warehouse.attach(feed.bronze, source)
    try:
        return call.handler(call) or 0
    except BuildError as error:
        log.error("%s", error)
        return 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return its exit code."""
    call = build_parser().parse_args(argv, CommandContext())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopstrata").setLevel(logging.INFO)
    spark = build_session(f"shopstrata {call.command}", dict(call.conf))
    try:
        return run(spark, call)
    finally:
        clear_scratch(spark)

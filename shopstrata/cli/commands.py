"""Shared CLI helpers for command registration, common arguments and output."""

import inspect
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shopstrata.cli import registry
from shopstrata.schemas import (
    BRONZE_CLICKS,
    BRONZE_ORDERS,
    OFFSET_COLUMNS,
    Feed,
    TableSpec,
    to_ddl,
)
from shopstrata.sources import files
from shopstrata.sources.topics import Topic, open_topic
from shopstrata.sources.warehouse import Warehouse

Argument = tuple[str, dict[str, Any]]


class CommandContext(Namespace):
    """A command's parsed arguments, Spark session and warehouse."""

    spark: SparkSession
    warehouse: Warehouse
    # Defaults for commands that don't define these arguments.
    root: str | None = None
    bronze: Sequence[str] = ()
    batch_size: int | None = None

    @property
    def feed(self) -> Feed:
        """The feed selected by `FEED_ARG`."""
        return registry.FEEDS[self.feed_name]

    @property
    def table(self) -> TableSpec:
        """The table spec selected by `TABLE_ARG`."""
        return registry.TABLES[self.table_name]

    def open(self, address: str) -> Topic:
        """Open the topic at an address given on the command line."""
        return open_topic(self.spark, address, self.batch_size)

    def other_warehouse(self, root: str, role: str) -> Warehouse:
        """Return a second warehouse in the same format, with `role` in its namespace prefix."""
        return Warehouse(self.spark, root, f"{self.prefix}{role}_", self.format)

    def read_offsets(self, path: str) -> DataFrame:
        """Read a consumer's log of micro-batch offset ranges."""
        return files.read_parquet(self.spark, to_ddl(OFFSET_COLUMNS), path)

    def bronze_events(self) -> dict[str, DataFrame]:
        """Return both bronze tables, keyed by job parameter name."""
        return {
            "click_events": self.warehouse.read(BRONZE_CLICKS),
            "order_events": self.warehouse.read(BRONZE_ORDERS),
        }


# A handler returns the exit code (None means 0). Its docstring is the command's help text.
Handler = Callable[[CommandContext], int | None]


@dataclass
class CommandRegistry:
    """Registry of a module's commands, keyed by name."""

    declared: dict[str, tuple[Handler, Sequence[Argument]]] = field(
        default_factory=dict
    )

    def add(self, name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a function as the handler for command `name`."""

        def register(handler: Handler) -> Handler:
            self.declared[name] = handler, arguments
            return handler

        return register


def argument(name: str, **options: Any) -> Argument:
    """Define an argument to pass to `ArgumentParser.add_argument`."""
    return name, options


def key_value_argument(name: str, description: str) -> Argument:
    """Define a repeatable NAME=VALUE option, parsed into a list of (name, value) pairs."""

    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    return argument(
        name,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=description,
    )


def name_argument(choices: Mapping[str, Any]) -> Argument:
    """Define the positional `name` argument, which selects a registry entry."""
    return argument("name", choices=choices, metavar="name", help="one of %(choices)s")


def moment(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def table_or_path(text: str) -> str:
    """Return a SQL table identifier, treating any value containing a slash as a Parquet path."""
    return f"parquet.`{text}`" if "/" in text else text


TABLE_HELP = "a catalog table of any format, or a Parquet path"
TOPIC_HELP = "kafka://host:port/name, or a folder of Parquet files"
WAREHOUSE_ARG = argument(
    "--warehouse", dest="root", required=True, help="the warehouse's folder"
)
FEED_ARG = argument("feed_name", choices=registry.FEEDS)
TABLE_ARG = argument(
    "table_name", choices=registry.TABLES, metavar="table", help="one of %(choices)s"
)
TOPIC_ARG = argument("topic", help=TOPIC_HELP)
OUTPUT_ARG = argument(
    "--output", help="new folder for the whole result; default: print 20 rows"
)
EXTERNAL_BRONZE_ARG = argument(
    "--bronze",
    type=table_or_path,
    nargs=2,
    default=(),
    metavar=("CLICKS", "ORDERS"),
    help="catalog tables of any format, or Parquet paths, to read in place of the bronze tables",
)


def call_with_matching_args(func: Callable[..., Any], inputs: Mapping[str, Any]) -> Any:
    """Call `func` with the entries of `inputs` that match its parameter names."""
    parameters = inspect.signature(func).parameters
    for name, parameter in parameters.items():
        if name not in inputs and parameter.default is parameter.empty:
            raise SystemExit(f"This job needs --{name}.")
    return func(**{name: inputs[name] for name in parameters if name in inputs})


def show(df: DataFrame) -> None:
    """Print the first 20 rows without truncation."""
    df.show(20, truncate=False)


def write_or_show(df: DataFrame, output_dir: str | None) -> None:
    """Write `df` as Parquet if `output_dir` is set (see `OUTPUT_ARG`), else print a preview."""
    if output_dir:
        files.write_parquet(df, output_dir)
    else:
        show(df)

"""Commands for warehouse maintenance, imports from existing tables, and migration."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame

from shopstrata.cli import registry
from shopstrata.cli.commands import (
    EXTERNAL_BRONZE_ARG,
    TABLE_ARG,
    TABLE_HELP,
    WAREHOUSE_ARG,
    CommandContext,
    CommandRegistry,
    argument,
    moment,
    key_value_argument,
    show,
    table_or_path,
)
from shopstrata.plans import erasure, maintenance, publishing, retention, sales_star
from shopstrata.plans.catalog_load import CatalogTables
from shopstrata.schemas import BRONZE_ORDERS, CLICK_COLUMNS, ORDER_EVENT_COLUMNS
from shopstrata.sources.warehouse import Warehouse

commands = CommandRegistry()

EVENT_TABLE_ARGS = [
    argument(name, type=table_or_path, help=TABLE_HELP) for name in ("clicks", "orders")
]


@commands.add(
    "compact",
    WAREHOUSE_ARG,
    argument(
        "only",
        nargs="?",
        choices=registry.COMPACTABLE_TABLES,
        metavar="table",
        help="default: all",
    ),
)
def compact(call: CommandContext) -> None:
    """Compact the tables' small files and print the superseded directories."""
    for name in [call.only] if call.only else registry.COMPACTABLE_TABLES:
        spec = registry.TABLES[name]
        if call.warehouse.locate(spec).is_stored():
            table = call.warehouse.table(spec)
            maintenance.compact(table)
            for path in table.superseded_folders():
                print(path)


@commands.add(
    "paths",
    WAREHOUSE_ARG,
    TABLE_ARG,
    argument("--verify", action="store_true", help="compare the rows"),
)
def paths(call: CommandContext) -> int:
    """Print a table's file format and the directory containing exactly its rows, as JSON."""
    table = call.warehouse.table(call.table)
    print(json.dumps(asdict(publishing.Publication.of(table))))
    if not call.verify:
        return 0
    return (
        0
        if publishing.compare_readings(table).filter("mismatched_rows > 0").isEmpty()
        else 1
    )


@commands.add(
    "erase",
    WAREHOUSE_ARG,
    argument("users", type=table_or_path, help=f"with a user_id: {TABLE_HELP}"),
)
def erase(call: CommandContext) -> int:
    """Erase users from the core tables. Fails until the listed stale directories are deleted."""
    stale_dirs = erasure.erase_users(call.warehouse, call.spark.table(call.users))
    for path in stale_dirs:
        print(path)
    return 1 if stale_dirs else 0


@commands.add(
    "retain",
    WAREHOUSE_ARG,
    argument("archive", help="the archive's folder"),
    argument("horizon", type=moment, help="ISO-8601 time before which events are old"),
)
def retain(call: CommandContext) -> None:
    """Move clicks and finished orders older than the retention cutoff from bronze to an archive."""
    archive = call.other_warehouse(call.archive, "archive")
    retention.archive_bronze(call.warehouse, archive, call.horizon)


@commands.add("star", WAREHOUSE_ARG, EXTERNAL_BRONZE_ARG)
def star(call: CommandContext) -> None:
    """Load the gold star schema: order line facts with customer and product dimensions."""
    show(
        sales_star.load_star_schema(call.warehouse, call.warehouse.read(BRONZE_ORDERS))
    )


@commands.add(
    "load-catalog",
    *EVENT_TABLE_ARGS,
    argument("--catalog", help="default: the session's current one"),
    argument(
        "--format", default="parquet", help="any table format that the catalog has"
    ),
    argument("--location", help="the folder for namespaces that are missing"),
    key_value_argument(
        "--namespace", "another name for the layer bronze, silver or gold"
    ),
)
def load_catalog(call: CommandContext) -> None:
    """Append events to bronze tables in any catalog and format, and refresh silver and gold."""
    namespaces = dict(call.namespace)
    tables = CatalogTables(
        call.spark, call.format, call.catalog, namespaces, call.location
    )
    tables.create()
    tables.append(call.spark.table(call.clicks), call.spark.table(call.orders))
    tables.refresh()


@commands.add(
    "migrate", WAREHOUSE_ARG, argument("target", help="the new warehouse's folder")
)
def migrate(call: CommandContext) -> int:
    """Copy both bronze tables to another warehouse and reconcile them row by row."""
    target = call.other_warehouse(call.target, "migrated")
    return _copy_bronze(**call.bronze_events(), target=target)


@commands.add("import", WAREHOUSE_ARG, *EVENT_TABLE_ARGS)
def import_tables(call: CommandContext) -> int:
    """Import existing event tables as the bronze tables and reconcile them row by row."""
    clicks = call.spark.table(call.clicks).select(*CLICK_COLUMNS)
    orders = call.spark.table(call.orders).select(*ORDER_EVENT_COLUMNS)
    return _copy_bronze(clicks, orders, call.warehouse)


def _copy_bronze(
    click_events: DataFrame, order_events: DataFrame, target: Warehouse
) -> int:
    reconciliation = maintenance.migrate_bronze(click_events, order_events, target)
    report_df = target.save("quality.migration", reconciliation)
    show(
        report_df.groupBy("table_name").sum(
            "source_rows", "target_rows", "mismatched_rows"
        )
    )
    return 0 if report_df.filter("mismatched_rows > 0").isEmpty() else 1

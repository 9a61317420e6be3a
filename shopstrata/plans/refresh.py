"""Full refreshes that rebuild silver from bronze and gold from silver."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators.clicks import one_per_click_by_time
from shopstrata.operators.orders import order_states
from shopstrata.operators.rows import filter_not_null
from shopstrata.operators.users import summarize_users
from shopstrata.schemas import (
    BRONZE_CLICKS,
    BRONZE_ORDERS,
    GOLD_USERS,
    ORDER_COLUMNS,
    SILVER_CLICKS,
    SILVER_ORDERS,
    TableSpec,
)
from shopstrata.session import run_concurrently
from shopstrata.sources.export import Export
from shopstrata.sources.tables import UNCHANGED
from shopstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Markers that tell an incremental update where it can resume. In order: bronze has only had appends
# since silver was built from it; silver has rows missing from bronze; gold was built from silver.
APPEND_ONLY = "only-gained"
AHEAD_OF_BRONZE = "beyond-bronze"
FROM_SILVER = "from-silver"
_CURRENT_SUMMARY_MARKERS = (
    (GOLD_USERS, FROM_SILVER),
    (SILVER_CLICKS, UNCHANGED),
    (SILVER_ORDERS, UNCHANGED),
)


class RowCounts(NamedTuple):
    """The number of rows read and written by a refresh."""

    rows_in: int
    rows_out: int


def applied_load_marker(load_id: str) -> str:
    """Return the marker recording that a bronze load has been applied to a silver table."""
    return f"taken-{load_id}"


def refresh_clicks(warehouse: Warehouse, archive: Warehouse | None = None) -> RowCounts:
    """Overwrite silver clicks with deduplicated clicks from bronze and the optional `archive`."""
    return _refresh_silver_table(
        warehouse,
        archive,
        BRONZE_CLICKS,
        SILVER_CLICKS,
        one_per_click_by_time,
        is_gathered=True,
    )


def refresh_orders(warehouse: Warehouse, archive: Warehouse | None = None) -> RowCounts:
    """Overwrite silver orders with each order's state from all its bronze and archived events."""
    return _refresh_silver_table(
        warehouse, archive, BRONZE_ORDERS, SILVER_ORDERS, order_states
    )


def refresh_summary(warehouse: Warehouse, known_users_only: bool = False) -> int:
    """Rebuild the gold user summary from the silver tables and return its row count."""
    summary = summarize_users(
        warehouse.read(SILVER_CLICKS), warehouse.read(SILVER_ORDERS)
    )
    gold = warehouse.table(GOLD_USERS)
    gold.replace(filter_not_null(summary, "user_id") if known_users_only else summary)
    mark_summary_current(warehouse)
    row_count = gold.read().count()
    log.info("Refreshed %s: %d rows", gold.name, row_count)
    return row_count


def refresh_all(warehouse: Warehouse, archive: Warehouse | None = None) -> None:
    """Refresh both silver tables concurrently, then the gold summary."""
    run_concurrently(
        warehouse.spark,
        lambda: refresh_clicks(warehouse, archive),
        lambda: refresh_orders(warehouse, archive),
    )
    refresh_summary(warehouse)


def summary_is_current(warehouse: Warehouse) -> bool:
    """Return whether gold was built from silver and silver has not been written to since."""
    return all(
        warehouse.locate(spec).has_mark(marker)
        for spec, marker in _CURRENT_SUMMARY_MARKERS
    )


def mark_summary_current(warehouse: Warehouse) -> None:
    """Record that gold is up to date with silver."""
    for spec, marker in _CURRENT_SUMMARY_MARKERS:
        warehouse.locate(spec).set_mark(marker)


def silver_clicks_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the silver clicks table."""
    warehouse = Export(spark, data_dir).as_warehouse()
    refresh_clicks(warehouse)
    return warehouse.read(SILVER_CLICKS)


def silver_orders_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the silver orders table."""
    warehouse = Export(spark, data_dir).as_warehouse()
    refresh_orders(warehouse)
    return warehouse.read(SILVER_ORDERS).select(*ORDER_COLUMNS)


def gold_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the gold table of clicks, orders, revenue and conversion rate per user."""
    warehouse = Export(spark, data_dir).as_warehouse()
    refresh_all(warehouse)
    return warehouse.read(GOLD_USERS)


def _refresh_silver_table(
    warehouse: Warehouse,
    archive: Warehouse | None,
    bronze_spec: TableSpec,
    silver_spec: TableSpec,
    transform: Callable[[DataFrame], DataFrame],
    is_gathered: bool = False,
) -> RowCounts:
    # List loads before reading, so a load committed in between is left for the next update.
    bronze = warehouse.locate(bronze_spec)
    markers = [applied_load_marker(load_id) for load_id in bronze.loads()]
    events, silver = warehouse.read(bronze_spec), warehouse.table(silver_spec)
    if archive:
        events, markers = events.union(archive.read(bronze_spec)), [
            AHEAD_OF_BRONZE,
            *markers,
        ]
    # Both row counts come from file footers, so neither recomputes the transformation.
    _, rows_in = run_concurrently(
        warehouse.spark,
        lambda: silver.replace(transform(events), is_gathered=is_gathered),
        events.count,
    )
    for marker in markers:
        silver.set_mark(marker)
    if not warehouse.is_attached(bronze_spec):
        bronze.set_mark(APPEND_ONLY)
    counts = RowCounts(rows_in, silver.read().count())
    log.info("Refreshed %s: %d bronze rows became %d", silver.name, *counts)
    return counts

"""Keep bronze small by moving old clicks and finished orders to an archive.

An archive is a separate warehouse, possibly on cheaper storage, that has only bronze tables.
Silver and gold retain data derived from archived rows; a full refresh must also read the archive.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shopstrata.functions.times import timestamp_literal, utc_day
from shopstrata.operators.orders import current_orders
from shopstrata.operators.rows import union_by_name, sum_by
from shopstrata.plans.refresh import AHEAD_OF_BRONZE
from shopstrata.schemas import (
    BRONZE_CLICKS,
    BRONZE_ORDERS,
    FEEDS,
    SILVER_CLICKS,
    SILVER_ORDERS,
    TableSpec,
)
from shopstrata.session import run_concurrently
from shopstrata.sources.export import BRONZE_NAMES, Export
from shopstrata.sources.partitioning import LOAD, Partitioning
from shopstrata.sources.warehouse import Warehouse

# Records the bronze load that each archived row came from.
_SOURCE_LOAD_COLUMN = "source_load"
_ARCHIVED_PREFIX = "archived-"


def old_events(events: DataFrame, horizon: datetime) -> DataFrame:
    """Return events before `horizon`, excluding those with a null `event_time`."""
    return events.filter(col("event_time") < timestamp_literal(horizon))


def finished_order_events(order_events: DataFrame, horizon: datetime) -> DataFrame:
    """Return all events of orders finished before `horizon`, plus old events with no `order_id`.

    An order is finished if it is delivered or cancelled and all its events precede `horizon`.
    """
    finished_orders = current_orders(order_events).filter(
        col("current_status").isin("delivered", "cancelled")
        & col("first_event_time").isNotNull()
        & (col("last_event_time") < timestamp_literal(horizon))
    )
    orphan_events = old_events(order_events.filter(col("order_id").isNull()), horizon)
    return union_by_name(
        [
            order_events.join(
                finished_orders.select("order_id"), "order_id", "left_semi"
            ),
            orphan_events,
        ]
    )


def archive_bronze(warehouse: Warehouse, archive: Warehouse, horizon: datetime) -> None:
    """Move old clicks and `finished_order_events` to the archive, each row exactly once.

    Rows are appended to the archive first, and that load determines what is deleted from bronze.
    The next run can therefore complete an interrupted move, even if new data has arrived since.
    Do not compact between the interrupted run and the retry.
    """
    for silver_spec in (SILVER_CLICKS, SILVER_ORDERS):
        warehouse.table(silver_spec).set_mark(AHEAD_OF_BRONZE)

    def archive_table(
        spec: TableSpec, select_expired: Callable, key_columns: Sequence[str]
    ) -> None:
        bronze = warehouse.table(spec)
        target = archive.table(spec)
        target.widen({**bronze.columns, _SOURCE_LOAD_COLUMN: "string"})

        def delete_archived_rows() -> None:
            for load_id in target.loads():
                if load_id.startswith(_ARCHIVED_PREFIX) and not target.has_mark(
                    f"moved-{load_id}"
                ):
                    if not bronze.has_landed(load_id):
                        archived_df = target.rows_of(load_id).withColumnRenamed(
                            _SOURCE_LOAD_COLUMN, LOAD
                        )
                        bronze.delete(
                            Partitioning(spec).assign(archived_df), key_columns, load_id
                        )
                    target.set_mark(f"moved-{load_id}")

        delete_archived_rows()
        expired_df = select_expired(bronze.stored_rows(), horizon).withColumnRenamed(
            LOAD, _SOURCE_LOAD_COLUMN
        )
        target.append(expired_df, f"{_ARCHIVED_PREFIX}{uuid4().hex}")
        delete_archived_rows()

    run_concurrently(
        warehouse.spark,
        lambda: archive_table(BRONZE_CLICKS, old_events, ["event_time"]),
        lambda: archive_table(
            BRONZE_ORDERS, finished_order_events, ["order_id", "event_time"]
        ),
    )


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    horizon: datetime = datetime(2026, 4, 6, tzinfo=UTC),
) -> DataFrame:
    """Apply retention and count retained and archived rows per bronze table and day."""
    warehouse = Export(spark, data_dir).copied_warehouse()
    archive = Warehouse.scratch(spark)
    archive_bronze(warehouse, archive, horizon)
    day = utc_day("event_time").alias("day")
    counts = [
        source.read(feed.bronze)
        .groupBy(lit(BRONZE_NAMES[feed.name]).alias("table_name"), day)
        .agg(count("*").alias(count_column))
        for count_column, source in (
            ("kept_rows", warehouse),
            ("archived_rows", archive),
        )
        for feed in FEEDS
    ]
    return sum_by(counts, "table_name", "day")

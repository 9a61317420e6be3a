"""Stream the topics directly into the silver tables and the gold user summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shopstrata.operators.messages import valid_events
from shopstrata.operators.orders import order_states
from shopstrata.operators.rows import union_by_name
from shopstrata.plans.incremental import apply_events
from shopstrata.plans.refresh import AHEAD_OF_BRONZE
from shopstrata.schemas import (
    CLICKS,
    GOLD_USERS,
    ORDER_COLUMNS,
    ORDERS,
    SILVER_CLICKS,
    SILVER_ORDERS,
)
from shopstrata.sources.export import Export
from shopstrata.sources.topics import Topic
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.runner import (
    Batch,
    first_seen,
    make_staged_writer,
    make_table_writer,
    require_empty_at_first_start,
    start_foreach_batch,
)


def start_silver_clicks(
    warehouse: Warehouse, clicks: Topic, every: str | None = None
) -> StreamingQuery:
    """Append clicks to silver, dropping duplicates no matter how late they arrive."""
    stream_name = "silver_clicks"
    table = warehouse.table(SILVER_CLICKS)
    require_empty_at_first_start(warehouse, stream_name, table)
    table.set_mark(AHEAD_OF_BRONZE)
    new_clicks = first_seen(valid_events(clicks.stream(), CLICKS))
    return start_foreach_batch(
        warehouse,
        stream_name,
        new_clicks,
        make_table_writer(table),
        every,
        mode="update",
    )


def start_silver_orders(
    warehouse: Warehouse, orders: Topic, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch's updated orders into silver. State is one row per order."""
    stream_name = "silver_orders"
    table = warehouse.table(SILVER_ORDERS)
    require_empty_at_first_start(warehouse, stream_name, table)
    table.set_mark(AHEAD_OF_BRONZE)
    states = order_states(valid_events(orders.stream(), ORDERS))
    return start_foreach_batch(
        warehouse, stream_name, states, make_table_writer(table), every, mode="update"
    )


def start_user_summary(
    warehouse: Warehouse, clicks: Topic, orders: Topic, every: str | None = None
) -> StreamingQuery:
    """Incrementally update silver and the gold summary of known users from both topics.

    The silver tables serve as the stream's state, so it can resume from a warehouse built by
    full refreshes and retract an order from a user's summary when a late event reassigns it.
    """

    def write_batch(events: DataFrame, batch: Batch) -> None:
        for spec in (SILVER_CLICKS, SILVER_ORDERS):
            warehouse.table(spec).set_mark(AHEAD_OF_BRONZE)
        is_click = col("order_id").isNull()
        apply_events(
            warehouse,
            events.filter(is_click),
            events.filter(~is_click),
            known_users_only=True,
        )

    all_events = union_by_name(
        [valid_events(clicks.stream(), CLICKS), valid_events(orders.stream(), ORDERS)]
    )
    writer = make_staged_writer(warehouse.spark, write_batch)
    return start_foreach_batch(warehouse, "user_summary", all_events, writer, every)


def stream_click_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available clicks and return the silver click table."""
    warehouse = Warehouse.scratch(spark)
    start_silver_clicks(
        warehouse, Export(spark, data_dir).topic(CLICKS)
    ).awaitTermination()
    return warehouse.read(SILVER_CLICKS)


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available order events and return the silver order table."""
    warehouse = Warehouse.scratch(spark)
    start_silver_orders(
        warehouse, Export(spark, data_dir).topic(ORDERS)
    ).awaitTermination()
    return warehouse.read(SILVER_ORDERS).select(*ORDER_COLUMNS)


def stream_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available events from both topics and return the gold summary of known users."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    start_user_summary(
        warehouse, export.topic(CLICKS), export.topic(ORDERS)
    ).awaitTermination()
    return warehouse.read(GOLD_USERS)

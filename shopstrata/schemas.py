"""Explicit schemas for all messages and core tables. Schemas are never inferred from data."""

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format column names and SQL types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's qualified name (`namespace.name`), schema, write mode and partitioning.

    Tables with a `key` are upserted, tables with `is_result` set are always fully overwritten, and
    all others are appended to. A table may be partitioned by a timestamp's date (`by_day`) or a
    column's hash (`by_hash`). For keyed tables, that column must be part of the key.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    by_day: str | None = None
    by_hash: str | None = None
    is_result: bool = False


@dataclass(frozen=True)
class Feed:
    """An event feed's source topic, JSON fields and target bronze table.

    `id_field` is the message key, and a message is valid if that field is not null.
    """

    name: str
    topic: str
    fields: Columns
    id_field: str
    bronze: TableSpec


MESSAGE_COLUMNS = {
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "key": "binary",
    "value": "binary",
    "broker_time": "timestamp",
}
OFFSET_COLUMNS = {
    "batch_id": "bigint",
    "topic": "string",
    "partition_id": "bigint",
    "start_offset": "bigint",
    "end_offset": "bigint",
    "committed_at": "timestamp",
}
SNAPSHOT_COLUMNS = {
    "snapshot_id": "bigint",
    "parent_id": "bigint",
    "committed_at": "timestamp",
    "operation": "string",
    "manifest_list": "string",
}

CLICK_FIELDS = {
    "user_id": "string",
    "session_id": "string",
    "event_type": "string",
    "page": "string",
    "timestamp": "string",
}
ORDER_FIELDS = {
    "order_id": "string",
    "user_id": "string",
    "status": "string",
    "amount": "double",
    "items": "array<string>",
    "timestamp": "string",
}
CLICK_COLUMNS = {**CLICK_FIELDS, "event_time": "timestamp"}
ORDER_EVENT_COLUMNS = {**ORDER_FIELDS, "event_time": "timestamp"}
ORDER_COLUMNS = {
    "order_id": "string",
    "user_id": "string",
    "current_status": "string",
    "amount": "double",
    "items": "array<string>",
    "first_event_time": "timestamp",
    "last_event_time": "timestamp",
}
# Tracks the source event of each order value, so late events can be merged without reading bronze.
ORDER_ORIGIN_TYPE = (
    "struct<user_id:struct<event_time:timestamp,status:string>,"
    "amount:struct<event_time:timestamp,status:string>,"
    "items:struct<event_time:timestamp,status:string>,"
    "status_time:timestamp>"
)
USER_SUMMARY_COLUMNS = {
    "user_id": "string",
    "total_clicks": "bigint",
    "total_orders": "bigint",
    "total_revenue": "double",
    "conversion_rate": "double",
}

BRONZE_CLICKS = TableSpec(
    "bronze.clickstream_events", CLICK_COLUMNS, by_day="event_time"
)
BRONZE_ORDERS = TableSpec("bronze.order_events", ORDER_EVENT_COLUMNS)
# Duplicate clicks share a timestamp string, so a merge only needs the matching day partitions.
SILVER_CLICKS = TableSpec(
    "silver.clickstream_events", CLICK_COLUMNS, by_day="timestamp"
)
SILVER_ORDERS = TableSpec(
    "silver.order_events",
    {**ORDER_COLUMNS, "origin": ORDER_ORIGIN_TYPE},
    key=("order_id",),
    by_hash="order_id",
)
GOLD_USERS = TableSpec(
    "gold.user_summary", USER_SUMMARY_COLUMNS, key=("user_id",), by_hash="user_id"
)
CORE_TABLES = {
    spec.name: spec
    for spec in (BRONZE_CLICKS, BRONZE_ORDERS, SILVER_CLICKS, SILVER_ORDERS, GOLD_USERS)
}

CLICKS = Feed("clicks", "click_topic", CLICK_FIELDS, "user_id", BRONZE_CLICKS)
ORDERS = Feed("orders", "order_topic", ORDER_FIELDS, "order_id", BRONZE_ORDERS)
FEEDS = (CLICKS, ORDERS)

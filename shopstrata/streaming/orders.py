"""Streaming order jobs: checkout matching, unpaid order alerts and order update enrichment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from shopstrata.functions.times import shift_timestamp
from shopstrata.operators.messages import valid_events
from shopstrata.operators.orders import filter_placed_events
from shopstrata.operators.ranges import asof_join
from shopstrata.operators.rows import (
    earliest,
    filter_not_null,
    latest,
    semi_join,
    union_by_name,
    anti_join,
)
from shopstrata.operators.skew import HotKeyCondition, busy_keys
from shopstrata.plans.refresh import refresh_orders
from shopstrata.schemas import CLICKS, ORDERS, SILVER_ORDERS, TableSpec
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import staged
from shopstrata.sources.topics import Topic
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.runner import (
    Batch,
    make_staged_writer,
    require_empty_at_first_start,
    start_foreach_batch,
)

CHECKOUT_CLICKS = TableSpec(
    "silver.checkout_clicks",
    {"user_id": "string", "session_id": "string", "event_time": "timestamp"},
)
CHECKOUT_MATCHES = TableSpec(
    "gold.checkout_matches",
    {
        "order_id": "string",
        "user_id": "string",
        "placed_at": "timestamp",
        "session_id": "string",
        "checkout_at": "timestamp",
    },
    key=("order_id", "user_id", "placed_at"),
    by_day="placed_at",
)
UNPAID_ALERTS = TableSpec(
    "gold.unpaid_order_alerts",
    {
        "order_id": "string",
        "placed_at": "timestamp",
        "deadline": "timestamp",
        "settled_at": "timestamp",
    },
    key=("order_id",),
    by_hash="order_id",
)
AWAITING_PAYMENT = TableSpec(
    "silver.orders_awaiting_payment",
    {**UNPAID_ALERTS.columns, "last_event_time": "timestamp"},
)
ENRICHED_UPDATES = TableSpec(
    "silver.enriched_order_updates",
    {
        "partition_id": "bigint",
        "msg_offset": "bigint",
        "order_id": "string",
        "status": "string",
        "event_time": "timestamp",
        "user_id": "string",
        "amount": "double",
        "known_order": "boolean",
    },
)


def match_checkouts(
    placed_orders: DataFrame,
    checkouts: DataFrame,
    reach: timedelta,
    hot_users: HotKeyCondition,
) -> DataFrame:
    """Join each placed order to its user's latest checkout within `reach` before placed_at."""
    checkout_columns = ["session_id"]
    matched = asof_join(
        placed_orders,
        "placed_at",
        checkouts,
        "user_id",
        reach,
        checkout_columns,
        hot_users,
    )
    return matched.select(
        *placed_orders.columns,
        "match.session_id",
        col("match.event_time").alias("checkout_at"),
    )


def compute_payment_times(order_events: DataFrame, grace: timedelta) -> DataFrame:
    """Compute each order's placed, deadline, settled (paid or cancelled) and last event times."""

    def first_event_time(*statuses: str) -> Column:
        return F.min(when(col("status").isin(*statuses), col("event_time")))

    return (
        filter_not_null(order_events, "event_time")
        .groupBy("order_id")
        .agg(
            first_event_time("placed").alias("placed_at"),
            first_event_time("paid", "cancelled").alias("settled_at"),
            F.max("event_time").alias("last_event_time"),
        )
        .withColumn("deadline", shift_timestamp("placed_at", grace))
    )


def enrich_order_updates(
    order_events: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    """Fill null user_id and amount from the stored order, and flag matches with known_order."""
    order_lookup = stored_orders.select(
        "order_id", struct("user_id", "amount").alias("stored")
    )
    filled_columns = {
        name: coalesce(name, f"stored.{name}") for name in ("user_id", "amount")
    }
    return (
        order_events.join(order_lookup, "order_id", "left")
        .withColumns({**filled_columns, "known_order": col("stored").isNotNull()})
        .drop("stored")
    )


def start_checkout_matches(
    warehouse: Warehouse,
    clicks: Topic,
    orders: Topic,
    every: str | None = None,
    reach: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Match placed orders to checkout clicks, regardless of which arrives first.

    Spark's stream-stream join cannot select the latest match or update an emitted one, so both
    sides are stored in tables. Each micro-batch rematches only its own users' recent orders.
    """
    checkouts_table = warehouse.table(CHECKOUT_CLICKS)
    matches_table = warehouse.table(CHECKOUT_MATCHES)

    def write_batch(events: DataFrame, batch: Batch) -> None:
        checkouts_table.append(events.filter(col("order_id").isNull()), batch.label)
        users = events.select("user_id").distinct()
        min_event_time = earliest(events, "event_time")
        is_recent = col("placed_at") >= min_event_time
        stored_matches = matches_table.lookup(users, where=is_recent)
        new_orders = filter_not_null(events, "order_id").withColumnRenamed(
            "event_time", "placed_at"
        )
        placed_orders = (
            union_by_name([stored_matches, new_orders])
            .select(*CHECKOUT_MATCHES.key)
            .distinct()
        )
        recent_checkouts = checkouts_table.read().filter(
            col("event_time") >= shift_timestamp(min_event_time, -reach)
        )
        hot_users = busy_keys(
            "user_id",
            recent_checkouts,
            new_orders,
            matches_table.stored_rows().filter(is_recent),
        )
        rematched = match_checkouts(
            placed_orders, semi_join(recent_checkouts, users), reach, hot_users
        )
        matches_table.upsert(anti_join(rematched, stored_matches), batch.label)

    checkout_clicks = filter_not_null(
        valid_events(clicks.stream(), CLICKS), "event_time"
    ).filter(col("event_type") == "checkout")
    all_events = union_by_name(
        [
            checkout_clicks,
            filter_placed_events(valid_events(orders.stream(), ORDERS), "user_id"),
        ]
    )
    events = all_events.select("order_id", *CHECKOUT_CLICKS.columns)
    writer = make_staged_writer(warehouse.spark, write_batch)
    return start_foreach_batch(warehouse, "checkout_matches", events, writer, every)


def start_unpaid_alerts(
    warehouse: Warehouse,
    orders: Topic,
    every: str | None = None,
    grace: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Raise an alert for each order that is neither paid nor cancelled within `grace`.

    Deadlines are compared with the stream's maximum event time. Orders that are not yet overdue
    are stored in a small table that every micro-batch scans, so they trigger an alert even if
    they receive no further events. A late-arriving event for an on-time payment retracts the alert.
    """
    stream_name = "unpaid_alerts"
    alerts_table = warehouse.table(UNPAID_ALERTS)
    pending_table = warehouse.table(AWAITING_PAYMENT)
    require_empty_at_first_start(warehouse, stream_name, alerts_table)
    is_unsettled = expr(
        "placed_at IS NOT NULL AND (settled_at IS NULL OR settled_at > deadline)"
    )

    def write_batch(updated_orders: DataFrame, batch: Batch) -> None:
        candidates = union_by_name(
            [
                updated_orders,
                anti_join(pending_table.read(), updated_orders.select("order_id")),
            ]
        )
        max_event_time = latest(candidates, "last_event_time")
        is_overdue = is_unsettled & (col("deadline") < max_event_time)
        raised_alerts = candidates.filter(is_overdue).withColumn(
            "is_deleted", lit(False)
        )
        retracted_alerts = alerts_table.lookup(
            updated_orders.filter(~is_overdue).select("order_id")
        )
        alerts_table.upsert(
            union_by_name(
                [raised_alerts, retracted_alerts.withColumn("is_deleted", lit(True))]
            ),
            batch.label,
        )
        # Also retain the order with the latest event so the next batch knows the max event time.
        has_latest_event = col("last_event_time") == max_event_time
        pending_table.replace(
            candidates.filter((is_unsettled & ~is_overdue) | has_latest_event)
        )

    payment_times = compute_payment_times(valid_events(orders.stream(), ORDERS), grace)
    writer = make_staged_writer(warehouse.spark, write_batch)
    return start_foreach_batch(
        warehouse, stream_name, payment_times, writer, every, mode="update"
    )


def start_order_enrichment(
    warehouse: Warehouse, orders: Topic, every: str | None = None
) -> StreamingQuery:
    """Append each order message, filling null user_id and amount from the silver orders."""
    orders_table = warehouse.table(SILVER_ORDERS)
    enriched_table = warehouse.table(ENRICHED_UPDATES)

    def write_batch(events: DataFrame, batch: Batch) -> None:
        # Look up the batch's orders first to scan only their buckets and shuffle only their rows.
        matched_orders = orders_table.lookup(events.select("order_id").distinct())
        # Staging lets Spark broadcast a small result, or otherwise split skewed join partitions.
        with staged(
            matched_orders.select("order_id", "user_id", "amount")
        ) as staged_orders:
            enriched_table.append(
                enrich_order_updates(events, staged_orders), batch.label
            )

    events = valid_events(orders.stream(), ORDERS, keep=["partition_id", "msg_offset"])
    updates = events.drop("items", "timestamp")
    writer = make_staged_writer(warehouse.spark, write_batch)
    return start_foreach_batch(warehouse, "order_enrichment", updates, writer, every)


def stream_checkout_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available events and return each placed order with its checkout click."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    start_checkout_matches(
        warehouse, export.topic(CLICKS), export.topic(ORDERS)
    ).awaitTermination()
    return warehouse.read(CHECKOUT_MATCHES)


def stream_unpaid_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available order events and return the active unpaid order alerts."""
    warehouse = Warehouse.scratch(spark)
    start_unpaid_alerts(
        warehouse, Export(spark, data_dir).topic(ORDERS)
    ).awaitTermination()
    return warehouse.read(UNPAID_ALERTS)


def stream_order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order topic's messages, enriched from the orders already in bronze."""
    export = Export(spark, data_dir)
    warehouse = export.as_warehouse()
    refresh_orders(warehouse)
    start_order_enrichment(warehouse, export.topic(ORDERS)).awaitTermination()
    return warehouse.read(ENRICHED_UPDATES)

"""Rebuild orders from their partial updates.

Normally only an order's placement names the buyer, amount and items; later events carry just a
status. With events sorted by `event_order`, an order takes the first non-null value of each of
those fields (the smallest, if events tie) and the last non-null status.

All of that is a minimum or maximum over structs. Unlike a window, it is combined before the
shuffle, so an order id with a third of all events costs no more than any other; it ignores
repeats; and it runs unchanged on a stream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    every,
    inline,
    lit,
    struct,
    when,
)

from shopstrata.functions.shop import order_event_sort_key
from shopstrata.operators.ordered import with_time_ordered_window_columns, lag_struct
from shopstrata.operators.rows import filter_not_null
from shopstrata.operators.skew import HotKeyCondition
from shopstrata.schemas import ORDER_FIELDS

_PAYLOAD_COLUMNS = ("user_id", "amount", "items")


def order_states(order_events: DataFrame) -> DataFrame:
    """One row per order_id, null ids forming one order, with the `origin` of its values."""
    position = order_event_sort_key()
    earliest = [
        F.min(when(col(name).isNotNull(), struct(*position, name))).alias(name)
        for name in _PAYLOAD_COLUMNS
    ]
    decided = order_events.groupBy("order_id").agg(
        *earliest,
        F.max(when(col("status").isNotNull(), struct(*position))).alias("latest"),
        when(every(col("event_time").isNotNull()), F.min("event_time")).alias(
            "first_time"
        ),
        F.max("event_time").alias("last_event_time"),
    )
    origin = struct(
        *(
            struct(f"{name}.event_time", f"{name}.status").alias(name)
            for name in _PAYLOAD_COLUMNS
        ),
        col("latest.event_time").alias("status_time"),
    )
    return decided.select(
        "order_id",
        "user_id.user_id",
        col("latest.status").alias("current_status"),
        "amount.amount",
        "items.items",
        col("first_time").alias("first_event_time"),
        "last_event_time",
        origin.alias("origin"),
    )


def current_orders(order_events: DataFrame) -> DataFrame:
    """The state of each order that has an id. Columns that go unused are never computed."""
    return order_states(filter_not_null(order_events, "order_id")).drop("origin")


def update_order_states(states: DataFrame, new_events: DataFrame) -> DataFrame:
    """Apply events to rows of `order_states`, as if all events had been there from the start."""
    deciding = _states_to_events(states)
    return order_states(deciding.unionByName(new_events.select(*deciding.columns)))


def filter_placed_events(order_events: DataFrame, *required: str) -> DataFrame:
    """The 'placed' events that have a time and a value in all `required` columns."""
    return filter_not_null(
        order_events.filter(col("status") == "placed"), "event_time", *required
    )


def get_status_transitions(
    order_events: DataFrame, busy_orders: HotKeyCondition
) -> DataFrame:
    """Each distinct, fully known (order_id, status, event_time) with the one `before` it."""
    columns = ("order_id", "status", "event_time")
    events = filter_not_null(order_events, *columns).select(*columns).distinct()
    before = lag_struct("status", "event_time")
    return with_time_ordered_window_columns(
        events, "order_id", order_event_sort_key(), busy_orders, before=before
    )


def _states_to_events(states: DataFrame) -> DataFrame:
    """At most six events per order from which `order_states` rebuilds exactly that state."""

    def event(
        time: str, status: str | None = None, carries: str | None = None
    ) -> Column:
        payload = [
            (
                col(name) if name == carries else lit(None).cast(ORDER_FIELDS[name])
            ).alias(name)
            for name in _PAYLOAD_COLUMNS
        ]
        status_text = col(status) if status else lit(None).cast("string")
        return struct(
            col(time).alias("event_time"), status_text.alias("status"), *payload
        )

    events = [
        event("first_event_time"),
        event("last_event_time"),
        when(
            col("current_status").isNotNull(),
            event("origin.status_time", "current_status"),
        ),
    ]
    for name in _PAYLOAD_COLUMNS:
        supplier = event(
            f"origin.{name}.event_time", f"origin.{name}.status", carries=name
        )
        events.append(when(col(name).isNotNull(), supplier))
    return states.select("order_id", inline(array_compact(array(*events))))

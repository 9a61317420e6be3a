"""Incrementally update silver and gold, producing the same result as a full refresh.

Cost scales with the batch: only the date partitions of its clicks and the buckets of its orders
and users are read, and gold is updated with the deltas from silver. Applying events is idempotent,
so a run interrupted at any point can safely be retried.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr, lit, struct, when

from shopstrata.functions.numbers import is_exact_in_cents, sum_amounts, zero_if_null
from shopstrata.operators.clicks import build_date_pushdown_filter, filter_new_clicks
from shopstrata.operators.messages import valid_events
from shopstrata.operators.orders import update_order_states, order_states
from shopstrata.operators.rows import filter_not_null, semi_join, union_by_name
from shopstrata.operators.users import (
    aggregate_clicks_by_user,
    join_totals,
    aggregate_orders_by_user,
)
from shopstrata.plans.refresh import (
    AHEAD_OF_BRONZE,
    APPEND_ONLY,
    mark_summary_current,
    refresh_clicks,
    refresh_orders,
    refresh_summary,
    summary_is_current,
    applied_load_marker,
)
from shopstrata.schemas import (
    BRONZE_CLICKS,
    BRONZE_ORDERS,
    CLICKS,
    GOLD_USERS,
    ORDER_COLUMNS,
    ORDERS,
    SILVER_CLICKS,
    SILVER_ORDERS,
    Feed,
    TableSpec,
)
from shopstrata.session import run_concurrently
from shopstrata.sources.export import Export
from shopstrata.sources.partitioning import LOAD
from shopstrata.sources.scratch import materialize, staged
from shopstrata.sources.tables import Table
from shopstrata.sources.warehouse import Warehouse


def merge_clicks(warehouse: Warehouse, click_events: DataFrame) -> str:
    """Append the clicks that are not already in silver and return the load ID.

    The events are read more than once.
    """
    silver = warehouse.table(SILVER_CLICKS)
    existing_clicks = silver.on_days_of(click_events).filter(
        build_date_pushdown_filter(click_events)
    )
    return silver.append(filter_new_clicks(click_events, existing_clicks))


def upsert_orders(warehouse: Warehouse, order_events: DataFrame) -> None:
    """Upsert events, including late ones, into silver orders. Events are read more than once."""
    silver = warehouse.table(SILVER_ORDERS)
    silver.upsert(_compute_order_changes(silver, order_events).select("new.*"))


def apply_events(
    warehouse: Warehouse,
    click_events: DataFrame,
    order_events: DataFrame,
    known_users_only: bool = False,
) -> None:
    """Apply new events to both silver tables and the gold summary.

    If gold was already stale, e.g. after a failure between the two layers, it is fully refreshed.
    """
    clicks = warehouse.table(SILVER_CLICKS)
    orders = warehouse.table(SILVER_ORDERS)
    was_current = summary_is_current(warehouse)
    with staged(_compute_order_changes(orders, order_events)) as changes:
        load_id, _ = run_concurrently(
            warehouse.spark,
            lambda: merge_clicks(warehouse, click_events),
            lambda: orders.upsert(changes.select("new.*")),
        )
        if was_current:
            deltas = union_by_name(
                [
                    aggregate_clicks_by_user(clicks.rows_of(load_id)),
                    _compute_sales_deltas(changes),
                ]
            )
            _apply_summary_deltas(
                warehouse,
                filter_not_null(deltas, "user_id") if known_users_only else deltas,
            )
        else:
            refresh_summary(warehouse, known_users_only)


def catch_up_with_bronze(warehouse: Warehouse) -> None:
    """Apply pending bronze loads to silver and gold.

    A silver table is fully refreshed on the first run, or if its bronze table was rebuilt, was
    backfilled or is external. If silver then contains rows missing from bronze, because they were
    streamed in directly or archived, an error is raised instead.
    """
    click_loads, order_loads = run_concurrently(
        warehouse.spark,
        lambda: _get_pending_loads(
            warehouse, BRONZE_CLICKS, SILVER_CLICKS, refresh_clicks
        ),
        lambda: _get_pending_loads(
            warehouse, BRONZE_ORDERS, SILVER_ORDERS, refresh_orders
        ),
    )
    if click_loads or order_loads:
        click_events = warehouse.locate(BRONZE_CLICKS).rows_of(*click_loads)
        apply_events(
            warehouse,
            click_events,
            warehouse.locate(BRONZE_ORDERS).rows_of(*order_loads),
        )
        for silver_spec, loads in (
            (SILVER_CLICKS, click_loads),
            (SILVER_ORDERS, order_loads),
        ):
            for load_id in loads:
                warehouse.locate(silver_spec).set_mark(applied_load_marker(load_id))
    elif not summary_is_current(warehouse):
        refresh_summary(warehouse)


def silver_clicks_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the click topic into silver and return all clicks, flagging the inserted rows."""
    export = Export(spark, data_dir)
    warehouse = export.as_warehouse()
    _, events = run_concurrently(
        spark,
        lambda: refresh_clicks(warehouse),
        lambda: _materialize_decoded_events(export, CLICKS),
    )
    is_inserted = (col(LOAD) == merge_clicks(warehouse, events)).alias("inserted")
    return (
        warehouse.table(SILVER_CLICKS)
        .stored_rows()
        .select(*SILVER_CLICKS.columns, is_inserted)
    )


def silver_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order topic into silver and return each order with its change type."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _, events = run_concurrently(
        spark,
        lambda: _seed_silver_orders(export, warehouse),
        lambda: _materialize_decoded_events(export, ORDERS),
    )
    state = struct(*ORDER_COLUMNS)
    old_states = materialize(
        warehouse.read(SILVER_ORDERS).select("order_id", state.alias("before"))
    )
    upsert_orders(warehouse, events)

    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == state, "unchanged")
        .otherwise("updated")
    )
    joined = warehouse.read(SILVER_ORDERS).join(old_states, "order_id", "left")
    return joined.select(*ORDER_COLUMNS, change_type.alias("change"))


def gold_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both topics and return the summary of known users with click and order deltas."""
    export = Export(spark, data_dir)
    warehouse = export.as_warehouse()
    *_, click_events, order_events = run_concurrently(
        spark,
        lambda: refresh_clicks(warehouse),
        lambda: _seed_silver_orders(export, warehouse),
        lambda: _materialize_decoded_events(export, CLICKS),
        lambda: _materialize_decoded_events(export, ORDERS),
    )
    refresh_summary(warehouse, known_users_only=True)
    totals = struct("total_clicks", "total_orders").alias("before")
    old_totals = materialize(warehouse.read(GOLD_USERS).select("user_id", totals))
    apply_events(warehouse, click_events, order_events, known_users_only=True)

    joined = warehouse.read(GOLD_USERS).join(old_totals, "user_id", "left")
    return joined.select(
        *GOLD_USERS.columns,
        (col("total_clicks") - zero_if_null("before.total_clicks")).alias(
            "clicks_added"
        ),
        (col("total_orders") - zero_if_null("before.total_orders")).alias(
            "orders_added"
        ),
    )


def _seed_silver_orders(export: Export, warehouse: Warehouse) -> None:
    """Initialize silver orders from the export's events with a non-null order_id."""
    warehouse.table(SILVER_ORDERS).replace(
        order_states(filter_not_null(export.order_events(), "order_id"))
    )


def _materialize_decoded_events(export: Export, feed: Feed) -> DataFrame:
    """Materialize a topic's valid events to avoid reparsing the JSON on each read."""
    return materialize(valid_events(export.topic(feed).read(), feed))


def _get_pending_loads(
    warehouse: Warehouse,
    bronze_spec: TableSpec,
    silver_spec: TableSpec,
    refresh_fn: Callable,
) -> list[str]:
    bronze = warehouse.locate(bronze_spec)
    silver = warehouse.table(silver_spec)
    if bronze.has_mark(APPEND_ONLY) and not warehouse.is_attached(bronze_spec):
        return [
            load_id
            for load_id in bronze.loads()
            if not silver.has_mark(applied_load_marker(load_id))
        ]
    if silver.has_mark(AHEAD_OF_BRONZE):
        raise ValueError(
            f"{silver_spec.name} needs a full refresh, but holds rows that {bronze_spec.name} lacks. "
            "Refresh it yourself, with its archive if it has one."
        )
    refresh_fn(warehouse)
    return []


def _compute_order_changes(silver: Table, order_events: DataFrame) -> DataFrame:
    """Return the `new` and `old` state of each changed order; `old` is null for inserts."""
    existing_orders = silver.lookup(order_events.select("order_id").distinct())
    new_states = update_order_states(existing_orders, order_events).select(
        struct(*silver.columns).alias("new")
    )
    old_states = existing_orders.select(struct(*silver.columns).alias("old"))
    return new_states.join(
        old_states, expr("new.order_id <=> old.order_id"), "left"
    ).filter("NOT new <=> old")


def _compute_sales_deltas(changes: DataFrame) -> DataFrame:
    """Add new sales and retract old ones for orders that are new or changed buyer or amount."""
    is_same_sale = expr("old.user_id <=> new.user_id AND old.amount <=> new.amount")
    changed_sales = changes.filter(col("old").isNull() | ~is_same_sale)
    additions = changed_sales.selectExpr("new.user_id", "1", "new.amount")
    retractions = filter_not_null(changed_sales, "old").selectExpr(
        "old.user_id", "-1", "-old.amount"
    )
    return additions.union(retractions).toDF("user_id", "total_orders", "total_revenue")


def _apply_summary_deltas(warehouse: Warehouse, deltas: DataFrame) -> None:
    """Add the deltas to each user's totals in gold.

    Revenue that a double cannot represent to the cent would accumulate rounding error, so order
    totals for the rare users with such amounts are recomputed from silver.
    """
    gold = warehouse.table(GOLD_USERS)
    revenue = col("total_revenue")
    totals_and_deltas = union_by_name(
        [gold.lookup(deltas.select("user_id").distinct()), deltas]
    )
    updated_totals = totals_and_deltas.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in ("total_clicks", "total_orders")),
        when(
            every(is_exact_in_cents(zero_if_null(revenue))), sum_amounts(revenue)
        ).alias("revenue"),
    )
    with staged(updated_totals) as totals:
        buyers = totals.filter("total_orders > 0")
        order_totals = filter_not_null(buyers, "revenue").select(
            "user_id", "total_orders", "revenue"
        )
        order_totals = order_totals.withColumnRenamed("revenue", "total_revenue")
        users_to_recompute = buyers.filter("revenue IS NULL").select("user_id")
        if not users_to_recompute.isEmpty():
            order_totals = union_by_name(
                [
                    order_totals,
                    aggregate_orders_by_user(
                        semi_join(warehouse.read(SILVER_ORDERS), users_to_recompute)
                    ),
                ]
            )
        click_totals = totals.filter("total_clicks > 0").select(
            "user_id", "total_clicks"
        )
        summary = join_totals(click_totals, order_totals).withColumn(
            "is_deleted", lit(False)
        )
        gold.upsert(
            union_by_name(
                [summary, totals.select("user_id", lit(True).alias("is_deleted"))]
            )
        )
    mark_summary_current(warehouse)

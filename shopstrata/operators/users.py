"""Aggregate clicks and orders into one summary row per user."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from shopstrata.functions.numbers import sum_amounts, zero_if_null, ratio_or_zero
from shopstrata.operators.clicks import distinct_clicks
from shopstrata.operators.orders import order_states


def aggregate_clicks_by_user(clicks: DataFrame) -> DataFrame:
    """Compute total_clicks per user_id across all event types."""
    return clicks.groupBy("user_id").agg(count("*").alias("total_clicks"))


def aggregate_orders_by_user(orders: DataFrame) -> DataFrame:
    """Compute total_orders and total_revenue per user_id, including cancelled orders."""
    return orders.groupBy("user_id").agg(
        count("*").alias("total_orders"),
        sum_amounts(col("amount")).alias("total_revenue"),
    )


def join_totals(clicks_per_user: DataFrame, orders_per_user: DataFrame) -> DataFrame:
    """Full outer join the per-user totals, fill nulls with 0 and add the conversion rate.

    Null user ids don't match, so clicks and orders without a user each produce a separate row.
    Both inputs are already grouped by user_id, so the join needs no extra shuffle and has no skew.
    """
    total_cols = ("total_clicks", "total_orders", "total_revenue")
    return (
        clicks_per_user.join(orders_per_user, "user_id", "full")
        .select("user_id", *(zero_if_null(name).alias(name) for name in total_cols))
        .withColumn("conversion_rate", ratio_or_zero("total_orders", "total_clicks"))
    )


def summarize_users(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the user summary from deduplicated clicks and reconstructed orders."""
    return join_totals(
        aggregate_clicks_by_user(clicks), aggregate_orders_by_user(orders)
    )


def summarize_events(click_events: DataFrame, order_events: DataFrame) -> DataFrame:
    """Build the user summary directly from raw events, without writing intermediate layers."""
    return summarize_users(distinct_clicks(click_events), order_states(order_events))

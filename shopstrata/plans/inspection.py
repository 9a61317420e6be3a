"""Inspection queries for the layers: previews, counts and top users by revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    least,
    lit,
    struct,
    when,
)

from shopstrata import schemas
from shopstrata.functions.numbers import zero_if_null
from shopstrata.operators.clicks import distinct_clicks
from shopstrata.operators.ordered import top_rows
from shopstrata.operators.orders import order_states
from shopstrata.operators.rows import semi_join, union_by_name
from shopstrata.operators.users import (
    aggregate_clicks_by_user,
    join_totals,
    aggregate_orders_by_user,
)
from shopstrata.sources.export import Export


def latest_events(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest `limit` events, breaking ties on the other columns for determinism."""
    tiebreakers = [name for name in events.columns if name != "event_time"]
    return events.orderBy(desc_nulls_last("event_time"), *tiebreakers).limit(limit)


def value_counts(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count the rows for each value of `column`, including null, most frequent first."""
    counts = df.groupBy(column).agg(count("*").alias(count_col))
    return counts.orderBy(desc(count_col), column)


def top_users(summary: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` rows of a user summary, ranked by revenue rounded to cents."""
    revenue = F.round("total_revenue", 2)
    sort_keys = [revenue.desc(), asc_nulls_last("user_id"), desc("total_clicks")]
    return top_rows(summary, limit, *sort_keys)


def top_users_of_events(
    click_events: DataFrame, order_events: DataFrame, limit: int = 20
) -> DataFrame:
    """Compute `top_users` from raw events, deduplicating clicks only for the top candidates.

    Click counts only break a tie between the two rows with a null user_id, so candidates can be
    selected before deduplication as long as one extra row is kept.
    """
    order_totals = aggregate_orders_by_user(order_states(order_events))
    candidates = top_users(
        join_totals(aggregate_clicks_by_user(click_events), order_totals), limit + 1
    )
    users_with_clicks = broadcast(
        candidates.filter("total_clicks > 0").select("user_id")
    )
    clicks = distinct_clicks(semi_join(click_events, users_with_clicks))
    buyers = candidates.filter("total_orders > 0").select(*order_totals.columns)
    return top_users(join_totals(aggregate_clicks_by_user(clicks), buyers), limit)


def count_layers(click_events: DataFrame, order_events: DataFrame) -> DataFrame:
    """Count the rows and users these events produce in each bronze, silver and gold table."""
    click_counts = click_events.groupBy(*schemas.CLICK_COLUMNS).count()
    one = lit(1)
    contributions = [
        click_counts.select(
            "user_id", col("count").alias("click_events"), one.alias("clicks")
        ),
        order_events.select("user_id", one.alias("order_events")),
        order_states(order_events).select("user_id", one.alias("orders")),
    ]
    count_cols = ("click_events", "order_events", "clicks", "orders")
    agg_exprs = [zero_if_null(F.sum(name)).alias(name) for name in count_cols]
    user_counts = union_by_name(contributions).groupBy("user_id").agg(*agg_exprs)

    is_known_user = col("user_id").isNotNull()
    # Gold has one row per known user, but one row per silver table for the null user_id.
    silver_table_count = least("clicks", one) + least("orders", one)
    row_counts_by_table = {
        schemas.BRONZE_CLICKS.name: col("click_events"),
        schemas.BRONZE_ORDERS.name: col("order_events"),
        schemas.SILVER_CLICKS.name: col("clicks"),
        schemas.SILVER_ORDERS.name: col("orders"),
        schemas.GOLD_USERS.name: least(silver_table_count, when(is_known_user, one)),
    }
    table_stats = [
        struct(
            lit(name).alias("table_name"),
            zero_if_null(F.sum(row_count)).alias("row_count"),
            count_if(is_known_user & (row_count > 0)).alias("users"),
            zero_if_null(F.sum(when(~is_known_user, row_count))).alias(
                "rows_without_user"
            ),
        )
        for name, row_count in row_counts_by_table.items()
    ]
    return user_counts.agg(array(*table_stats).alias("lines")).select(inline("lines"))


def bronze_orders_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 bronze order events with the table's total row count."""
    events = Export(spark, data_dir).order_events().select(*schemas.ORDER_EVENT_COLUMNS)
    return latest_events(events).withColumn(
        "total_rows", events.select(count("*")).scalar()
    )


def report_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw click events by type, reading the bronze files without a catalog."""
    return value_counts(
        Export(spark, data_dir).click_events(), "event_type", "event_count"
    )


def report_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw order events by status, reading the bronze files without a catalog."""
    return value_counts(
        Export(spark, data_dir).order_events(), "status", "status_count"
    )


def top_users_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 users with the highest revenue."""
    export = Export(spark, data_dir)
    return top_users_of_events(export.click_events(), export.order_events())


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and user counts per table for reconciling the three layers."""
    export = Export(spark, data_dir)
    return count_layers(export.click_events(), export.order_events())

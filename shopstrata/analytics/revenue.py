"""Orders and revenue over time and by status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
)

from shopstrata.functions.numbers import sum_amounts, zero_if_null, ratio_or_zero
from shopstrata.functions.times import utc_day, utc_week
from shopstrata.operators.clicks import distinct_clicks
from shopstrata.operators.orders import current_orders
from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.sources.export import Export
from shopstrata.sources.warehouse import Warehouse

# Indexed by the grouping id of a cube over week and status.
_GRAINS = ["week_status", "week", "status", "total"]


def kpis_per_day(click_events: DataFrame, order_events: DataFrame) -> DataFrame:
    """Compute traffic, orders, revenue and conversion rate (orders per click) per UTC day.

    Rows with a null timestamp are grouped under a null day.
    """
    traffic = (
        distinct_clicks(click_events)
        .groupBy(utc_day("event_time").alias("day"))
        .agg(count("*").alias("total_clicks"), count_distinct("user_id").alias("users"))
    )
    sales = (
        current_orders(order_events)
        .groupBy(utc_day("first_event_time").alias("day"))
        .agg(
            count("*").alias("total_orders"),
            count_if(col("current_status") == "cancelled").alias("cancelled_orders"),
            sum_amounts(col("amount")).alias("total_revenue"),
        )
    )
    metrics = union_by_name([traffic, sales])
    return (
        metrics.groupBy("day")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in metrics.columns
                if name != "day"
            )
        )
        .withColumn("conversion_rate", ratio_or_zero("total_orders", "total_clicks"))
    )


def revenue_by_week_and_status(order_events: DataFrame) -> DataFrame:
    """Compute order counts, exact distinct buyers and revenue by week and status.

    Includes subtotals for each dimension and a grand total.
    """
    orders = current_orders(order_events).withColumn(
        "week_start", utc_week("first_event_time")
    )
    revenue = sum_amounts(col("amount"))
    cube = orders.cube("week_start", "current_status").agg(
        lit(_GRAINS)[grouping_id().cast("int")].alias("grain"),
        count("*").alias("order_count"),
        count_distinct("user_id").alias("buyers"),
        revenue.alias("revenue"),
        try_divide(revenue, count("amount")).alias("mean_amount"),
    )
    # A cube over empty input returns no rows, so add a placeholder to guarantee a grand total.
    total_row = orders.sparkSession.range(1, numPartitions=1).select(
        lit("total").alias("grain")
    )
    return (
        union_by_name([cube, total_row])
        .groupBy("grain", "week_start", "current_status")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("order_count", "buyers", "revenue")
            ),
            F.max("mean_amount").alias("mean_amount"),
        )
    )


def amount_quantiles(
    order_events: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate order amount percentiles per current status.

    The relative rank error is at most 1 / `accuracy`.
    """
    fractions = [percent / 100 for percent in percents]
    status_stats = (
        filter_not_null(current_orders(order_events), "amount")
        .groupBy("current_status")
        .agg(
            count("*").alias("order_count"),
            percentile_approx("amount", fractions, accuracy).alias("amounts"),
        )
    )
    quantiles = explode(map_from_arrays(lit(list(percents)), "amounts"))
    return status_stats.select("*", quantiles.alias("percent", "amount")).select(
        "current_status", "percent", "order_count", "amount"
    )


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the gold table of daily traffic, orders, revenue and conversion rate."""
    export = Export(spark, data_dir)
    kpis = kpis_per_day(export.click_events(), export.order_events())
    return Warehouse.scratch(spark).save("gold.daily_kpis", kpis)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by week and current status, with subtotals and a grand total."""
    return revenue_by_week_and_status(Export(spark, data_dir).order_events())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order amount quantiles for each current status."""
    return amount_quantiles(Export(spark, data_dir).order_events())

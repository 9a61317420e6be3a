"""Product reports: sales performance, market basket analysis and audience similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    explode,
    size,
    try_divide,
)

from shopstrata.functions.numbers import sum_amounts, zero_if_null
from shopstrata.functions.shop import sku_of_page
from shopstrata.operators.clicks import distinct_clicks
from shopstrata.operators.itemsets import mine_association_rules
from shopstrata.operators.orders import current_orders
from shopstrata.operators.rows import filter_not_null
from shopstrata.operators.similarity import find_similar_sets
from shopstrata.sources.export import Export


def interest_and_sales(click_events: DataFrame, order_events: DataFrame) -> DataFrame:
    """Compute views, cart adds, orders, units and revenue per SKU.

    Each order's amount is allocated evenly across its units.
    """
    is_view = col("event_type") == "product_click"
    is_add = col("event_type") == "add_to_cart"
    engagement = filter_not_null(
        distinct_clicks(click_events.filter(is_view | is_add))
        .groupBy(sku_of_page("page").alias("sku"))
        .agg(count_if(is_view).alias("views"), count_if(is_add).alias("cart_adds")),
        "sku",
    )
    revenue_per_unit = try_divide("amount", size(array_compact("items")))
    units = (
        current_orders(order_events)
        .withColumn("share", revenue_per_unit)
        .select("order_id", "share", explode(array_compact("items")).alias("sku"))
    )
    # Units are already partitioned by order, so this aggregation needs no shuffle.
    order_lines = units.groupBy("order_id", "sku", "share").count()
    sales = order_lines.groupBy("sku").agg(
        count("*").alias("order_count"),
        F.sum("count").alias("units"),
        sum_amounts(col("share") * col("count")).alias("revenue"),
    )
    joined = engagement.join(sales, "sku", "full")
    return joined.withColumns(
        {name: zero_if_null(name) for name in joined.columns if name != "sku"}
    )


def bought_together(order_events: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Mine association rules with one or two antecedent SKUs and one consequent SKU.

    Only itemsets that appear in at least `min_baskets` orders are included.
    """
    baskets = current_orders(order_events).selectExpr("order_id AS basket_id", "items")
    rules = mine_association_rules(baskets, min_baskets)
    return rules.withColumnsRenamed({"if_1": "if_sku_1", "if_2": "if_sku_2"})


def viewed_together(
    click_events: DataFrame, min_similarity: float = 0.2, min_audience: int = 5
) -> DataFrame:
    """Find all SKU pairs whose audiences have a Jaccard similarity of at least `min_similarity`."""
    views = click_events.select(sku_of_page("page"), "user_id").toDF("set_id", "member")
    pairs = find_similar_sets(
        filter_not_null(views, "set_id", "member"), min_similarity, min_audience
    )
    return pairs.toDF("sku_a", "sku_b", "shared_users", "similarity")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, cart adds and sales per product."""
    export = Export(spark, data_dir)
    return interest_and_sales(export.click_events(), export.order_events())


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for products bought together, with confidence and lift."""
    return bought_together(Export(spark, data_dir).order_events())


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs viewed by similar sets of users."""
    return viewed_together(Export(spark, data_dir).click_events())

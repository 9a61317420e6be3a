"""A star schema of order lines with customer and product dimensions, for reporting tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode_outer,
    monotonically_increasing_id,
    size,
    when,
)

from shopstrata.functions.numbers import zero_if_null
from shopstrata.functions.times import utc_day
from shopstrata.operators.messages import valid_events
from shopstrata.operators.orders import current_orders
from shopstrata.operators.rows import union_by_name, anti_join
from shopstrata.schemas import ORDERS, TableSpec
from shopstrata.session import run_concurrently
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import staged
from shopstrata.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A table mapping each natural key (`member`), including null, to a stable surrogate `key`."""

    name: str
    member: str
    key: str

    @property
    def spec(self) -> TableSpec:
        """The spec of the append-only dimension table."""
        return TableSpec(self.name, {self.key: "bigint", self.member: "string"})

    def last_key(self, warehouse: Warehouse) -> int:
        """Return the highest surrogate key assigned so far, or 0 if there is none."""
        return warehouse.read(self.spec).agg(zero_if_null(F.max(self.key))).first()[0]

    def add_members(self, warehouse: Warehouse, order_lines: DataFrame) -> None:
        """Append new members. Surrogate keys are generated per partition, so they have gaps."""
        table = warehouse.table(self.spec)
        new_members = anti_join(
            order_lines.select(self.member).distinct(), table.read().select(self.member)
        )
        surrogate_key = monotonically_increasing_id() + self.last_key(warehouse) + 1
        table.append(new_members.withColumn(self.key, surrogate_key))

    def keyed(self, warehouse: Warehouse, order_lines: DataFrame) -> DataFrame:
        """Replace the natural key in `order_lines` with the surrogate key."""
        dim_df = warehouse.read(self.spec).withColumnRenamed(self.member, "member")
        joined_df = order_lines.join(
            dim_df, col(self.member).eqNullSafe(col("member")), "left"
        )
        return joined_df.drop(self.member, "member")

    def verify(self, warehouse: Warehouse, facts: DataFrame) -> None:
        """Raise unless each fact matches exactly one dimension row and natural keys are unique."""
        dim_df = warehouse.read(self.spec)
        unique_keys = (
            dim_df.groupBy(self.key).count().filter("count = 1").select(self.key)
        )
        unmatched_keys = anti_join(facts.select(self.key).distinct(), unique_keys)
        duplicate_members = dim_df.groupBy(self.member).count().filter("count > 1")
        if not union_by_name([unmatched_keys, duplicate_members]).isEmpty():
            raise ValueError(
                f"Some order lines don't match exactly one row of {self.name}."
            )


CUSTOMER_DIM = Dimension("gold.dim_customer", "user_id", "customer_key")
PRODUCT_DIM = Dimension("gold.dim_product", "sku", "product_key")
FACT_TABLE = "gold.fact_order_lines"


def build_order_lines(orders: DataFrame) -> DataFrame:
    """Build one line per order and SKU, allocating the order amount in proportion to units.

    An order without SKUs gets one line with a null SKU, zero units and the full amount.
    """
    skus = array_compact("items")
    order_attributes = [
        "user_id",
        "current_status",
        utc_day("first_event_time").alias("order_day"),
    ]
    units = orders.select(
        "order_id",
        explode_outer(skus).alias("sku"),
        *order_attributes,
        zero_if_null("amount").alias("amount"),
        size(skus).alias("all_units"),
    )
    revenue_share = when(col("units") > 0, col("units") / col("all_units")).otherwise(
        1.0
    )
    return (
        units.groupBy(*units.columns)
        .agg(count("sku").alias("units"))
        .withColumn("revenue", col("amount") * revenue_share)
        .drop("amount", "all_units")
    )


def load_star_schema(warehouse: Warehouse, order_events: DataFrame) -> DataFrame:
    """Add new members to both dimensions, then overwrite, validate and return the fact table.

    Each of the three writes is atomic, so rerunning after a failure preserves all surrogate keys.
    """
    with staged(build_order_lines(current_orders(order_events))) as order_lines:
        run_concurrently(
            warehouse.spark,
            lambda: CUSTOMER_DIM.add_members(warehouse, order_lines),
            lambda: PRODUCT_DIM.add_members(warehouse, order_lines),
        )
        facts = warehouse.save(
            FACT_TABLE,
            PRODUCT_DIM.keyed(warehouse, CUSTOMER_DIM.keyed(warehouse, order_lines)),
        )
    for dimension in (CUSTOMER_DIM, PRODUCT_DIM):
        dimension.verify(warehouse, facts)
    return facts


def sales_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denormalized order lines after loading bronze, then bronze plus the order topic."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_star_schema(warehouse, export.order_events())
    new_member_flags = {
        "new_customer": col(CUSTOMER_DIM.key) > CUSTOMER_DIM.last_key(warehouse),
        "new_product": col(PRODUCT_DIM.key) > PRODUCT_DIM.last_key(warehouse),
    }
    topic_events = valid_events(export.topic(ORDERS).read(), ORDERS)
    order_lines = load_star_schema(
        warehouse, union_by_name([export.order_events(), topic_events])
    )
    fact_columns = [name for name in order_lines.columns if name != "order_id"]
    for dimension in (CUSTOMER_DIM, PRODUCT_DIM):
        order_lines = order_lines.join(warehouse.read(dimension.spec), dimension.key)
    return order_lines.select("order_id", "sku", "user_id", *fact_columns).withColumns(
        new_member_flags
    )

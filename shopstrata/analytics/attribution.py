"""Click-to-order attribution and cart abandonment reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    greatest,
    lit,
    log10,
    sort_array,
    unix_micros,
    when,
)

from shopstrata.functions.numbers import zero_if_null
from shopstrata.functions.times import DAY, MINUTE, to_micros, shift_timestamp
from shopstrata.operators.clicks import distinct_clicks
from shopstrata.operators.orders import current_orders, filter_placed_events
from shopstrata.operators.ranges import (
    RangeAxis,
    asof_join,
    sum_points_in_ranges,
    sum_ranges_at_points,
)
from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.operators.skew import busy_keys
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import materialize

_SHARE_TYPE = "decimal(34,16)"
_SHARE_DIGITS = 12


def carts_left_behind(
    click_events: DataFrame, order_events: DataFrame, patience: timedelta = DAY
) -> DataFrame:
    """Return carts (one per user and session) with no order within `patience` of the last add."""
    add_events = click_events.filter(col("event_type") == "add_to_cart")
    distinct_adds = distinct_clicks(add_events, "user_id", "session_id", "event_time")
    carts = distinct_adds.groupBy("user_id", "session_id").agg(
        F.max("event_time").alias("last_added"),
        count("*").alias("adds"),
        sort_array(collect_set("page")).alias("pages"),
    )
    with_deadline = carts.withColumn(
        "deadline", shift_timestamp("last_added", patience)
    )
    orders = filter_placed_events(order_events, "order_id")
    hot_keys = busy_keys("user_id", add_events, orders)
    joined = asof_join(
        with_deadline, "deadline", orders, "user_id", patience, take=[], busy=hot_keys
    )
    return joined.filter(col("match").isNull()).select(*carts.columns)


def last_clicks(
    click_events: DataFrame, order_events: DataFrame, reach: timedelta = 7 * DAY
) -> DataFrame:
    """Join each order to its buyer's last product click in the lookback window `reach`, if any."""
    orders = _select_current_orders(order_events)
    clicks = click_events.filter(col("event_type") == "product_click")
    hot_keys = busy_keys("user_id", clicks, order_events)
    click_columns = ["page", "session_id"]
    joined = asof_join(
        orders, "ordered_at", clicks, "user_id", reach, click_columns, hot_keys
    )
    clicked_at = col("match.event_time").alias("clicked_at")
    return joined.select(*orders.columns, "match.page", "match.session_id", clicked_at)


def shared_credit(
    click_events: DataFrame, order_events: DataFrame, reach: timedelta = DAY
) -> DataFrame:
    """Attribute orders and revenue to pages, splitting each order evenly across its touchpoints.

    Touchpoints are the buyer's product clicks in the lookback window `reach`. Orders with none are
    attributed to a null page. One range sweep counts each order's touchpoints and a second
    allocates the credit, which avoids a many-to-many join of orders and clicks on hot keys.
    """
    touches = materialize(
        distinct_clicks(click_events, "user_id", "page", "event_time")
        .filter(col("event_type") == "product_click")
        .select("user_id", "page", unix_micros("event_time").alias("position"))
    )
    orders = materialize(
        _select_current_orders(order_events).withColumn(
            "amount", zero_if_null("amount")
        )
    )
    order_micros = unix_micros("ordered_at")
    lookback_ranges = filter_not_null(orders, "user_id", "ordered_at").withColumns(
        {"low": order_micros - to_micros(reach), "high": order_micros + 1}
    )
    time_axis = RangeAxis(
        ["user_id"], to_micros(MINUTE), busy_keys("user_id", touches, orders)
    )
    points = touches.withColumn("touches", lit(1))
    touch_counts = materialize(
        sum_points_in_ranges(lookback_ranges, points, ["touches"], time_axis)
    )

    credit_columns = {"credited_orders": lit(1.0), "credited_revenue": col("amount")}
    attributed = _attribute_revenue_to_touches(
        touches, touch_counts.filter(col("touches") > 0), time_axis
    )
    null_key_orders = orders.filter("user_id IS NULL OR ordered_at IS NULL")
    unattributed = union_by_name(
        [touch_counts.filter(col("touches") == 0), null_key_orders]
    )
    return (
        union_by_name([attributed, unattributed.withColumns(credit_columns)])
        .groupBy("page")
        .agg(*(F.sum(name).alias(name) for name in credit_columns))
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carts whose user placed no order within a day of the last add-to-cart event."""
    export = Export(spark, data_dir)
    return carts_left_behind(export.click_events(), export.order_events())


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the buyer's last product click in the preceding seven days."""
    export = Export(spark, data_dir)
    return last_clicks(export.click_events(), export.order_events())


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue per page, using linear attribution with a one-day lookback."""
    export = Export(spark, data_dir)
    return shared_credit(export.click_events(), export.order_events())


def _attribute_revenue_to_touches(
    touches: DataFrame, orders: DataFrame, time_axis: RangeAxis
) -> DataFrame:
    """Sum each touchpoint's credit from the orders whose lookback windows contain it.

    The range sweep requires decimals. To avoid overflow, shares are scaled by magnitude, with one
    column per scale factor. Doubles need at most 30 scale factors; typical data needs only one.
    """
    share = col("amount") / col("touches")
    exponent = (
        floor(log10(greatest(F.abs(share), lit(1.0))) / _SHARE_DIGITS) * _SHARE_DIGITS
    )
    is_finite = F.abs(share) < float("inf")
    orders = orders.withColumn(
        "unit", when(is_finite, F.pow(10.0, exponent)).otherwise(share)
    )
    scale_rows = orders.select("unit").distinct().orderBy("unit").collect()
    scales = {f"part_{index}": row.unit for index, row in enumerate(scale_rows)}
    scaled_share = when(is_finite, share / col("unit")).otherwise(1.0).cast(_SHARE_TYPE)
    sum_columns = {
        "orders": lit(1),
        "credited_orders": (1 / col("touches")).cast(_SHARE_TYPE),
        **{
            name: when(col("unit") == scale, scaled_share)
            for name, scale in scales.items()
        },
    }
    attributed = sum_ranges_at_points(
        touches, orders.withColumns(sum_columns), [*sum_columns], time_axis
    )
    amounts = (
        zero_if_null(when(col(name) != 0, col(name) * scale))
        for name, scale in scales.items()
    )
    return attributed.filter(col("orders") > 0).withColumn(
        "credited_revenue", sum(amounts, lit(0.0))
    )


def _select_current_orders(order_events: DataFrame) -> DataFrame:
    ordered_at = col("first_event_time").alias("ordered_at")
    return current_orders(order_events).select(
        "order_id", "user_id", "amount", ordered_at
    )

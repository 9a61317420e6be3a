"""Buyer reports: revenue ranking, RFM scores, order sequences and cohort revenue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    explode,
    first,
    inline,
    lit,
    struct,
    unix_micros,
)

from shopstrata.functions.numbers import (
    sum_rounded_amounts,
    magnitude_bucket,
    split_decimal_overflow,
    sum_amounts,
)
from shopstrata.functions.times import seconds_between, time_bucket, utc_week
from shopstrata.operators.ordered import (
    with_window_columns,
    with_time_ordered_window_columns,
    key_total,
    lag_struct,
    running_sum,
)
from shopstrata.operators.orders import current_orders
from shopstrata.operators.rows import filter_not_null
from shopstrata.operators.skew import busy_keys
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import materialize

_NUM_QUANTILES = 5
_SORT_KEY_TYPE = "struct<value:double,exact:decimal(38,2)>"


def rank_by_revenue(order_events: DataFrame) -> DataFrame:
    """Rank buyers by revenue, with the cumulative share of buyers and revenue at each rank.

    Ranking runs on distinct revenue values, so any number of tied buyers collapses to one row.
    """
    buyers = materialize(
        filter_not_null(current_orders(order_events), "user_id")
        .groupBy("user_id")
        .agg(sum_rounded_amounts(col("amount")).alias("revenue"))
    )
    value = col("revenue.value")
    exact = col("revenue.exact")
    revenue_groups = buyers.groupBy("revenue").agg(
        count("*").alias("tied"),
        F.sum(exact).alias("exact"),
        F.sum(value - exact).alias("rest"),
    )
    cumulative = with_window_columns(
        revenue_groups,
        [],
        [-value, -exact],
        magnitude_bucket(-value),
        top_buyers=running_sum("tied"),
        top_exact=running_sum("exact"),
        top_rest=running_sum("rest"),
        all_buyers=key_total("tied"),
        all_exact=key_total("exact"),
        all_rest=key_total("rest"),
    )
    ranks = cumulative.selectExpr(
        "revenue",
        "top_buyers - tied + 1 AS revenue_rank",
        "top_buyers / all_buyers AS user_share",
        "try_divide(top_exact + top_rest, all_exact + all_rest) AS revenue_share",
    )
    return (
        buyers.join(ranks, "revenue")
        .select("user_id", *ranks.columns)
        .withColumn("revenue", value)
    )


def grade_buyers(order_events: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each buyer.

    A score is 1 plus the number of full quintiles of buyers with a smaller value. Scoring uses
    four exact quintile boundaries per measure, which avoids sorting or joining the buyer rows.
    """
    buyers = materialize(
        _get_timestamped_orders(order_events)
        .groupBy("user_id")
        .agg(
            F.max("ordered_at").alias("last_order_at"),
            count("*").alias("order_count"),
            sum_rounded_amounts(col("amount")).alias("revenue"),
        )
    )
    measures = {
        "recency_score": (
            _sort_key(unix_micros("last_order_at")),
            time_bucket("last_order_at"),
        ),
        "frequency_score": (
            _sort_key(col("order_count")),
            magnitude_bucket(col("order_count")),
        ),
        "monetary_score": (col("revenue"), magnitude_bucket(col("revenue.value"))),
    }
    scores = dict.fromkeys(measures, lit(1))
    for name, boundary in _compute_quintile_boundaries(buyers, measures).collect():
        value, _ = measures[name]
        scores[name] += (value > struct(*map(lit, boundary)).cast(_SORT_KEY_TYPE)).cast(
            "int"
        )
    return buyers.withColumns(scores).withColumn("revenue", col("revenue.value"))


def number_orders(order_events: DataFrame) -> DataFrame:
    """Number each buyer's orders and add time since the previous order and cumulative revenue."""
    orders = _get_timestamped_orders(order_events)
    exact, overflow = split_decimal_overflow(col("amount"))
    numbered = with_time_ordered_window_columns(
        orders,
        "user_id",
        ["ordered_at", "order_id"],
        busy_keys("user_id", order_events),
        order_number=running_sum(lit(1)),
        before=lag_struct("ordered_at"),
        exact=running_sum(exact),
        oversized=running_sum(overflow),
    )
    gap_seconds = seconds_between("before.ordered_at", "ordered_at").alias(
        "seconds_since_previous"
    )
    revenue = (col("exact").cast("double") + col("oversized")).alias("revenue_to_date")
    return numbered.select(*orders.columns, "order_number", gap_seconds, revenue)


def cohort_value(order_events: DataFrame) -> DataFrame:
    """Compute sales and cumulative revenue per cohort member by first-order week and week offset.

    Cancelled orders are excluded from both cohort assignment and the metrics.
    """
    valid_orders = filter_not_null(
        current_orders(order_events), "user_id", "first_event_time"
    ).filter(~col("current_status").eqNullSafe("cancelled"))
    buyer_weeks = (
        valid_orders.groupBy("user_id", utc_week("first_event_time").alias("week"))
        .agg(
            count("*").alias("order_count"), sum_amounts(col("amount")).alias("revenue")
        )
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_number = (
        (date_diff("week", "cohort_week") / 7).cast("int").alias("week_number")
    )
    cohort_weeks = buyer_weeks.groupBy("cohort_week", week_number).agg(
        count("*").alias("buyers"),
        F.sum("order_count").alias("order_count"),
        sum_amounts(col("revenue")).alias("revenue"),
    )
    window = Window.partitionBy("cohort_week").orderBy("week_number")
    cohort_size = first("buyers").over(window)
    return cohort_weeks.withColumns(
        {
            "cohort_size": cohort_size,
            "value_to_date": F.sum("revenue").over(window) / cohort_size,
        }
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buyers ranked by revenue, with their cumulative revenue share."""
    return rank_by_revenue(Export(spark, data_dir).order_events())


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary scores."""
    return grade_buyers(Export(spark, data_dir).order_events())


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's orders with chronological sequence numbers."""
    return number_orders(Export(spark, data_dir).order_events())


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by week for each weekly cohort of new buyers."""
    return cohort_value(Export(spark, data_dir).order_events())


def _get_timestamped_orders(order_events: DataFrame) -> DataFrame:
    orders = filter_not_null(
        current_orders(order_events), "user_id", "first_event_time"
    )
    return orders.selectExpr(
        "order_id", "user_id", "first_event_time AS ordered_at", "amount"
    )


def _sort_key(value: Column) -> Column:
    return struct(value, value).cast(_SORT_KEY_TYPE)


def _compute_quintile_boundaries(
    buyers: DataFrame, measures: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Return the four quintile boundaries of each measure, given its (value, bucket) columns."""
    measure_structs = [
        struct(lit(name).alias("measure"), value.alias("value"), bucket.alias("band"))
        for name, (value, bucket) in measures.items()
    ]
    value_counts = (
        buyers.select(inline(array(*measure_structs)))
        .groupBy("measure", "band", "value")
        .count()
    )
    totals = {"up_to": running_sum("count"), "n": key_total("count")}
    cumulative = with_window_columns(
        value_counts, ["measure"], ["value"], col("band"), **totals
    )
    threshold = col("fifth") * col("n")
    count_below = col("up_to") - col("count")
    running_count = col("up_to")
    return (
        cumulative.withColumn("fifth", explode(lit(list(range(1, _NUM_QUANTILES)))))
        .filter(
            (count_below * _NUM_QUANTILES < threshold)
            & (threshold <= running_count * _NUM_QUANTILES)
        )
        .select("measure", "value")
    )

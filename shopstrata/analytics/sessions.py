"""Session analytics: session summaries, inactivity-based sessionization and the checkout funnel."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    size,
    struct,
    when,
)

from shopstrata.functions.numbers import ratio_or_zero
from shopstrata.functions.times import time_bucket, utc_day
from shopstrata.operators.clicks import distinct_clicks
from shopstrata.operators.rows import filter_not_null
from shopstrata.operators.skew import per_key
from shopstrata.operators.visits import (
    INACTIVITY_TIMEOUT,
    build_click_spans,
    sessionize_spans,
)
from shopstrata.schemas import CLICK_COLUMNS
from shopstrata.sources.export import Export


def summarize_sessions(click_events: DataFrame) -> DataFrame:
    """Return counts, start/end times, entry/exit pages and a checkout flag per session_id."""
    return per_key(click_events, "session_id", _aggregate_session_totals)


def number_visits(
    click_events: DataFrame, pause: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Add visit_number and visit_start to each user's clicks; a gap over `pause` ends a visit."""

    def sessionize(events: DataFrame, is_busy: bool) -> DataFrame:
        clicks = distinct_clicks(events)
        event_time = col("event_time")
        if not is_busy:
            return sessionize_spans(
                clicks.withColumns({"span_start": event_time, "span_end": event_time}),
                pause,
            )
        # Duplicates don't affect span boundaries, so the spans can skip deduplication.
        spans = sessionize_spans(build_click_spans(events, pause), pause)
        return clicks.withColumn("slot", time_bucket(event_time, pause)).join(
            spans, ["user_id", "slot"]
        )

    sessionized = per_key(
        filter_not_null(click_events, "event_time"), "user_id", sessionize
    )
    return sessionized.select(*CLICK_COLUMNS, "visit_number", "visit_start")


def daily_funnel(click_events: DataFrame) -> DataFrame:
    """Count the sessions reaching the product, cart and checkout steps, by session start date.

    The steps must occur in that order. Events are pre-aggregated by session and hour, then
    combined per session, to avoid sorting a very long bot session in full.
    """

    def event_time_for(event_type: str) -> Column:
        return when(col("event_type") == event_type, col("event_time"))

    cart_after_product = when(col("cart") >= col("product"), col("cart"))
    hour = time_bucket("event_time").alias("hour")
    hourly_steps = (
        filter_not_null(click_events, "session_id", "event_time")
        .groupBy("session_id", hour, event_time_for("add_to_cart").alias("cart"))
        .agg(
            F.min("event_time").alias("start"),
            F.min(event_time_for("product_click")).alias("product"),
            F.max(event_time_for("checkout")).alias("checkout"),
        )
        .withColumn(
            "product", F.min("product").over(Window.partitionBy("session_id", "hour"))
        )
        .groupBy("session_id", "hour")
        .agg(
            *(F.min(name).alias(name) for name in ("start", "product", "cart")),
            F.min(cart_after_product).alias("cart_after_own_product"),
            F.max("checkout").alias("checkout"),
        )
    )
    session_steps = (
        hourly_steps.withColumn(
            "product", F.min("product").over(Window.partitionBy("session_id"))
        )
        .groupBy("session_id")
        .agg(
            *(F.min(name).alias(name) for name in ("start", "product")),
            F.min(coalesce(cart_after_product, "cart_after_own_product")).alias("cart"),
            F.max("checkout").alias("checkout"),
        )
    )
    return (
        session_steps.groupBy(utc_day("start").alias("day"))
        .agg(
            count("*").alias("sessions"),
            count("product").alias("reached_product"),
            count("cart").alias("reached_cart"),
            count_if(col("checkout") >= col("cart")).alias("reached_checkout"),
        )
        .withColumn(
            "completion_rate", ratio_or_zero("reached_checkout", "reached_product")
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session in the bronze clicks."""
    return summarize_sessions(Export(spark, data_dir).click_events())


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the bronze clicks by inactivity instead of producer-assigned session IDs."""
    return number_visits(Export(spark, data_dir).click_events())


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel from product click to cart to checkout."""
    return daily_funnel(Export(spark, data_dir).click_events())


def _aggregate_session_totals(click_events: DataFrame, is_busy: bool) -> DataFrame:
    """Compute session summaries, pre-aggregating by page and user."""

    def count_distinct(column: str) -> Column:
        # Two distinct aggregates make Spark triple every row, so use them only for skewed sessions.
        return (
            F.count_distinct(column)
            if is_busy
            else size(collect_set(column)).cast("long")
        )

    page_stats = (
        distinct_clicks(click_events, "event_time")
        .groupBy("session_id", "page", "user_id")
        .agg(
            count("*").alias("clicks"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            count_if(col("event_type") == "checkout").alias("checkouts"),
        )
    )
    has_page = col("page").isNotNull()
    return page_stats.groupBy("session_id").agg(
        F.sum("clicks").alias("click_count"),
        count_distinct("user_id").alias("users"),
        count_distinct("page").alias("pages"),
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.min(when(has_page, struct("first", "page")))["page"].alias("entry_page"),
        F.max(when(has_page, struct("last", "page")))["page"].alias("exit_page"),
        (F.sum("checkouts") > 0).alias("checked_out"),
    )

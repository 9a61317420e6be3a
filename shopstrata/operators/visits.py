"""Sessionize each user's clicks into visits based on inactivity gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shopstrata.functions.times import shift_timestamp, time_bucket

INACTIVITY_TIMEOUT = timedelta(minutes=30)


def build_click_spans(
    clicks: DataFrame, timeout: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Aggregate clicks into one span per user_id and time bucket (`slot`), adding any `agg_exprs`.

    Buckets are `timeout` wide, so a user's clicks within one bucket always belong to the same
    visit. The number of spans per user is bounded by the bucket count, regardless of click volume.
    """
    return clicks.groupBy(
        "user_id", time_bucket("event_time", timeout).alias("slot")
    ).agg(
        F.min("event_time").alias("span_start"),
        F.max("event_time").alias("span_end"),
        *agg_exprs,
    )


def sessionize_spans(spans: DataFrame, timeout: timedelta) -> DataFrame:
    """Add visit_number and visit_start, grouping spans that overlap or are within `timeout`."""
    user_window = Window.partitionBy("user_id").orderBy("span_start")
    max_previous_end = F.max("span_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = max_previous_end.isNull() | (
        col("span_start") > shift_timestamp(max_previous_end, timeout)
    )
    flagged_spans = spans.withColumn("opened_at", when(is_new_visit, col("span_start")))
    return flagged_spans.select(
        *spans.columns,
        count("opened_at").over(user_window).alias("visit_number"),
        F.max("opened_at").over(user_window).alias("visit_start"),
    )

"""Fulfilment reports: payment, shipping and delivery durations, and the open order backlog."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shopstrata.functions.numbers import magnitude_bucket
from shopstrata.functions.shop import (
    OPEN_STATUSES,
    ORDER_STATUSES,
    order_event_sort_key,
)
from shopstrata.functions.times import (
    seconds_between,
    shift_timestamp,
    utc_day,
    utc_week,
)
from shopstrata.operators.ordered import with_window_columns, key_total, running_sum
from shopstrata.operators.rows import filter_not_null
from shopstrata.sources.export import Export

STAGES = {
    "payment": ("placed", "paid"),
    "shipping": ("paid", "shipped"),
    "delivery": ("shipped", "delivered"),
    "overall": ("placed", "delivered"),
}


def stage_durations(order_events: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p95 duration per stage and start week."""
    first_status_times = [
        F.min(when(col("status") == status, col("event_time"))).alias(status)
        for status in ORDER_STATUSES
    ]
    stage_structs = [
        struct(
            lit(stage).alias("stage"),
            utc_week(start).alias("week_start"),
            seconds_between(start, end).alias("seconds"),
        )
        for stage, (start, end) in STAGES.items()
    ]
    orders = (
        filter_not_null(order_events, "order_id", "event_time")
        .groupBy("order_id")
        .agg(*first_status_times)
    )
    durations = orders.select(inline(array(*stage_structs))).filter(col("seconds") >= 0)

    # Use cumulative counts: Spark's exact percentile holds a whole group in one task's memory.
    group_keys = ["stage", "week_start"]
    cumulative = with_window_columns(
        durations.groupBy(*group_keys, "seconds").count(),
        group_keys,
        ["seconds"],
        magnitude_bucket(col("seconds")),
        up_to=running_sum("count"),
        total=key_total("count"),
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("total") * percent, col("seconds")))

    return cumulative.groupBy(*group_keys).agg(
        F.sum("count").alias("order_count"),
        (F.sum(col("seconds") * col("count")) / F.sum("count")).alias("mean_seconds"),
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
    )


def daily_backlog(
    order_events: DataFrame, patience: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Count open and stuck orders (inactive beyond `patience`) per status at each UTC day's end.

    Counts are running sums of deltas: +1 on the day an order enters a status and -1 on the day it
    leaves. The cost is therefore independent of how long orders stay open.
    """
    events = filter_not_null(order_events, "order_id", "status", "event_time")
    next_event_day = lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    status_intervals = (
        events.groupBy("order_id", utc_day("event_time").alias("day"))
        .agg(F.max(struct(*order_event_sort_key())).alias("last"))
        .select(
            "day", "last.status", "last.event_time", next_event_day.alias("left_on")
        )
        .filter(col("status").isin(*OPEN_STATUSES))
    )

    def build_delta(day: Column, open_delta: int, stuck_delta: int) -> Column:
        counts = lit(open_delta).alias("open"), lit(stuck_delta).alias("stuck")
        return struct(day.alias("since"), *counts)

    exit_day = col("left_on")
    stuck_day = utc_day(shift_timestamp("event_time", patience))
    deltas = array(
        build_delta(col("day"), open_delta=1, stuck_delta=0),
        build_delta(least(stuck_day, exit_day), open_delta=0, stuck_delta=1),
        build_delta(exit_day, open_delta=-1, stuck_delta=-1),
    )
    daily_deltas = (
        filter_not_null(status_intervals.select("status", inline(deltas)), "since")
        .groupBy("status", "since")
        .agg(F.sum("open").alias("open"), F.sum("stuck").alias("stuck"))
    )
    status_window = Window.partitionBy("status").orderBy("since")
    backlog = daily_deltas.select(
        "status",
        "since",
        date_sub(lead("since").over(status_window), 1).alias("until"),
        F.sum("open").over(status_window).alias("open_orders"),
        F.sum("stuck").over(status_window).alias("stuck_orders"),
    )
    last_day = events.select(utc_day(F.max("event_time"))).scalar()
    day = explode(sequence("since", "until")).alias("day")
    return (
        backlog.withColumn("until", least("until", last_day))
        .filter("open_orders > 0 AND since <= until")
        .select(day, "status", "open_orders", "stuck_orders")
    )


def fulfilment_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly duration statistics for payment, shipping and delivery."""
    return stage_durations(Export(spark, data_dir).order_events())


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and stuck order counts at the end of each day."""
    return daily_backlog(Export(spark, data_dir).order_events())

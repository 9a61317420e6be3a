"""Audience reports: active users, cohort retention and linked accounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    some,
    struct,
    when,
)

from shopstrata.functions.numbers import zero_if_null
from shopstrata.functions.times import truncate_to_week, utc_day, utc_week
from shopstrata.operators.graphs import connected_components
from shopstrata.operators.orders import filter_placed_events
from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import materialize
from shopstrata.sources.warehouse import Warehouse

# 2^15 registers: at most 32 KB per sketch, and a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15


def active_users(click_events: DataFrame, spans: Sequence[int] = (7, 28)) -> DataFrame:
    """Return exact daily, rolling and new user counts per UTC day, for windows of `spans` days.

    A user is counted once per reporting day, using their latest active day on or before it. This
    allows active days to be pre-aggregated by the gap to the next one, so only the small aggregate
    is exploded over the following days.
    """
    max_span = max(spans)
    user_days = (
        filter_not_null(click_events, "user_id", "event_time")
        .select("user_id", utc_day("event_time").alias("active_day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("active_day")
    gap = date_diff(lead("active_day").over(user_window), "active_day")
    interval_counts = (
        user_days.withColumns(
            {
                "days": least(gap, lit(max_span)),
                "is_first": row_number().over(user_window) == 1,
            }
        )
        .groupBy("active_day", "days", "is_first")
        .count()
    )

    def count_users_if(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("count"))))

    day_offset = col("age")
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("active_day", day_offset).alias("day"))
        .agg(
            *(
                count_users_if(day_offset < span).alias(f"users_{span}d")
                for span in (1, *spans)
            ),
            count_users_if((day_offset == 0) & col("is_first")).alias("new_users"),
        )
        .filter(col("users_1d") > 0)
    )


def weekly_cohorts(click_events: DataFrame, order_events: DataFrame) -> DataFrame:
    """Compute active users, buyers and retention by first-activity week and week offset."""
    clicks = filter_not_null(click_events, "user_id", "event_time").withColumn(
        "bought", lit(False)
    )
    orders = filter_placed_events(order_events, "user_id").withColumn(
        "bought", lit(True)
    )
    user_weeks = (
        union_by_name([clicks, orders])
        .groupBy("user_id", utc_week("event_time").alias("week"))
        .agg(some("bought").alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_number = (
        (date_diff("week", "cohort_week") / 7).cast("int").alias("week_number")
    )
    cohort_weeks = user_weeks.groupBy("cohort_week", week_number).agg(
        count("*").alias("active_users"), count_if("bought").alias("buyers")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    retention = (col("active_users") / cohort_size).alias("retention")
    return cohort_weeks.select(
        "cohort_week",
        "week_number",
        cohort_size.alias("cohort_size"),
        "active_users",
        "buyers",
        retention,
    )


def daily_sketches(click_events: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of users and sessions per UTC day."""

    def build_sketch(column: str) -> Column:
        # Add a prefix because the sketch ignores empty strings, which are valid IDs.
        return hll_sketch_agg(concat(lit("#"), column), _HLL_LG_CONFIG_K)

    return (
        filter_not_null(click_events, "event_time")
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            count("*").alias("row_count"),
            build_sketch("user_id").alias("users"),
            build_sketch("session_id").alias("sessions"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per day, per week and overall from daily sketches."""
    period_starts = {
        "day": col("day"),
        "week": truncate_to_week("day"),
        "total": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("users", "sessions")
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def user_groups(click_events: DataFrame) -> DataFrame:
    """Find connected components of users who share sessions, labelled by their smallest user_id."""
    session_users = filter_not_null(click_events, "user_id", "session_id").select(
        "session_id", "user_id"
    )
    # Linking a session's users to one of them yields the same components as linking all pairs.
    shared_sessions = materialize(
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("target"), F.max("user_id").alias("other"))
        .filter(col("target") != col("other"))
        .drop("other")
    )
    edges = session_users.withColumnRenamed("user_id", "source").join(
        shared_sessions, "session_id"
    )
    components = materialize(connected_components(edges)).withColumnRenamed(
        "node", "user_id"
    )
    groups = materialize(
        components.groupBy("component").agg(
            F.min("user_id").alias("name"), count("*").alias("size")
        )
    )
    users = filter_not_null(click_events, "user_id").select("user_id").distinct()
    return users.join(components.join(groups, "component"), "user_id", "left").select(
        "user_id",
        coalesce("name", "user_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-day, 7-day and 28-day active user counts per day."""
    return active_users(Export(spark, data_dir).click_events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for weekly user cohorts."""
    export = Export(spark, data_dir)
    return weekly_cohorts(export.click_events(), export.order_events())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily sketches and use them to estimate daily, weekly and total users and sessions."""
    sketches = daily_sketches(Export(spark, data_dir).click_events())
    return estimate_distinct_counts(
        Warehouse.scratch(spark).save("gold.daily_sketches", sketches)
    )


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts that share sessions, such as within a household or on a device."""
    return user_groups(Export(spark, data_dir).click_events())

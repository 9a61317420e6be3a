"""Clickstream reports: page transitions, common paths, top pages and search outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc, row_number

from shopstrata.functions.shop import search_term
from shopstrata.functions.times import seconds_between, utc_day
from shopstrata.operators.clicks import CLICK_SORT_COLUMNS, distinct_clicks, page_steps
from shopstrata.operators.ordered import (
    lead_struct,
    with_time_ordered_window_columns,
    lag_struct,
    top_rows,
    with_key_total,
)
from shopstrata.operators.rows import filter_not_null
from shopstrata.operators.skew import (
    scale_shuffle_partitions,
    per_key,
    shuffles_sized_for,
)
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import materialize


def transitions(click_events: DataFrame) -> DataFrame:
    """Compute transition count, sessions, outbound share and mean dwell time per page pair."""
    pairs = (
        per_key(click_events, "session_id", _aggregate_session_transitions)
        .groupBy("from_page", "to_page")
        .agg(
            F.sum("moves").alias("moves"),
            F.count("*").alias("sessions"),
            (F.sum("seconds") / F.sum("moves")).alias("mean_seconds"),
        )
    )
    with shuffles_sized_for(click_events):
        pairs = materialize(pairs)
    with_totals = with_key_total(pairs, "from_page", "moves", spread_by="to_page")
    share = (col("moves") / col("key_total")).alias("move_share")
    return with_totals.select(
        "from_page", "to_page", "moves", "sessions", share, "mean_seconds"
    )


def common_paths(click_events: DataFrame, count: int = 50) -> DataFrame:
    """Return the top `count` three-page paths by session count, ignoring page reloads."""
    paths = (
        per_key(click_events, "session_id", _count_session_paths)
        .groupBy("page_1", "page_2", "page_3")
        .agg(F.count("*").alias("sessions"), F.sum("count").alias("occurrences"))
    )
    top_paths = top_rows(paths, count, desc("sessions"), "page_1", "page_2", "page_3")
    return scale_shuffle_partitions(top_paths, click_events)


def daily_top_pages(click_events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` pages by clicks per UTC day, with distinct users and click share."""
    pages = materialize(
        distinct_clicks(click_events, "page", "event_time")
        .groupBy(utc_day("event_time").alias("day"), "page")
        .agg(
            F.count("*").alias("click_count"), count_distinct("user_id").alias("users")
        )
    )
    totals = pages.groupBy("day").agg(F.sum("click_count").alias("day_clicks"))
    # Spark applies the row_number limit before the shuffle, so no task receives a full day's pages.
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc("click_count"), "page")
    )
    top_pages = pages.withColumn("place", rank).filter(col("place") <= count)
    share = (col("click_count") / col("day_clicks")).alias("click_share")
    return top_pages.join(totals, "day").select(
        "day", "place", "page", "click_count", "users", share
    )


def search_outcomes(click_events: DataFrame) -> DataFrame:
    """Compute search volume, product click-through rate and session exits per search term."""
    return (
        per_key(click_events, "session_id", _aggregate_session_searches)
        .groupBy("term")
        .agg(
            F.sum("searches").alias("searches"),
            F.count("*").alias("sessions"),
            F.sum("product_clicks").alias("product_clicks"),
            F.sum("exits").alias("exits"),
        )
        .withColumn("click_through_rate", col("product_clicks") / col("searches"))
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page-to-page transition metrics from the bronze click events."""
    return transitions(Export(spark, data_dir).click_events())


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 three-page paths by session count."""
    return common_paths(Export(spark, data_dir).click_events())


def top_pages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited pages per day."""
    return daily_top_pages(Export(spark, data_dir).click_events())


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search volume, click-through rate and exits per search term."""
    return search_outcomes(Export(spark, data_dir).click_events())


def _aggregate_session_transitions(click_events: DataFrame, is_busy: bool) -> DataFrame:
    page_pair = col("before.page").alias("from_page"), col("page").alias("to_page")
    dwell_seconds = seconds_between("before.event_time", "event_time")
    return (
        filter_not_null(page_steps(click_events, is_busy), "before")
        .groupBy("session_id", *page_pair)
        .agg(F.count("*").alias("moves"), F.sum(dwell_seconds).alias("seconds"))
    )


def _count_session_paths(click_events: DataFrame, is_busy: bool) -> DataFrame:
    page_changes = (
        page_steps(click_events, is_busy)
        .filter(col("before.page") != col("page"))
        .select(
            "session_id", "event_time", "page", col("before.page").alias("came_from")
        )
    )
    previous_step = lag_struct("came_from")
    lagged = with_time_ordered_window_columns(
        page_changes, "session_id", CLICK_SORT_COLUMNS, is_busy, earlier=previous_step
    )
    path_columns = [
        "earlier.came_from AS page_1",
        "came_from AS page_2",
        "page AS page_3",
    ]
    paths = filter_not_null(lagged, "earlier").selectExpr("session_id", *path_columns)
    return paths.groupBy(*paths.columns).count()


def _aggregate_session_searches(click_events: DataFrame, is_busy: bool) -> DataFrame:
    sort_columns = (*CLICK_SORT_COLUMNS, "event_type")
    clicks = distinct_clicks(click_events, "event_time").select(
        "session_id", *sort_columns
    )
    searches = (
        with_time_ordered_window_columns(
            clicks, "session_id", sort_columns, is_busy, after=lead_struct("event_type")
        )
        .filter(col("event_type") == "search")
        .withColumn("term", search_term("page"))
    )
    return (
        filter_not_null(searches, "term")
        .groupBy("session_id", "term")
        .agg(
            F.count("*").alias("searches"),
            count_if(col("after.event_type") == "product_click").alias(
                "product_clicks"
            ),
            count_if(col("after").isNull()).alias("exits"),
        )
    )

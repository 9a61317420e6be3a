"""Streaming click jobs: sliding-window traffic counts and per-user sessionization."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    some,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopstrata.functions.times import (
    HOUR,
    MINUTE,
    shift_timestamp,
    time_bucket_start,
    time_bucket,
)
from shopstrata.operators.messages import valid_events
from shopstrata.operators.rows import earliest, filter_not_null, union_by_name
from shopstrata.operators.visits import (
    INACTIVITY_TIMEOUT,
    build_click_spans,
    sessionize_spans,
)
from shopstrata.schemas import CLICKS, TableSpec
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import staged
from shopstrata.sources.topics import Topic
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.runner import (
    Batch,
    first_seen,
    make_staged_writer,
    require_empty_at_first_start,
    start_foreach_batch,
)

TRAFFIC_WINDOWS = TableSpec(
    "gold.traffic_windows",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "event_type": "string",
        "click_count": "bigint",
        "users": "bigint",
    },
    key=("window_start", "event_type"),
    by_day="window_start",
)
USER_VISITS = TableSpec(
    "gold.user_visits",
    {
        "user_id": "string",
        "visit_start": "timestamp",
        "visit_end": "timestamp",
        "click_count": "bigint",
        "checkouts": "bigint",
    },
    key=("user_id", "visit_start"),
    by_day="visit_start",
)


@dataclass(frozen=True)
class SlidingWindows:
    """Exact click and distinct user counts over windows of `length` that start every `slide`.

    Streaming does not support distinct aggregations, so each click is expanded into "sightings":
    one click row plus one user-presence row per window. These are deduplicated and then counted.
    """

    length: timedelta = HOUR
    slide: timedelta = 15 * MINUTE

    def sightings(self, click_events: DataFrame) -> DataFrame:
        """Explode each click with a user and event time into a `click` row and its `window` rows."""
        click = struct("session_id", "page", "timestamp", "event_time")
        window = explode(array_append(self._numbers("event_time"), None)).alias(
            "window"
        )
        return (
            filter_not_null(click_events, "user_id", "event_time")
            .select("*", window)
            .withColumn("click", when(col("window").isNull(), click))
            .select("user_id", "event_type", "window", "click")
        )

    def counts(self, deduplicated_df: DataFrame) -> DataFrame:
        """Aggregate distinct sightings into click and user count deltas per window and event type."""
        window_indices = coalesce(self._numbers("click.event_time"), array("window"))
        return (
            deduplicated_df.withColumn("window", explode(window_indices))
            .groupBy(
                time_bucket_start(col("window"), self.slide).alias("window_start"),
                "event_type",
            )
            .agg(
                count("click").alias("click_count"),
                count_if(col("click").isNull()).alias("users"),
            )
            .withColumn("window_end", shift_timestamp("window_start", self.length))
        )

    def _numbers(self, time_column: str) -> Column:
        """Return the indices of the windows that contain the timestamp."""
        last_ended_index = time_bucket(
            shift_timestamp(time_column, -self.length), self.slide
        )
        return array_remove(
            sequence(last_ended_index, time_bucket(time_column, self.slide)),
            last_ended_index,
        )


def compute_visit_upserts(
    stored_visits: DataFrame, new_clicks: DataFrame, pause: timedelta
) -> DataFrame:
    """Return upserts for new or extended visits, and tombstones for visits merged into another."""
    new_spans = build_click_spans(
        new_clicks,
        pause,
        count("*").alias("click_count"),
        count_if(col("event_type") == "checkout").alias("checkouts"),
    ).withColumn("is_new", lit(True))
    column_renames = {"visit_start": "span_start", "visit_end": "span_end"}
    stored_spans = stored_visits.withColumnsRenamed(column_renames).withColumn(
        "is_new", lit(False)
    )
    spans = sessionize_spans(union_by_name([stored_spans, new_spans]), pause)

    updated_visits = (
        spans.groupBy("user_id", "visit_start")
        .agg(
            F.max("span_end").alias("visit_end"),
            F.sum("click_count").alias("click_count"),
            F.sum("checkouts").alias("checkouts"),
            some("is_new").alias("has_new_clicks"),
        )
        .filter("has_new_clicks")
        .select(*USER_VISITS.columns, lit(False).alias("is_deleted"))
    )
    tombstones = spans.filter("NOT is_new AND span_start > visit_start").select(
        "user_id",
        col("span_start").alias("visit_start"),
        col("span_end").alias("visit_end"),
        lit(True).alias("is_deleted"),
    )
    return union_by_name([updated_visits, tombstones])


def start_traffic_windows(
    warehouse: Warehouse,
    clicks: Topic,
    every: str | None = None,
    windows: SlidingWindows = SlidingWindows(),
) -> StreamingQuery:
    """Add each micro-batch's new clicks and users to the stored window totals."""
    stream_name = "traffic_windows"
    table = warehouse.table(TRAFFIC_WINDOWS)
    require_empty_at_first_start(warehouse, stream_name, table)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with staged(windows.counts(batch_df), warehouse.spark) as deltas:
            totals = (
                union_by_name(
                    [deltas, table.lookup(deltas.select(*TRAFFIC_WINDOWS.key))]
                )
                .groupBy(*TRAFFIC_WINDOWS.key, "window_end")
                .agg(
                    F.sum("click_count").alias("click_count"),
                    F.sum("users").alias("users"),
                )
            )
            table.upsert(totals, batch.label)

    deduplicated_df = first_seen(
        windows.sightings(valid_events(clicks.stream(), CLICKS))
    )
    return start_foreach_batch(
        warehouse, stream_name, deduplicated_df, write_batch, every, mode="update"
    )


def start_user_visits(
    warehouse: Warehouse,
    clicks: Topic,
    every: str | None = None,
    pause: timedelta = INACTIVITY_TIMEOUT,
) -> StreamingQuery:
    """Maintain one row per visit, including open visits, and merge visits linked by a late click.

    Spark's session windows emit a visit only after the watermark closes it, and drop late clicks.
    The state store is therefore used only for deduplication, and visits are merged in the table.
    """
    stream_name = "user_visits"
    table = warehouse.table(USER_VISITS)
    require_empty_at_first_start(warehouse, stream_name, table)

    def write_batch(new_clicks: DataFrame, batch: Batch) -> None:
        is_merge_candidate = col("visit_end") >= shift_timestamp(
            earliest(new_clicks, "event_time"), -pause
        )
        stored_visits = table.lookup(
            new_clicks.select("user_id").distinct(), where=is_merge_candidate
        )
        table.upsert(
            compute_visit_upserts(stored_visits, new_clicks, pause), batch.label
        )

    timestamped_clicks = filter_not_null(
        valid_events(clicks.stream(), CLICKS), "event_time"
    )
    deduplicated_df = first_seen(timestamped_clicks).select(
        "user_id", "event_type", "event_time"
    )
    writer = make_staged_writer(warehouse.spark, write_batch)
    return start_foreach_batch(
        warehouse, stream_name, deduplicated_df, writer, every, mode="update"
    )


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available clicks and return the dashboard's click and user counts per window."""
    warehouse = Warehouse.scratch(spark)
    start_traffic_windows(
        warehouse, Export(spark, data_dir).topic(CLICKS)
    ).awaitTermination()
    return warehouse.read(TRAFFIC_WINDOWS)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available clicks and return the user visits table."""
    warehouse = Warehouse.scratch(spark)
    start_user_visits(
        warehouse, Export(spark, data_dir).topic(CLICKS)
    ).awaitTermination()
    return warehouse.read(USER_VISITS)

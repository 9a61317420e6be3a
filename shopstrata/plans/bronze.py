"""Rebuild and backfill bronze tables by replaying a topic, and publish their rows to a topic."""

import logging
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    json_object_keys,
    lit,
)

from shopstrata.functions.times import utc_day
from shopstrata.operators.messages import (
    cast_key_value_to_string,
    decode,
    encode,
    valid_events,
)
from shopstrata.operators.rows import sum_by
from shopstrata.plans.refresh import APPEND_ONLY
from shopstrata.schemas import BRONZE_CLICKS, CLICKS, ORDERS, Feed
from shopstrata.sources.export import Export
from shopstrata.sources.partitioning import DAY, LOAD
from shopstrata.sources.scratch import materialize, scratch_folder
from shopstrata.sources.topics import FolderTopic, Topic
from shopstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild(warehouse: Warehouse, feed: Feed, topic: Topic) -> int:
    """Recreate a bronze table from all valid messages in its topic and return the row count."""
    table = warehouse.table(feed.bronze)
    table.replace(valid_events(topic.read(), feed), recreate=True)
    row_count = table.read().count()
    log.info("Rebuilt %s with %d rows", table.name, row_count)
    return row_count


def backfill_clicks(
    warehouse: Warehouse, topic: Topic, start_date: date, end_date: date
) -> None:
    """Overwrite the bronze clicks in an inclusive date range with the topic's valid messages.

    Days in the range with no messages are cleared. Files for other days are not read or written.
    """
    table = warehouse.table(BRONZE_CLICKS)
    stale_df = (
        table.stored_rows()
        .select(LOAD, DAY)
        .filter(col(DAY).between(start_date, end_date))
    )
    replayed_df = valid_events(topic.read(), CLICKS).filter(
        utc_day("event_time").between(start_date, end_date)
    )
    table.set_mark(APPEND_ONLY, False)
    table.rewrite(
        table.partitions_of(stale_df), replayed_df.withColumn(LOAD, lit(uuid4().hex))
    )
    log.info("Replaced the bronze clicks from %s to %s", start_date, end_date)


def publish(events: DataFrame, feed: Feed, topic: Topic) -> None:
    """Publish events with a non-null id to a topic as JSON messages keyed by that id."""
    topic.publish(encode(events, feed))


def rebuild_bronze_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire click topic and return the rebuilt bronze click table."""
    return _rebuild_bronze(spark, data_dir, CLICKS)


def rebuild_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire order topic and return the rebuilt bronze order table."""
    return _rebuild_bronze(spark, data_dir, ORDERS)


def bronze_clicks_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 5, 10),
    end_date: date = date(2026, 5, 12),
) -> DataFrame:
    """Backfill a copy of the bronze clicks and return daily row counts before and after."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(BRONZE_CLICKS)
    table.replace(export.click_events())
    counts_before = materialize(
        table.stored_rows().groupBy(DAY).agg(count("*").alias("rows_before"))
    )
    backfill_clicks(warehouse, export.topic(CLICKS), start_date, end_date)

    agg_exprs = [
        count("*").alias("rows_after"),
        count_distinct("user_id").alias("users_after"),
    ]
    daily_counts = sum_by(
        [counts_before, table.stored_rows().groupBy(DAY).agg(*agg_exprs)], DAY
    )
    return daily_counts.withColumn(
        "replaced", col(DAY).between(start_date, end_date).eqNullSafe(True)
    )


def publish_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze clicks and return each message with its decoded fields."""
    return _publish_and_read_back(Export(spark, data_dir).click_events(), CLICKS)


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze order events and return each message with its decoded fields."""
    messages = _publish_and_read_back(Export(spark, data_dir).order_events(), ORDERS)
    field_count = array_size(json_object_keys("value")).alias("field_count")
    return messages.select("key", "value", field_count, *ORDERS.fields)


def _rebuild_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    rebuild(warehouse, feed, Export(spark, data_dir).topic(feed))
    return warehouse.read(feed.bronze)


def _publish_and_read_back(events: DataFrame, feed: Feed) -> DataFrame:
    spark = events.sparkSession
    topic = FolderTopic(spark, scratch_folder(spark, feed.topic))
    publish(events, feed, topic)
    return cast_key_value_to_string(
        decode(topic.read(), feed, keep=["key", "value"])
    ).drop("event_time")

"""Topic and consumer health checks: lag, late events, schema drift and bronze reconciliation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    every,
    expr,
    floor,
    inline,
    lit,
    some,
    when,
)

from shopstrata.functions.json_values import (
    parse_json_members,
    blank_json_strings,
    json_type,
)
from shopstrata.functions.numbers import zero_if_null
from shopstrata.functions.times import seconds_between, utc_day
from shopstrata.operators.messages import decode, valid_events
from shopstrata.operators.ordered import with_window_columns, running_max
from shopstrata.operators.ranges import RangeAxis, sum_points_in_ranges
from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.schemas import CLICKS, FEEDS, ORDERS, Feed
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import materialize
from shopstrata.sources.topics import get_committed_offsets
from shopstrata.sources.warehouse import Warehouse

_PARTITION_KEYS = ["topic", "partition_id"]
# Offsets are unique within a partition, so no task sorts more than this many of its messages.
_OFFSETS_PER_CHUNK = 2**16
_JSON_TYPES = {"string": "string", "double": "number", "array<string>": "array"}
_RETRY_HORIZONS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def audit_batches(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Return consumed and rejected message counts and the commit time per topic and micro-batch.

    `messages` must have topic, partition_id, msg_offset and is_valid columns. Batch offset ranges
    may overlap.
    """
    offset_ranges = offsets.withColumnsRenamed(
        {"start_offset": "low", "end_offset": "high"}
    )
    points = messages.select(
        *_PARTITION_KEYS,
        col("msg_offset").alias("position"),
        lit(1).alias("rows_in"),
        (~col("is_valid")).cast("int").alias("rows_rejected"),
    )
    count_columns = ["rows_in", "rows_rejected"]
    offset_axis = RangeAxis(_PARTITION_KEYS, _OFFSETS_PER_CHUNK)
    range_counts = sum_points_in_ranges(
        offset_ranges, materialize(points), count_columns, offset_axis
    )
    commit_time = when(every(col("committed_at").isNotNull()), F.max("committed_at"))
    return range_counts.groupBy("topic", "batch_id").agg(
        commit_time.alias("committed_at"),
        *(F.sum(name).alias(name) for name in count_columns),
    )


def partition_lag(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the offset range, missing offset count and consumer lag per topic partition."""
    # Materialize so Spark knows the offsets table is small before it shuffles any messages.
    consumer_offsets = materialize(get_committed_offsets(offsets))
    committed_offsets = consumer_offsets.withColumnRenamed(
        "next_offset", "committed_offset"
    )
    is_unread = expr("committed_offset IS NULL OR msg_offset >= committed_offset")
    first_offset = F.min("msg_offset")
    next_offset = F.max("msg_offset") + 1
    return (
        messages.join(committed_offsets, _PARTITION_KEYS, "left")
        .groupBy(*_PARTITION_KEYS)
        .agg(
            count("*").alias("messages"),
            first_offset.alias("first_offset"),
            next_offset.alias("next_offset"),
            (next_offset - first_offset - count("*")).alias("missing_offsets"),
            F.max("committed_offset").alias("committed_offset"),
            count_if(is_unread).alias("unread"),
            F.min(when(is_unread, col("broker_time"))).alias("oldest_unread"),
        )
    )


def lateness(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return late and out-of-order event metrics per arrival day.

    Disorder is how far an event trails the maximum event time seen so far in its partition.
    """
    events = decode(messages, feed, keep=["partition_id", "msg_offset", "broker_time"])
    timestamped_events = filter_not_null(events, "event_time").drop(*feed.fields)
    events_with_max_time = with_window_columns(
        materialize(timestamped_events),
        ["partition_id"],
        ["msg_offset"],
        floor(col("msg_offset") / _OFFSETS_PER_CHUNK),
        latest_so_far=running_max("event_time"),
    )
    delay_seconds = seconds_between("event_time", "broker_time")
    disorder_seconds = seconds_between("event_time", "latest_so_far")
    return events_with_max_time.groupBy(utc_day("broker_time").alias("day")).agg(
        count("*").alias("messages"),
        count_if(delay_seconds > 60).alias("late_minute"),
        count_if(delay_seconds > 3600).alias("late_hour"),
        count_if(disorder_seconds > 0).alias("out_of_order"),
        F.max(disorder_seconds).alias("max_disorder_seconds"),
    )


def field_usage(messages: DataFrame, feed: Feed) -> DataFrame:
    """Profile top-level payload fields and JSON types, and check them against the feed schema."""
    payload_shapes = messages.groupBy(
        blank_json_strings(col("value")).alias("outline")
    ).agg(
        count("*").alias("messages"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    members = payload_shapes.select("*", inline(parse_json_members(col("outline"))))
    usage = members.groupBy(
        col("key").alias("field_name"), json_type(col("value")).alias("json_type")
    ).agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    expected_field_types = [
        array(lit(name), lit(allowed_type))
        for name, sql_type in feed.fields.items()
        for allowed_type in (_JSON_TYPES[sql_type], "null")
    ]
    return usage.withColumn(
        "expected", array("field_name", "json_type").isin(*expected_field_types)
    )


def retry_delays(messages: DataFrame, feed: Feed) -> DataFrame:
    """Bucket duplicated events by the delay between their first and last delivery.

    This shows how many duplicates a consumer would miss with a given deduplication window.
    """
    duplicates = (
        valid_events(messages, feed, keep=["broker_time"])
        .groupBy(*feed.fields)
        .agg(
            (count("*") - 1).alias("retries"),
            seconds_between(F.min("broker_time"), F.max("broker_time")).alias(
                "seconds"
            ),
        )
        .filter(col("retries") > 0)
    )
    horizons = [
        when(col("seconds") <= limit, name) for name, limit in _RETRY_HORIZONS.items()
    ]
    return duplicates.groupBy(coalesce(*horizons, lit("longer")).alias("horizon")).agg(
        count("*").alias("events"),
        F.sum("retries").alias("retries"),
        F.max("seconds").alias("max_seconds"),
    )


def key_usage(messages: DataFrame, feed: Feed) -> DataFrame:
    """Measure how consistently valid messages are keyed by their ID, which ordering depends on.

    A broker only guarantees ordering within a partition, so `split_ids` have no reliable order.
    """
    is_key_mismatch = col("key") != col(feed.id_field).cast("binary")
    id_stats = (
        valid_events(messages, feed, keep=["key", "partition_id"])
        .groupBy(feed.id_field)
        .agg(
            count("*").alias("messages"),
            count_if(col("key").isNull()).alias("without_key"),
            count_if(is_key_mismatch).alias("wrong_key"),
            (F.min("partition_id") != F.max("partition_id")).alias("is_split"),
        )
    )
    return id_stats.agg(
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in ("messages", "without_key", "wrong_key")
        ),
        count("*").alias("ids"),
        count_if("is_split").alias("split_ids"),
        (F.max("messages") / F.sum("messages")).alias("largest_id_share"),
    )


def reconcile(messages: DataFrame, bronze_events: DataFrame, feed: Feed) -> DataFrame:
    """Count distinct valid events per UTC day found in the topic only, bronze only, or both."""
    sources = [
        valid_events(messages, feed).withColumn("from_topic", lit(True)),
        filter_not_null(bronze_events, feed.id_field).withColumn(
            "from_topic", lit(False)
        ),
    ]
    from_topic = col("from_topic")
    events = (
        union_by_name(sources)
        .groupBy(utc_day("event_time").alias("day"), *feed.fields)
        .agg(some(from_topic).alias("in_topic"), some(~from_topic).alias("in_bronze"))
    )
    daily_counts = events.groupBy("day").agg(
        count_if(col("in_topic") & col("in_bronze")).alias("in_both"),
        count_if(~col("in_bronze")).alias("only_in_topic"),
        count_if(~col("in_topic")).alias("only_in_bronze"),
    )
    return daily_counts.select(lit(feed.name).alias("feed"), "*")


def ingest_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return an audit of the export's consumer, one row per topic and micro-batch."""

    def with_validity(messages: DataFrame, feed: Feed) -> DataFrame:
        offset_columns = ["partition_id", "msg_offset"]
        is_valid = col(feed.id_field).isNotNull().alias("is_valid")
        return decode(messages, feed, keep=offset_columns).select(
            *offset_columns, is_valid
        )

    export = Export(spark, data_dir)
    audit = audit_batches(
        export.consumer_offsets(), _transform_each_topic(export, with_validity)
    )
    return Warehouse.scratch(spark).save("quality.reader_batches", audit)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag for each partition of both exported topics."""
    export = Export(spark, data_dir)
    return partition_lag(
        export.consumer_offsets(), _transform_each_topic(export, lambda df, feed: df)
    )


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order events per topic and day to help choose watermark delays."""
    return _transform_each_topic(Export(spark, data_dir), lateness)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields that producers write to both topics with the declared schemas."""
    return _transform_each_topic(Export(spark, data_dir), field_usage)


def retry_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay between original messages and producer retries in both topics."""
    return _transform_each_topic(Export(spark, data_dir), retry_delays)


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or mismatched message keys and IDs that span partitions in both topics."""
    return _transform_each_topic(Export(spark, data_dir), key_usage)


def topic_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per day that rebuilding bronze from the topics would add or drop."""
    export = Export(spark, data_dir)
    bronze = ((CLICKS, export.click_events()), (ORDERS, export.order_events()))
    return union_by_name(
        [reconcile(export.topic(feed).read(), events, feed) for feed, events in bronze]
    )


def _transform_each_topic(
    export: Export, transform: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Apply `transform` to each topic's messages, add a `topic` column and union the results."""
    return union_by_name(
        [
            transform(export.topic(feed).read(), feed).select(
                lit(feed.topic).alias("topic"), "*"
            )
            for feed in FEEDS
        ]
    )

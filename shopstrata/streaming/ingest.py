"""Ingest topics into bronze tables, with or without validation, and tail their raw messages."""

import logging
import sys
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopstrata.operators.messages import cast_key_value_to_string, decode, validate
from shopstrata.operators.rows import union_by_name
from shopstrata.schemas import CLICKS, OFFSET_COLUMNS, ORDERS, Feed, TableSpec
from shopstrata.session import run_concurrently
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import scratch_folder, staged
from shopstrata.sources.topics import StartingOffsets, Topic, get_committed_offsets
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.runner import (
    Batch,
    make_staged_writer,
    start_foreach_batch,
    start_query,
)

log = logging.getLogger(__name__)

# Approximate number of bytes that the console tail fetches to the driver at a time.
PAGE_BYTES = 8 * 2**20

_POSITION_COLUMNS = {"partition_id": "bigint", "msg_offset": "bigint"}
DEAD_LETTERS = TableSpec(
    "bronze.dead_letters",
    {
        "topic": "string",
        **_POSITION_COLUMNS,
        "key": "binary",
        "value": "binary",
        "reason": "string",
    },
)
INGEST_AUDIT = TableSpec(
    "bronze.ingest_audit",
    {
        "topic": "string",
        "batch_id": "bigint",
        "committed_at": "timestamp",
        "rows_in": "bigint",
        "rows_rejected": "bigint",
    },
)


def resumed_tables(feed: Feed) -> tuple[TableSpec, TableSpec]:
    """Return the table specs for a resumed consumer's events and offset ranges."""
    events_spec = TableSpec(
        f"bronze.resumed_{feed.name}", {**_POSITION_COLUMNS, **feed.bronze.columns}
    )
    return events_spec, TableSpec(f"{events_spec.name}_offsets", OFFSET_COLUMNS)


def start_ingest(
    warehouse: Warehouse,
    feed: Feed,
    topic: Topic,
    start: StartingOffsets = "earliest",
    every: str | None = None,
) -> StreamingQuery:
    """Append one bronze row per message. A malformed message is written as a row of nulls."""
    table = warehouse.table(feed.bronze)

    def write_batch(events: DataFrame, batch: Batch) -> None:
        row_count = table.rows_of(table.append(events, batch.label)).count()
        log.info("Batch %d landed %d rows in %s", batch.id, row_count, table.name)

    name = f"ingest_{feed.name}"
    messages = topic.stream_from(start, warehouse.checkpoint_folder(name))
    return start_foreach_batch(
        warehouse, name, decode(messages, feed), write_batch, every
    )


def start_validated_ingest(
    warehouse: Warehouse, clicks: Topic, orders: Topic, every: str | None = None
) -> StreamingQuery:
    """Append valid messages to bronze and the rest to the dead-letter table, and audit each batch.

    Both topics share one query, so the dead-letter and audit tables have a single writer.
    """
    is_valid = col("reason").isNull()
    audit_table = warehouse.table(INGEST_AUDIT)
    routes = {
        warehouse.table(CLICKS.bronze): is_valid & (col("topic") == CLICKS.topic),
        warehouse.table(ORDERS.bronze): is_valid & (col("topic") == ORDERS.topic),
        warehouse.table(DEAD_LETTERS): ~is_valid,
    }

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        append_tasks = [
            partial(table.append, batch_df.filter(condition), batch.label)
            for table, condition in routes.items()
        ]
        run_concurrently(warehouse.spark, *append_tasks)
        counts = batch_df.groupBy("topic").agg(
            count("*").alias("rows_in"), count("reason").alias("rows_rejected")
        )
        audit_table.append(_with_batch_metadata(counts, batch), batch.label)

    validated_df = union_by_name(
        [
            _validate_topic_messages(clicks.stream(), CLICKS),
            _validate_topic_messages(orders.stream(), ORDERS),
        ]
    )
    # Partition the staged data by destination: rows are read once and the audit reads only footers.
    writer = make_staged_writer(warehouse.spark, write_batch, "topic", "reason")
    return start_foreach_batch(
        warehouse, "validated_ingest", validated_df, writer, every
    )


def start_resumed_ingest(
    warehouse: Warehouse,
    feed: Feed,
    topic: Topic,
    offsets: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Resume ingestion from the micro-batch offset ranges of a stopped consumer.

    Each partition resumes after its last committed batch, so an uncommitted batch is reprocessed.
    New ranges are stored in the same format, so this consumer can recover from a lost checkpoint.
    """
    events_table, offsets_table = map(warehouse.table, resumed_tables(feed))

    def write_batch(events: DataFrame, batch: Batch) -> None:
        offset_ranges = (
            events_table.rows_of(events_table.append(events, batch.label))
            .groupBy(lit(feed.topic).alias("topic"), "partition_id")
            .agg(
                F.min("msg_offset").alias("start_offset"),
                (F.max("msg_offset") + 1).alias("end_offset"),
            )
        )
        offsets_table.append(_with_batch_metadata(offset_ranges, batch), batch.label)

    name = f"resumed_{feed.name}"
    all_offsets = union_by_name([offsets, offsets_table.read()]).filter(
        col("topic") == feed.topic
    )
    checkpoint = warehouse.checkpoint_folder(name)
    messages = topic.stream_from_positions(
        get_committed_offsets(all_offsets), checkpoint
    )
    return start_foreach_batch(
        warehouse,
        name,
        decode(messages, feed, keep=[*_POSITION_COLUMNS]),
        write_batch,
        every,
    )


def start_tail(
    topic: Topic,
    checkpoint: str,
    sink: str = "console",
    sink_options: Mapping[str, str] | None = None,
    start: StartingOffsets = "earliest",
    every: str | None = None,
) -> StreamingQuery:
    """Stream each message's key and value as strings to the console or any other Spark sink."""
    text_df = cast_key_value_to_string(topic.stream_from(start, checkpoint)).select(
        "key", "value"
    )
    writer = text_df.writeStream.outputMode("append").options(**(sink_options or {}))
    # Spark's built-in console sink would collect the whole batch and show only its first rows.
    writer = (
        writer.foreachBatch(_print_batch) if sink == "console" else writer.format(sink)
    )
    return start_query(topic.spark, writer, checkpoint, every)


def ingest_clicks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available click messages into a new bronze table and return its rows."""
    return _run_ingest(spark, data_dir, CLICKS)


def ingest_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available order messages into a new bronze table and return its rows."""
    return _run_ingest(spark, data_dir, ORDERS)


def dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validated ingest of both topics and return the rejected messages with their reasons."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    start_validated_ingest(
        warehouse, export.topic(CLICKS), export.topic(ORDERS)
    ).awaitTermination()
    return warehouse.read(DEAD_LETTERS)


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order events ingested after resuming from the export's consumer offsets."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    offsets = export.consumer_offsets()
    start_resumed_ingest(
        warehouse, ORDERS, export.topic(ORDERS), offsets
    ).awaitTermination()
    events_spec, _ = resumed_tables(ORDERS)
    return warehouse.read(events_spec)


def topic_tail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the click topic from the earliest offset and return the output."""
    folder = scratch_folder(spark, "tail")
    topic = Export(spark, data_dir).topic(CLICKS)
    output_dir = f"{folder}/shown"
    start_tail(
        topic, f"{folder}/checkpoint", "parquet", {"path": output_dir}
    ).awaitTermination()
    return spark.read.schema("key string, value string").parquet(output_dir)


def _run_ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    start_ingest(
        warehouse, feed, Export(spark, data_dir).topic(feed)
    ).awaitTermination()
    return warehouse.read(feed.bronze)


def _validate_topic_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Validate messages and add the topic name. Only rejected messages keep their raw bytes."""
    raw_columns = {
        name: when(col("reason").isNotNull(), col(name)) for name in ("key", "value")
    }
    validated_df = validate(messages, feed, keep=[*_POSITION_COLUMNS, *raw_columns])
    return validated_df.withColumns({**raw_columns, "topic": lit(feed.topic)})


def _with_batch_metadata(rows: DataFrame, batch: Batch) -> DataFrame:
    return rows.withColumns(
        {"batch_id": lit(batch.id), "committed_at": current_timestamp()}
    )


def _print_batch(messages: DataFrame, batch_id: int) -> None:
    """Print each message as a JSON line, fetching about `PAGE_BYTES` to the driver at a time."""
    json_line = to_json(struct("key", "value"), {"ignoreNullFields": "false"}).alias(
        "line"
    )
    with staged(messages.select(json_line)) as lines:
        message_count, total_bytes = lines.agg(
            count("*"), F.sum(octet_length("line"))
        ).first()
        log.info("Batch %d has %d messages", batch_id, message_count)
        for row in lines.repartition(
            1 + (total_bytes or 0) // PAGE_BYTES
        ).toLocalIterator():
            print(row.line)
    sys.stdout.flush()

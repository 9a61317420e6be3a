"""Triage dead letters and recover valid messages that were sent to the wrong topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, length, lit

from shopstrata.functions.json_values import parse_json_object
from shopstrata.functions.numbers import zero_if_null
from shopstrata.operators.messages import valid_events
from shopstrata.operators.rows import semi_join, union_by_name, anti_join
from shopstrata.schemas import CLICKS, FEEDS, ORDERS, Feed, TableSpec
from shopstrata.sources.export import Export
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.ingest import DEAD_LETTERS, start_validated_ingest

log = logging.getLogger(__name__)

_MESSAGE_ID_COLUMNS = {
    "topic": "string",
    "partition_id": "bigint",
    "msg_offset": "bigint",
}
# Its load IDs identify recovery batches, so unlike other tables it must never be compacted.
RECOVERED_MESSAGES = TableSpec(
    "bronze.recovered_messages",
    {
        **_MESSAGE_ID_COLUMNS,
        "landed_in": "string",
        "event_id": "string",
        "event_time": "timestamp",
    },
)


def triage_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Summarize dead letters by topic and reason, including how many another feed would accept."""
    event_ids = [
        parse_json_object(col("value"), feed.fields)[feed.id_field] for feed in FEEDS
    ]
    return dead_letters.groupBy("topic", "reason").agg(
        count("*").alias("messages"),
        zero_if_null(F.sum(length("value"))).alias("size_bytes"),
        count_distinct("partition_id").alias("partitions"),
        count(coalesce(*event_ids)).alias("recoverable"),
    )


def find_misrouted_events(dead_letters: DataFrame, feed: Feed) -> DataFrame:
    """Return valid `feed` events rejected by another topic's consumer, with their message IDs."""
    candidates = dead_letters.filter(
        (col("reason") == "missing_key") & (col("topic") != feed.topic)
    )
    return valid_events(candidates, feed, keep=[*_MESSAGE_ID_COLUMNS]).withColumns(
        {"landed_in": lit(feed.bronze.name), "event_id": col(feed.id_field)}
    )


def recover_misrouted(warehouse: Warehouse) -> int:
    """Append misrouted messages to the correct bronze table and return the number recovered.

    Message IDs are recorded first as a single load, then the messages are appended under that
    load's ID. The next run completes an interrupted one, even if new data has arrived since.
    """
    dead_letters = warehouse.read(DEAD_LETTERS)
    recovery_table = warehouse.table(RECOVERED_MESSAGES)
    pending = anti_join(
        dead_letters, recovery_table.read().select(*_MESSAGE_ID_COLUMNS)
    )
    recovery_table.append(
        union_by_name([find_misrouted_events(pending, feed) for feed in FEEDS])
    )

    recovered_count = 0
    for load_id in recovery_table.loads():
        if not recovery_table.has_mark(f"landed-{load_id}"):
            message_ids = recovery_table.rows_of(load_id).select(*_MESSAGE_ID_COLUMNS)
            for feed in FEEDS:
                events = find_misrouted_events(
                    semi_join(dead_letters, message_ids), feed
                )
                warehouse.table(feed.bronze).append(events, f"recovery-{load_id}")
            recovered_count += message_ids.count()
            recovery_table.set_mark(f"landed-{load_id}")
    log.info("Recovered %d misrouted messages", recovered_count)
    return recovered_count


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validated ingest and report rejection reasons and recoverable message counts."""
    return triage_dead_letters(
        _run_validated_ingest(spark, data_dir).read(DEAD_LETTERS)
    )


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validated ingest, recover misrouted messages to bronze and return the recovery log."""
    warehouse = _run_validated_ingest(spark, data_dir)
    recover_misrouted(warehouse)
    return warehouse.read(RECOVERED_MESSAGES)


def _run_validated_ingest(spark: SparkSession, data_dir: str) -> Warehouse:
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    start_validated_ingest(
        warehouse, export.topic(CLICKS), export.topic(ORDERS)
    ).awaitTermination()
    return warehouse

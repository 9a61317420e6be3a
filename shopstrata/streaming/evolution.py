"""Evolve a populated bronze table's schema with fields from newer producers and keep ingesting."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shopstrata.operators.messages import valid_events
from shopstrata.schemas import CLICKS, Columns, Feed
from shopstrata.sources.export import Export
from shopstrata.sources.topics import Topic
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.runner import make_table_writer, start_foreach_batch

NEWER_CLICK_FIELDS = {
    "schema_version": "bigint",
    "retry": "boolean",
    "client": "struct<kind:string,build:bigint>",
}


def add_fields(warehouse: Warehouse, feed: Feed, fields: Columns) -> Feed:
    """Add a bronze table column for each top-level JSON field that does not have one yet.

    Existing rows are not rewritten, and a field that conflicts with its column's type is rejected.
    Returns the feed updated with all of the table's current fields.
    """
    table = warehouse.table(feed.bronze)
    table.widen({**table.columns, **fields})
    added = {
        name: dtype
        for name, dtype in table.columns.items()
        if name not in feed.bronze.columns
    }
    return replace(feed, fields={**feed.fields, **added})


def start_evolved_ingest(
    warehouse: Warehouse,
    feed: Feed,
    topic: Topic,
    fields: Columns,
    every: str | None = None,
) -> StreamingQuery:
    """Add `fields` to the bronze table and append valid messages using the evolved schema.

    The stream shares the standard ingest's checkpoint, so it resumes where that one stopped. A
    missing or mistyped field becomes null without affecting the other fields.
    """
    name = f"ingest_{feed.name}"
    evolved_feed = add_fields(warehouse, feed, fields)
    events = valid_events(
        topic.stream_from("earliest", warehouse.checkpoint_folder(name)), evolved_feed
    )
    return start_foreach_batch(
        warehouse, name, events, make_table_writer(warehouse.table(feed.bronze)), every
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze clicks after adding the newer producers' fields and ingesting the topic."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(CLICKS.bronze)
    table.replace(export.click_events())
    query = start_evolved_ingest(
        warehouse, CLICKS, export.topic(CLICKS), NEWER_CLICK_FIELDS
    )
    query.awaitTermination()
    client_columns = {
        f"client_{name}": col("client")[name] for name in ("kind", "build")
    }
    return table.read().withColumns(client_columns).drop("client")

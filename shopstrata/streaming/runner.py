"""Start checkpointed streaming queries with exactly-once table writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstrata.session import partition_per_core_defaults, temporary_defaults
from shopstrata.sources.scratch import staged
from shopstrata.sources.tables import Table
from shopstrata.sources.topics import has_started
from shopstrata.sources.warehouse import Warehouse

# There is no watermark to evict state, so store it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Batch:
    """Micro-batch identifiers. `label` is an idempotency key that is stable across replays."""

    id: int
    label: str


BatchWriter = Callable[[DataFrame, Batch], None]


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. "30 seconds"), or availableNow if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with temporary_defaults(
        spark, _STATE_DEFAULTS | partition_per_core_defaults(spark)
    ):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch` per micro-batch, using the warehouse checkpoint for `stream_name`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so add the query ID to keep labels unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(
            batch_df, Batch(batch_id, f"{query_id.replace('-', '')}-{batch_id}")
        )

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start_query(
        warehouse.spark, writer, warehouse.checkpoint_folder(stream_name), every
    )


def make_table_writer(table: Table) -> BatchWriter:
    """Return a batch writer that upserts if the table has a key and appends otherwise."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.has_landed(batch.label):
            # The batch is already written, but Spark commits state only if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        elif table.spec.key:
            table.upsert(batch_df, batch.label)
        else:
            table.append(batch_df, batch.label)

    return write_batch


def make_staged_writer(
    spark: SparkSession, write_batch: BatchWriter, *partition_columns: str
) -> BatchWriter:
    """Wrap `write_batch` to stage each batch first, for writers that read it more than once.

    The topic is then read and parsed only once. The staged copy belongs to `spark` rather than
    the stream's own session, so its joins use adaptive query execution and accurate size statistics.
    """

    def write_staged(batch_df: DataFrame, batch: Batch) -> None:
        with staged(batch_df, spark, partition_columns) as staged_df:
            write_batch(staged_df, batch)

    return write_staged


def first_seen(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row when it first arrives. Requires update mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. In a stream, `current_timestamp` is the micro-batch timestamp, so a
    row is new if and only if its minimum and maximum seen_at are equal.
    """
    return (
        stream_df.withColumn("seen_at", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def require_empty_at_first_start(
    warehouse: Warehouse, stream_name: str, table: Table
) -> None:
    """Raise ValueError if the stream has no checkpoint but its target table already has rows.

    Those rows would be missing from the stream's state, so it would duplicate or overwrite them.
    """
    if table.partitions() and not has_started(
        warehouse.spark, warehouse.checkpoint_folder(stream_name)
    ):
        raise ValueError(
            f"The stream {stream_name} has no checkpoint, but {table.name} was written to."
        )

"""Topics backed by a Kafka cluster or a directory of Parquet files.

Both expose the same message schema, so jobs are independent of the backend.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from shopstrata.schemas import MESSAGE_COLUMNS, to_ddl
from shopstrata.sources import files

StartingOffsets = Literal["earliest", "latest"]
_IDS_PER_TASK = 2**33
_POSITION_COLUMNS = {"partition_id": "bigint", "next_offset": "bigint"}


@dataclass(frozen=True)
class Topic(ABC):
    """A message log with the `MESSAGE_COLUMNS` schema."""

    spark: SparkSession

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all retained messages as a bounded batch."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream from the earliest retained message."""

    @abstractmethod
    def stream_from(self, start: StartingOffsets, checkpoint: str) -> DataFrame:
        """Stream from `start`, or resume from `checkpoint` if the stream has run before."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Publish rows with binary key and value columns."""

    def stream_from_positions(
        self, offsets: DataFrame | None, checkpoint: str
    ) -> DataFrame:
        """Stream from each partition_id's next_offset; unlisted partitions are read in full.

        The offsets are saved in `checkpoint` when the stream first starts. Restarts reuse the
        saved offsets, so they cannot skip messages that arrived in the meantime.
        """
        offsets_dir = f"{checkpoint}/start_positions"
        attempts = [
            f"{offsets_dir}/{name}" for name in files.children(self.spark, offsets_dir)
        ]
        completed = (
            path for path in attempts if files.exists(self.spark, f"{path}/_SUCCESS")
        )
        offsets_path = next(completed, None)
        if offsets_path is None:
            if offsets is None or has_started(self.spark, checkpoint):
                return self.stream()
            offsets_path = f"{offsets_dir}/{uuid4().hex}"
            files.write_parquet(offsets.select(*_POSITION_COLUMNS), offsets_path)
        start_offsets = files.read_parquet(
            self.spark, to_ddl(_POSITION_COLUMNS), offsets_path
        )
        return (
            self.stream()
            .join(start_offsets, "partition_id", "left")
            .filter("next_offset IS NULL OR msg_offset >= next_offset")
            .select(*MESSAGE_COLUMNS)
        )


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by a Parquet file or a growing directory of them instead of a broker.

    Each micro-batch reads about `batch_bytes` of files, which also bounds the number of rows per
    key that a stateful task processes at once.
    """

    path: str
    batch_bytes: int = 4 * 2**30

    def read(self) -> DataFrame:
        return files.read_parquet(self.spark, to_ddl(MESSAGE_COLUMNS), self.path)

    def stream(self) -> DataFrame:
        pattern = files.glob_escape(files.qualify_path(self.spark, self.path))
        if files.is_file(self.spark, self.path):
            # The file source rejects a single file path, but accepts a glob that matches one file.
            parent, _, name = pattern.rpartition("/")
            pattern = f"{parent}/{{{name}}}"
        return (
            self.spark.readStream.schema(to_ddl(MESSAGE_COLUMNS))
            .option("maxBytesPerTrigger", self.batch_bytes)
            # By default, files a week older than the newest one would be ignored.
            .option("maxFileAge", "36500d")
            .parquet(pattern)
        )

    def stream_from(self, start: StartingOffsets, checkpoint: str) -> DataFrame:
        if start == "earliest":
            return self.stream_from_positions(None, checkpoint)
        next_offset = (F.max("msg_offset") + 1).alias("next_offset")
        return self.stream_from_positions(
            self.read().groupBy("partition_id").agg(next_offset), checkpoint
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages, one partition per task, continuing after the highest stored offset."""
        path_exists = files.exists(self.spark, self.path)
        base_offset = (
            self.read().agg(F.max("msg_offset") + 1).first()[0] if path_exists else None
        )
        metadata_columns = {
            "partition_id": spark_partition_id().cast("bigint"),
            "msg_offset": monotonically_increasing_id() % _IDS_PER_TASK
            + (base_offset or 0),
            "broker_time": current_timestamp(),
        }
        output_df = messages.withColumns(metadata_columns).select(*MESSAGE_COLUMNS)
        output_df.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    Each task reads at most `task_messages` messages, regardless of partition skew.
    `options`, such as authentication settings, are passed to the connector unchanged.
    """

    servers: str
    name: str
    batch_messages: int = 100_000_000
    task_messages: int = 1_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        options = self.reader_options(
            startingOffsets="earliest", endingOffsets="latest"
        )
        return from_kafka_records(self.spark.read.load(format="kafka", **options))

    def stream(self) -> DataFrame:
        return self._stream("earliest")

    def stream_from(self, start: StartingOffsets, checkpoint: str) -> DataFrame:
        return self._stream(start)

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select("key", "value").write.format("kafka")
        writer.options(topic=self.name, **self._connection()).save()

    def reader_options(self, **bounds: str | int) -> dict[str, str | int]:
        """Return the connector options for reading this topic within `bounds`."""
        base_options = {
            "subscribe": self.name,
            "maxRecordsPerPartition": self.task_messages,
        }
        return {**base_options, **bounds, **self._connection()}

    def _stream(self, start: StartingOffsets) -> DataFrame:
        bounds = {"startingOffsets": start, "maxOffsetsPerTrigger": self.batch_messages}
        records = self.spark.readStream.load(
            format="kafka", **self.reader_options(**bounds)
        )
        return from_kafka_records(records)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def open_topic(
    spark: SparkSession, address: str, batch_size: int | None = None
) -> Topic:
    """Open the topic at `kafka://host:port[,host:port]/name[?option=value&...]` or at a path.

    `batch_size` limits each micro-batch: in messages for Kafka, in bytes for a directory.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address, batch_size or FolderTopic.batch_bytes)
    url = urlsplit(address)
    name = url.path.removeprefix("/")
    options = dict(parse_qsl(url.query))
    if not url.netloc or not name:
        raise ValueError("Expected kafka://host:port/topic.")
    batch_messages = batch_size or KafkaTopic.batch_messages
    return KafkaTopic(spark, url.netloc, name, batch_messages, options=options)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        "key",
        "value",
        col("timestamp").alias("broker_time"),
    )


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether a stream has ever been started with this checkpoint directory."""
    return "metadata" in files.children(spark, checkpoint)


def get_committed_offsets(offsets: DataFrame) -> DataFrame:
    """Return the next_offset after a consumer's committed batches, per topic and partition_id."""
    return (
        offsets.filter(col("committed_at").isNotNull())
        .groupBy("topic", "partition_id")
        .agg(F.max("end_offset").alias("next_offset"))
    )

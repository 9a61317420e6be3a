"""Table partitioning schemes and their directory layout."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from shopstrata.functions.times import parse_date_prefix, utc_day
from shopstrata.schemas import Columns, TableSpec

LOAD, DAY, BUCKET = "load_id", "day", "bucket"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# With at most this many output files per task and per partition, a shuffle is not worth its cost.
_TOLERATED_FILES = 8


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme.

    Tables are partitioned by load ID (except keyed and result tables), then by day or hash bucket
    if specified. Bucket names such as `3of16` let the bucket count be read from a stored table.
    """

    spec: TableSpec
    buckets: int = 1
    is_within_load: bool = False

    @property
    def columns(self) -> Columns:
        """The partition columns, outermost first."""
        has_load_partitions = not (
            self.spec.key or self.spec.is_result or self.is_within_load
        )
        enabled = {
            LOAD: has_load_partitions,
            DAY: self.spec.by_day,
            BUCKET: self.spec.by_hash,
        }
        return {
            name: "date" if name == DAY else "string"
            for name in enabled
            if enabled[name]
        }

    @property
    def source(self) -> str | None:
        """The column from which the day or bucket is derived."""
        return self.spec.by_day or self.spec.by_hash

    def within_load(self) -> "Partitioning":
        """Return the partitioning scheme within a single load."""
        return replace(self, is_within_load=True)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the day or bucket partition column if `df` has the `source` column."""
        if self.source not in df.columns:
            return df
        sql_type = self.spec.columns[self.source]
        value = col(self.source).cast(sql_type)
        if self.spec.by_day:
            return df.withColumn(
                DAY,
                parse_date_prefix(value) if sql_type == "string" else utc_day(value),
            )
        bucket_id = pmod(xxhash64(value), lit(self.buckets))
        return df.withColumn(BUCKET, concat(bucket_id, lit(f"of{self.buckets}")))

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by day or bucket to write fewer files; Spark splits large partitions."""
        if not self.source:
            return df
        return self.assign(df).hint("rebalance", DAY if self.spec.by_day else BUCKET)

    def is_gathered(self, df: DataFrame) -> bool:
        """Return whether writing `df` without a shuffle would produce an acceptable file count.

        Only the `source` column is read.
        """
        if not self.source:
            return True
        partition = struct(DAY if self.spec.by_day else BUCKET).alias("part")
        output_files = (
            self.assign(df)
            .select(spark_partition_id().alias("task"), partition)
            .distinct()
        )
        max_files = _TOLERATED_FILES * (count_distinct("task") + count_distinct("part"))
        return output_files.agg(count("*") <= max_files).first()[0]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Sort each task's rows by the partition columns and `source` to improve data skipping."""
        if not self.source:
            return df
        return self.assign(df).sortWithinPartitions(*self.columns, self.source)

    def path(self) -> Column:
        """Build each row's directory, relative to the table root, from its partition columns."""
        segments = [
            concat(
                lit(f"{name}="),
                coalesce(col(name).cast("string"), lit(_NULL_PARTITION)),
            )
            for name in self.columns
        ]
        return concat_ws("/", *segments)

"""Partition rows into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose key hash starts with its `depth`-bit `prefix`. A bucket splits on the
next bit only when it exceeds the byte limit, so adding data only subdivides existing shards, and a
key's shard can be located from its hash without reading other shards.

The directory maps hash prefixes to buckets. It has multiple levels, each indexed by more bits but
covering only buckets that are still oversized, so one deep bucket doesn't double the whole
directory. Each level is a DataFrame aggregated from row sizes and is never collected to the driver.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    rpad,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from shopstrata.llm.tasks import broadcast_if_small, text_bytes, temp_column_name
from shopstrata.sources import files
from shopstrata.sources.scratch import materialize

HASH_BITS = 63
SHARD_BYTES = 256 * 2**20
# Extra bits in the first level beyond what uniform data would need; doubled at each later level.
_SPARE_BITS = 3


@dataclass(frozen=True)
class ShardDirectory:
    """Hash directory with one DataFrame per prefix length, mapping occupied slots to buckets.

    A bucket is a struct of `depth`, `prefix`, `bytes`, `rows` and `largest` (the maximum row size).
    """

    levels: dict[int, DataFrame]
    limit: int
    key_column: str
    text_column: str

    def buckets(self) -> DataFrame:
        """Return one row per bucket, including its `shard` name."""
        slots_df = reduce(DataFrame.union, self.levels.values())
        return slots_df.select(
            _shard_name(col("bucket")).alias("shard"), "bucket.*"
        ).distinct()

    def look_up(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add each row's bucket as `output_column`, or null if its key matches no occupied slot."""
        bucket_columns = []
        for bits, slots_df in self.levels.items():
            slot_column = temp_column_name()
            bucket_column = temp_column_name()
            lookup_df = broadcast_if_small(slots_df.toDF(slot_column, bucket_column))
            df = df.join(
                lookup_df,
                _hash_prefix(_hash_key(self.key_column), bits)
                == lookup_df[slot_column],
                "left",
            )
            df = df.drop(slot_column)
            bucket_columns.append(bucket_column)
        return df.withColumn(output_column, coalesce(*bucket_columns)).drop(
            *bucket_columns
        )


def build_directory(
    docs: DataFrame,
    limit: int = SHARD_BYTES,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> ShardDirectory:
    """Build a directory by splitting buckets until each fits in `limit` bytes or has one hash.

    A row's size is the UTF-8 length of its text plus one byte, so null and empty texts also count
    toward the limit. Null keys are hashed like any other key.
    """
    if limit < 1:
        raise ValueError("The byte limit must be positive.")
    sizes_df = docs.select(
        _hash_key(key_column).alias("hash"), _row_bytes(text_column).alias("size")
    )
    pending_df = materialize(sizes_df)
    levels = {}
    depth = 0
    max_bucket_bytes = pending_df.agg(F.sum("size")).first()[0] or 1
    while max_bucket_bytes:
        required_bits = max(0, ceil(log2(max_bucket_bytes / limit)))
        bits = min(HASH_BITS, depth + required_bits + (_SPARE_BITS << len(levels)))
        slots_df = materialize(_build_directory_level(pending_df, depth, bits, limit))
        levels[bits] = slots_df.filter(col("bucket").isNotNull()).select(
            "slot", "bucket"
        )
        oversized_df = slots_df.filter(col("bucket").isNull())
        max_bucket_bytes = oversized_df.agg(F.max("bytes")).first()[0]
        if max_bucket_bytes:
            same_slot = _hash_prefix(pending_df.hash, bits) == oversized_df.slot
            pending_df = materialize(
                pending_df.join(
                    broadcast_if_small(oversized_df), same_slot, "left_semi"
                )
            )
        depth = bits
    return ShardDirectory(levels, limit, key_column, text_column)


def assign_shards(docs: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Add a `shard` column to the rows that `directory` was built from.

    A shard name is `h` followed by its prefix bits. Rows with the same key cannot be split by
    hash, so oversized keys use overflow pages named `h0110-0`, `h0110-1` and so on. Only a
    single-row shard can exceed the limit. All rows are preserved, including duplicates, empty
    input gives empty output, and any existing `shard` column is replaced.
    """
    bucket_column = temp_column_name()
    bucket = col(bucket_column)
    bucketed_df = directory.look_up(docs.drop("shard"), bucket_column)
    overflows = (bucket["bytes"] > directory.limit) & (bucket["rows"] > 1)
    sharded_df = bucketed_df.withColumn("shard", _shard_name(bucket))
    if (
        directory.buckets()
        .select(struct("*").alias(bucket_column))
        .filter(overflows)
        .isEmpty()
    ):
        return sharded_df.drop(bucket_column)
    paged_df = _assign_overflow_pages(
        sharded_df.filter(overflows), bucket["largest"], directory.limit
    )
    return sharded_df.filter(~overflows).union(paged_df).drop(bucket_column)


def write_shards(
    docs: DataFrame,
    output_dir: str,
    limit: int = SHARD_BYTES,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write each shard as one Parquet file in `output_dir/shard=<name>`, and read them back.

    `output_dir` must not already exist. Rows are shuffled once, into about one partition per shard.
    """
    directory = build_directory(docs, limit, key_column, text_column)
    sharded_df = assign_shards(docs, directory)
    sorted_df = _repartition_by_shard(sharded_df, directory).sortWithinPartitions(
        "shard", key_column
    )
    files.write_parquet(sorted_df, output_dir, "shard")
    return files.read_parquet(docs.sparkSession, sharded_df.schema, output_dir)


def _repartition_by_shard(
    sharded_df: DataFrame, directory: ShardDirectory
) -> DataFrame:
    """Repartition by hash prefix. Overflow pages go to the partitions following their bucket's."""
    num_pages = least("rows", F.ceil(col("bytes") / directory.limit))
    num_shards = directory.buckets().agg(F.sum(num_pages)).first()[0] or 1
    bits = max(1, ceil(log2(num_shards)))
    prefix = rpad(regexp_extract("shard", "h([01]*)", 1), bits, "0")
    page = coalesce(regexp_extract("shard", r"-(\d+)", 1).try_cast("int"), lit(0))
    return sharded_df.repartitionById(2**bits, conv(prefix, 2, 10).cast("int") + page)


def _build_directory_level(
    sizes_df: DataFrame, min_depth: int, bits: int, limit: int
) -> DataFrame:
    """Return each occupied slot's size and its shallowest bucket that needs no split, if any."""
    slots_df = sizes_df.groupBy(_hash_prefix(col("hash"), bits).alias("slot")).agg(
        F.sum("size").alias("bytes"),
        count("*").alias("rows"),
        F.max("size").alias("largest"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    prefixes_df = (
        materialize(slots_df)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(bits))))
        .withColumn("prefix", expr(f"shiftright(slot, {bits} - depth)"))
    )
    buckets_df = (
        prefixes_df.groupBy("depth", "prefix")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.sum("rows").alias("rows"),
            F.max("largest").alias("largest"),
            (F.min("lowest") == F.max("highest")).alias("is_one_hash"),
        )
        .filter((col("bytes") <= limit) | col("is_one_hash"))
        .withColumn("bucket", struct("depth", "prefix", "bytes", "rows", "largest"))
        .select("depth", "prefix", "bucket")
    )
    return (
        prefixes_df.join(
            broadcast_if_small(materialize(buckets_df)), ["depth", "prefix"], "left"
        )
        .groupBy("slot", "bytes")
        .agg(F.min("bucket").alias("bucket"))
    )


def _assign_overflow_pages(
    df: DataFrame, max_row_bytes: Column, limit: int
) -> DataFrame:
    """Split each shard into overflow pages, with the rows per page based on its largest row.

    Rows are numbered without moving a whole shard into one partition. Duplicate rows differ only
    by storage position, so the input is materialized and then counted file by file.
    """
    rows_per_page = greatest(floor(limit / max_row_bytes), lit(1)).alias("per_page")
    indexed_df = materialize(
        df.select(struct("*").alias("row"), "shard", rows_per_page).withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    shard_window = Window.partitionBy("shard").orderBy("part")
    row_offset = (F.sum("count").over(shard_window) - col("count")).alias("earlier")
    offsets_df = (
        indexed_df.groupBy("shard", "part").count().select("shard", "part", row_offset)
    )
    row_number = col("earlier") + F.row_number().over(
        Window.partitionBy("shard", "part").orderBy("place")
    )
    page_name = concat_ws("-", "shard", floor((row_number - 1) / col("per_page")))
    paged_df = indexed_df.join(offsets_df, ["shard", "part"]).withColumn(
        "page", page_name
    )
    return paged_df.select(
        col("row").withField("shard", col("page")).alias("row")
    ).select("row.*")


def _hash_key(key_column: str) -> Column:
    return shiftrightunsigned(xxhash64(col(key_column).cast("string")), 64 - HASH_BITS)


def _hash_prefix(key_hash: Column, bits: int) -> Column:
    return shiftright(key_hash, HASH_BITS - bits)


def _row_bytes(text_column: str) -> Column:
    return octet_length(text_bytes(text_column)).cast("bigint") + 1


def _shard_name(bucket: Column) -> Column:
    return concat(lit("h"), lpad(F.bin(bucket["prefix"]), bucket["depth"], "0"))

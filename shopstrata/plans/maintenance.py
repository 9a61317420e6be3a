"""Table maintenance: compact small files and migrate the bronze tables to another warehouse."""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from shopstrata.functions.times import utc_day
from shopstrata.operators.rows import union_by_name
from shopstrata.schemas import CLICKS, ORDERS, Feed
from shopstrata.session import run_concurrently, shared_codegen
from shopstrata.sources import files
from shopstrata.sources.export import BRONZE_NAMES, Export
from shopstrata.sources.partitioning import LOAD
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import Table
from shopstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20
# Upserts rewrite whole buckets, so size buckets at this fraction of the target file size.
BUCKET_SHARE = 0.125
_COMPACTED_PREFIX = "compacted-"
# Above this many groups of date partitions, planning each costs more than shuffling them all.
_MAX_FILE_GROUPS = 400


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> bool:
    """Compact a table's files and return whether anything was rewritten.

    Loads with small files are merged into files of about `target_bytes`. Other loads are skipped,
    so cost scales with the data appended since the last compaction. Streams may append
    concurrently. Tables that support upserts have no small files to merge, but are rebucketed
    when their buckets grow too large.
    """
    partition_usage = _get_partition_usage(table)
    if table.spec.key:
        target_count = _target_file_count(
            partition_usage.values(), target_bytes * BUCKET_SHARE
        )
        needs_rebucketing = bool(
            table.spec.by_hash and partition_usage
        ) and target_count > 2 * len(partition_usage)
        if needs_rebucketing:
            table.deal_into(target_count)
        return needs_rebucketing

    small_file_loads = {
        name: usage
        for name, usage in partition_usage.items()
        if 2 * usage.size <= usage.files * target_bytes
    }
    file_count = sum(usage.files for usage in small_file_loads.values())
    target_count = _target_file_count(small_file_loads.values(), target_bytes)
    is_compacted = len(small_file_loads) == 1 and next(
        iter(small_file_loads)
    ).startswith(f"{LOAD}={_COMPACTED_PREFIX}")
    if file_count <= target_count or is_compacted:
        return False
    if table.spec.by_day:
        repartitioned = _repartition_by_day(table, small_file_loads, target_bytes)
    else:
        repartitioned = _repartition_by_time_range(
            table.read_partitions(small_file_loads), "event_time", target_count
        )
    with shared_codegen(table.spark):
        table.rewrite(
            list(small_file_loads),
            repartitioned.withColumn(LOAD, lit(f"{_COMPACTED_PREFIX}{uuid4().hex}")),
        )
    log.info(
        "Compacted %d files in %d loads of %s",
        file_count,
        len(small_file_loads),
        table.name,
    )
    return True


def compact_and_report(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table and report its file count, size, row count and checksum before and after.

    This scans the full table twice. The results only reconcile if there are no concurrent appends.
    """
    stats_before = materialize(_describe(table, "before"))
    compact(table, target_bytes)
    return stats_before.unionByName(_describe(table, "after"))


def count_row_occurrences(
    source: DataFrame, target: DataFrame, is_small: bool = False
) -> DataFrame:
    """Count occurrences of each distinct row in the source (`wanted`) and target (`found`).

    With `is_small`, a single task reads both inputs to avoid a shuffle.
    """
    tagged_dfs = [
        source.withColumn("is_copy", lit(False)),
        target.withColumn("is_copy", lit(True)),
    ]
    return (
        (
            union_by_name(tagged_dfs).coalesce(1)
            if is_small
            else union_by_name(tagged_dfs)
        )
        .groupBy(*source.columns)
        .agg(
            count_if(~col("is_copy")).alias("wanted"),
            count_if("is_copy").alias("found"),
        )
    )


def reconcile_copy(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare full rows, including duplicates, and report per UTC day of event_time."""
    occurrences = count_row_occurrences(source, target)
    is_in_target = col("found") > 0
    return occurrences.groupBy(utc_day("event_time").alias("day")).agg(
        F.sum("wanted").alias("source_rows"),
        F.sum("found").alias("target_rows"),
        count_if(is_in_target).alias("distinct_rows"),
        F.max(when(is_in_target, col("event_time"))).alias("last_event_time"),
        F.sum(F.abs(col("wanted") - col("found"))).alias("mismatched_rows"),
    )


def migrate_bronze(
    click_events: DataFrame, order_events: DataFrame, target: Warehouse
) -> DataFrame:
    """Write the events as the bronze tables of `target` and reconcile them with the source."""

    def migrate_feed(feed: Feed, events: DataFrame) -> DataFrame:
        target_table = target.table(replace(feed.bronze, columns=dict(events.dtypes)))
        target_table.copy_from(events)
        table_name = lit(BRONZE_NAMES[feed.name]).alias("table_name")
        return reconcile_copy(events, target_table.read()).select(table_name, "*")

    reports = run_concurrently(
        target.spark,
        lambda: migrate_feed(CLICKS, click_events),
        lambda: migrate_feed(ORDERS, order_events),
    )
    return union_by_name(reports)


def warehouse_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the bronze tables to a new warehouse and return a daily reconciliation report."""
    export = Export(spark, data_dir)
    return migrate_bronze(
        export.click_events(), export.order_events(), Warehouse.scratch(spark)
    )


def _get_partition_usage(table: Table) -> dict[str, files.StorageUsage]:
    table_dir = table.folder
    return {
        name: files.get_storage_usage(table.spark, f"{table_dir}/{name}")
        for name in table.partitions()
    }


def _repartition_by_day(
    table: Table, loads: Iterable[str], target_bytes: int
) -> DataFrame:
    """Coalesce date partitions that fit in a single file, and shuffle only the larger ones."""
    table_dir = table.folder
    paths_by_day = defaultdict(list)
    bytes_by_day = Counter()
    for load in loads:
        for day in files.children(table.spark, f"{table_dir}/{load}"):
            if "=" in day:
                paths_by_day[day].append(f"{load}/{day}")
                bytes_by_day[day] += files.get_storage_usage(
                    table.spark, f"{table_dir}/{load}/{day}"
                ).size

    def read_days(days: Iterable[str]) -> DataFrame:
        return table.read_partitions(
            [path for day in days for path in paths_by_day[day]]
        )

    large_days = {
        day: size for day, size in bytes_by_day.items() if size > target_bytes
    }
    day_groups = files.group_by_size(
        {day: size for day, size in bytes_by_day.items() if day not in large_days}
    )
    if len(day_groups) > _MAX_FILE_GROUPS:
        large_days, day_groups = bytes_by_day, []
    dfs = [read_days(days).coalesce(1) for days in day_groups]
    if large_days:
        file_count = math.ceil(sum(large_days.values()) / target_bytes)
        dfs.append(
            _repartition_by_time_range(
                read_days(large_days), table.spec.by_day, file_count
            )
        )
    # The empty scan stops Spark from fusing a union of only single-partition inputs into one task.
    return union_by_name([*dfs, read_days([])])


def _repartition_by_time_range(
    df: DataFrame, time_col: str, file_count: int
) -> DataFrame:
    """Range-partition by `time_col`, if present, so that time filters can skip files."""
    if time_col not in df.columns:
        return df.repartition(file_count)
    # The file row index spreads out rows with equal timestamps and is stable across retries.
    return df.select("*", "_metadata.row_index").repartitionByRange(
        file_count, time_col, "row_index"
    )


def _target_file_count(
    partition_usage: Iterable[files.StorageUsage], target_bytes: float
) -> int:
    return max(
        1, math.ceil(sum(usage.size for usage in partition_usage) / target_bytes)
    )


def _describe(table: Table, stage: str) -> DataFrame:
    partition_usage = _get_partition_usage(table).values()
    checksum = F.sum(xxhash64(*table.spec.columns).cast("decimal(28,0)"))
    return table.read().agg(
        lit(table.spec.name).alias("table_name"),
        lit(stage).alias("stage"),
        lit(sum(usage.files for usage in partition_usage))
        .cast("bigint")
        .alias("file_count"),
        lit(sum(usage.size for usage in partition_usage))
        .cast("bigint")
        .alias("size_bytes"),
        count("*").alias("row_count"),
        checksum.cast("string").alias("row_checksum"),
    )

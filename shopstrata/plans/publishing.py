"""Publish table paths for external engines and verify that their files match each table's rows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from shopstrata.operators.messages import valid_events
from shopstrata.operators.rows import union_by_name, sum_by
from shopstrata.plans.maintenance import compact, count_row_occurrences
from shopstrata.plans.refresh import refresh_all
from shopstrata.schemas import CORE_TABLES, FEEDS, to_ddl
from shopstrata.session import run_concurrently, shared_codegen
from shopstrata.sources import files
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import Table

_CATEGORY_COLUMNS = ("event_type", "status", "current_status")
_SLICES_PER_JOB = 48


@dataclass(frozen=True)
class Publication:
    """A table exposed as all data files under `path`, which changes when the table is replaced."""

    table: str
    file_format: str
    path: str
    schema: str

    @classmethod
    def of(cls, table: Table) -> "Publication":
        """Create a publication from the table's current location."""
        return cls(
            table.spec.name, table.file_format, table.folder, to_ddl(table.columns)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the data files directly, with no catalog, partition columns, filters or merging."""
        pattern = files.glob_escape(self.path)
        return spark.read.load(
            pattern, self.file_format, self.schema, recursiveFileLookup=True
        )


def compare_readings(table: Table) -> DataFrame:
    """Count rows read by path, rows read by name and mismatches per event type or status.

    Each task compares full rows from both reads for one slice of the files. Only rows whose counts
    differ within a slice are shuffled, since their match may be in another slice.
    """
    readings = table.read(), Publication.of(table).read(table.spark)
    slices = list(_iter_slice_filters(readings)) or [lit(True)]
    jobs = [
        partial(_compare_slices, readings, slices[start : start + _SLICES_PER_JOB])
        for start in range(0, len(slices), _SLICES_PER_JOB)
    ]
    with shared_codegen(table.spark):
        counts = sum_by(run_concurrently(table.spark, *jobs), "category", "uneven_row")
    return counts.groupBy(lit(table.spec.name).alias("table_name"), "category").agg(
        F.sum("found").alias("rows_by_path"),
        F.sum("wanted").alias("rows_by_name"),
        F.sum(F.abs(col("wanted") - col("found"))).alias("mismatched_rows"),
    )


def publish_table_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile core table reads by path and name after appends, compaction and two refreshes."""
    export = Export(spark, data_dir)
    warehouse = export.copied_warehouse()
    refresh_all(warehouse)
    for feed in FEEDS:
        bronze = warehouse.table(feed.bronze)
        bronze.append(valid_events(export.topic(feed).read(), feed))
        compact(bronze)
    refresh_all(warehouse)
    jobs = [
        partial(compare_readings, warehouse.table(spec))
        for spec in CORE_TABLES.values()
    ]
    return union_by_name(run_concurrently(spark, *jobs))


def _iter_slice_filters(readings: Sequence[DataFrame]) -> Iterator[Column]:
    """Yield one filter per group of small files or hash bucket of a large file.

    Every row matches exactly one filter.
    """
    file_name = col("_metadata.file_name")
    files_df = union_by_name(
        [df.select(file_name, "_metadata.file_size") for df in readings]
    ).distinct()
    file_sizes = dict(files_df.groupBy("file_name").agg(F.sum("file_size")).collect())
    for file_group in files.group_by_size(file_sizes):
        num_buckets = round(sum(map(file_sizes.get, file_group)) / files.TASK_BYTES)
        if num_buckets <= 1:
            yield file_name.isin(file_group)
        else:
            bucket = pmod(xxhash64(*readings[0].columns), lit(num_buckets))
            yield from (
                file_name.isin(file_group) & (bucket == i) for i in range(num_buckets)
            )


def _compare_slices(
    readings: Sequence[DataFrame], slices: Sequence[Column]
) -> DataFrame:
    """Return expected (`wanted`) and actual (`found`) counts for each mismatched row.

    Matching rows are aggregated per category under a null `uneven_row`.
    """
    columns = readings[0].columns
    slice_counts = [
        count_row_occurrences(
            *(df.filter(slice_filter) for df in readings), is_small=True
        )
        for slice_filter in slices
    ]
    category = next(
        (col(name) for name in _CATEGORY_COLUMNS if name in columns), lit(None)
    )
    # Spark runs a union of single-partition inputs as one task; coalesce(2) keeps a task per slice.
    labeled_counts = union_by_name([df.coalesce(2) for df in slice_counts]).select(
        category.cast("string").alias("category"),
        when(col("wanted") != col("found"), struct(*columns)).alias("uneven_row"),
        "wanted",
        "found",
    )
    return materialize(sum_by([labeled_counts], "category", "uneven_row"))

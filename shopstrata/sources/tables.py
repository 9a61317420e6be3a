"""Plain partitioned Spark tables with crash-safe, idempotent writes.

A table is one directory of partitions that contains only its rows, so any engine can read it.
Spark writes to a staging directory, and only completed output is renamed into the table:

    <location>/v<number>/           table data; a full overwrite increments the generation number
    <location>/v<number>/_marks/    empty marker directories that record committed writes
    <location>/_incoming/           staging output of in-progress writes
    <location>/_pending/            rewritten partitions waiting to be committed
    <location>/_superseded/         replaced directories; those without data go to _empty/

This matches Spark's partition overwrite, except that it can resume after an interruption and only
deletes files written by the same process. Any number of jobs may append to a table concurrently,
but only one at a time may rewrite or replace it.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from shopstrata.operators.rows import semi_join, anti_join
from shopstrata.schemas import Columns, TableSpec, to_ddl
from shopstrata.session import driver_side_listing, temporary_defaults
from shopstrata.sources import files
from shopstrata.sources.partitioning import DAY, LOAD, Partitioning
from shopstrata.sources.scratch import staged

# Every write clears this marker, so readers can detect whether the table has been modified.
UNCHANGED = "unchanged"
MIN_BUCKETS = 8
MAX_PUSHDOWN_KEYS = 256

_GENERATION_PATTERN = re.compile(r"v\d{10}")
# Table property that identifies the catalog entries owned by this warehouse.
_OWNER_PROPERTY = "shopstrata.location"
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")
# Tables created with this disabled discover partitions from the file system, not the catalog.
_MANAGE_PARTITIONS_CONF = "spark.sql.hive.manageFilesourcePartitions"
# Write tasks sort their rows and would spill with Spark's default input partition size.
_WRITE_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": str(files.TASK_BYTES),
    "spark.sql.parquet.compression.codec": "zstd",
}


def quote_sql_string(text: str) -> str:
    """Quote text as a SQL string literal for DDL clauses that do not accept parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table:
    """A table in the session catalog, stored under `location` in a Spark file format."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        name: str,
        location: str,
        file_format: str,
    ):
        self.spark = spark
        self.spec = spec
        self.name = name
        self.location = location
        self.file_format = file_format
        self._own_writes: set[str] = set()
        self._declared_folder: str | None = None
        self._added_columns: Columns | None = None

    @property
    def folder(self) -> str:
        """The data directory of the table's current generation."""
        return self._generation(max(self._generations(), default=0))

    @property
    def columns(self) -> Columns:
        """The columns in the table spec, plus any added by `widen`."""
        if self._added_columns is None:
            schema_path = f"{self.location}/_added_columns"
            added = []
            if files.exists(self.spark, f"{schema_path}/_SUCCESS"):
                added = self.spark.read.parquet(
                    files.glob_escape(schema_path), mergeSchema=True
                ).dtypes
            self._added_columns = dict(added)
        return {**self.spec.columns, **self._added_columns}

    def is_stored(self) -> bool:
        """Return whether the table exists in storage, regardless of which session created it."""
        return bool(self._generations())

    def sync(self) -> None:
        """Register the table in the catalog if needed, and point it at the current data files."""
        folder = self.folder
        if not self._is_declared():
            files.make_folder(self.spark, folder)
            self._declare(folder)
        elif self._declared_folder != folder:
            with driver_side_listing(self.spark):
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(folder)}"
                )
        self._declared_folder = folder
        # REFRESH TABLE would list all files twice; this only invalidates the cached listing.
        session_state = self.spark._jsparkSession.sessionState()
        session_state.catalog().refreshTable(
            session_state.sqlParser().parseTableIdentifier(self.name)
        )

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.stored_rows().select(*self.columns)

    def stored_rows(self) -> DataFrame:
        """Read the table through the catalog, including its partition columns."""
        if self._pending():
            raise RuntimeError(
                f"A rewrite of {self.name} is under way, or must be run again."
            )
        self.sync()
        with driver_side_listing(self.spark):
            return self.spark.table(self.name)

    def read_files(self) -> DataFrame:
        """Read the table by path, bypassing the catalog."""
        return self.read_partitions([""] if self.is_stored() else []).select(
            *self.columns
        )

    def partitions(self) -> list[str]:
        """Return the names of the top-level partition directories."""
        return sorted(
            name for name in files.children(self.spark, self.folder) if "=" in name
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partition paths that the rows of `df` map to."""
        layout = self._partitioning()
        return [
            row[0]
            for row in layout.assign(df).select(layout.path()).distinct().collect()
        ]

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, including partition columns, without listing any others."""
        folder = self.folder
        paths = [f"{folder}/{name}" for name in partitions]
        existing = [
            files.glob_escape(path) for path in paths if files.exists(self.spark, path)
        ]
        schema = to_ddl({**self.columns, **Partitioning(self.spec).columns})
        options = {"basePath": folder} if existing else {}
        with driver_side_listing(self.spark):
            return self.spark.read.load(existing, self.file_format, schema, **options)

    def on_days_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows for the days present in `df`, pruning all other day partitions."""
        day = coalesce(col(DAY).cast("string"), lit(""))
        days = Partitioning(self.spec).assign(df).select(day).distinct().collect()
        return (
            self.stored_rows()
            .filter(day.isin([row[0] for row in days]))
            .select(*self.columns)
        )

    def loads(self) -> list[str]:
        """Return the load labels of a table that has no key."""
        return [name.removeprefix(f"{LOAD}=") for name in self.partitions()]

    def rows_of(self, *loads: str) -> DataFrame:
        """Read the rows of the given loads."""
        return self.read_partitions([f"{LOAD}={load}" for load in loads]).select(
            *self.columns
        )

    def lookup(self, keys_df: DataFrame, where: Column | None = None) -> DataFrame:
        """Return the rows matching `keys_df` and `where`. `keys_df` is evaluated more than once.

        If the keys include the column that partitions are derived from, other partitions are
        pruned. Small key sets are also pushed down as a filter to skip data within those files.
        """
        source_column = Partitioning(self.spec).source
        if source_column in keys_df.columns:
            df = self.read_partitions(self.partitions_of(keys_df))
        else:
            df = self.read()
        if self.spec.by_hash in keys_df.columns:
            values = [
                row[0]
                for row in keys_df.select(source_column).take(MAX_PUSHDOWN_KEYS + 1)
            ]
            if len(values) <= MAX_PUSHDOWN_KEYS and None not in values:
                df = df.filter(col(source_column).isin(values))
        filtered_df = df if where is None else df.filter(where)
        return semi_join(filtered_df.select(*self.columns), keys_df)

    def append(self, df: DataFrame, label: str = "") -> str:
        """Append `df` as one load and return its label. Already committed labels are skipped."""
        if self.spec.key or self.spec.is_result:
            raise ValueError(
                f"{self.name} is not made of loads, so nothing can be appended."
            )
        label = _resolve_label(label)
        if not self.has_landed(label):
            layout = self._partitioning().within_load()
            with self._written(df, layout) as staging_dir:
                files.rename(self.spark, staging_dir, f"{self.folder}/{LOAD}={label}")
            self.sync()
        return label

    def replace(
        self, df: DataFrame, recreate: bool = False, is_gathered: bool = False
    ) -> None:
        """Overwrite the table with `df`. Readers see the old data until one statement swaps it.

        With `recreate`, or if the schema has changed, the table is dropped and registered again.
        Set `is_gathered` to skip the shuffle when each task already covers only a few partitions.
        """
        is_registered = self._is_declared()
        self.finish_rewrites()
        generation = max(self._generations(), default=0)
        layout = self._partitioning()
        if LOAD in layout.columns:
            df = df.withColumn(LOAD, lit(uuid4().hex))
        with self._written(
            df if is_gathered else layout.gather(df), layout
        ) as staging_dir:
            files.rename(self.spark, staging_dir, self._generation(generation + 1))
        if is_registered and (recreate or not self._has_declared_columns()):
            self.spark.sql(f"DROP TABLE {self.name}")
            self._declared_folder = None
        self.sync()
        self.retire_replaced(spared=1)

    def copy_from(self, df: DataFrame) -> None:
        """Overwrite the table from stored data, which is read twice and shuffled only if needed."""
        with temporary_defaults(df.sparkSession, _WRITE_DEFAULTS):
            self.replace(df, is_gathered=self._partitioning().is_gathered(df))

    def rewrite(
        self, partitions: Collection[str], df: DataFrame, label: str = ""
    ) -> None:
        """Overwrite the given partitions with `df`. Their paths must all have the same depth.

        Rows may belong to those partitions or to new ones. No other partition is read or written.
        """
        self.finish_rewrites()
        self._rewrite(partitions, df, label, self._partitioning())

    def deal_into(self, num_buckets: int) -> None:
        """Rebucket a hash-partitioned table into `num_buckets` buckets."""
        layout = Partitioning(self.spec, num_buckets)
        self._rewrite(self.partitions(), layout.gather(self.read()), "", layout)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert `df` by key, rewriting only the affected partitions.

        Rows whose optional `is_deleted` column is true delete their key instead. Already committed
        labels are skipped.
        """
        self.finish_rewrites()
        if label and self.has_landed(label):
            return
        is_deleted = col("is_deleted") if "is_deleted" in df.columns else lit(False)
        source_df = df.select(*self._conformed(df), is_deleted.alias("is_deleted"))
        with staged(source_df, self.spark) as changes_df:
            if affected_partitions := self.partitions_of(changes_df):
                target_df = self.read_partitions(affected_partitions).select(
                    *self.columns
                )
                retained_df = anti_join(target_df, changes_df.select(*self.spec.key))
                merged_df = retained_df.union(
                    changes_df.filter("NOT is_deleted").drop("is_deleted")
                )
                self.rewrite(
                    affected_partitions, self._partitioning().gather(merged_df), label
                )

    def delete(
        self, deletes_df: DataFrame, key_columns: Sequence[str], label: str = ""
    ) -> None:
        """Delete `deletes_df`, a subset of `stored_rows`, rewriting only the affected partitions.

        Within a partition, `key_columns` must distinguish deleted rows from retained rows.
        """
        layout = self._partitioning()
        with staged(
            deletes_df.select(*key_columns, *layout.columns).distinct()
        ) as keys_df:
            if affected_partitions := self.partitions_of(keys_df):
                retained_df = anti_join(
                    self.read_partitions(affected_partitions), keys_df
                )
                self.rewrite(affected_partitions, layout.gather(retained_df), label)

    def widen(self, columns: Columns) -> None:
        """Evolve the schema to `columns` by adding missing ones, which are null in stored rows."""
        target = _normalize_column_types(columns)
        current = _normalize_column_types(self.columns)
        if incompatible := [
            name for name, dtype in current.items() if target.get(name) != dtype
        ]:
            raise ValueError(
                f"{self.name} would lose or retype the columns {incompatible}."
            )
        if added := {
            name: dtype for name, dtype in target.items() if name not in current
        }:
            self.sync()
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(added)})")
            # Record the new columns in an empty Parquet file for sessions without a metastore.
            schema_df = files.read_parquet(self.spark, to_ddl(added))
            schema_df.write.mode("append").parquet(f"{self.location}/_added_columns")
            self._added_columns = None

    def finish_rewrites(self) -> None:
        """Commit pending rewrites by swapping in their partitions, resuming if interrupted."""
        for name in self._pending():
            pending_dir = f"{self.location}/_pending/{name}"
            folder = self.folder
            depth, label = name.split(".")
            for partition in _iter_partition_folders(
                self.spark, pending_dir, int(depth)
            ):
                self._retire(f"{folder}/{partition}", f"{label}/{partition}")
                if files.children(self.spark, f"{pending_dir}/{partition}"):
                    files.rename(
                        self.spark,
                        f"{pending_dir}/{partition}",
                        f"{folder}/{partition}",
                    )
            files.rename(self.spark, pending_dir, self._mark_path(label))
            self.sync()

    def retire_replaced(self, spared: int = 0) -> None:
        """Delete or archive old generations, keeping the latest `spared` for active readers."""
        for generation in sorted(self._generations())[: -1 - spared]:
            self._retire(self._generation(generation), f"v{generation}")

    def unfinished_folders(self) -> list[str]:
        """Return the staging directories of writes still running or killed before cleanup."""
        parent = f"{self.location}/_incoming"
        return [f"{parent}/{name}" for name in files.children(self.spark, parent)]

    def superseded_folders(self) -> list[str]:
        """Return the directories the table no longer needs. Expiring them is up to the operator."""
        parent = f"{self.location}/_superseded"
        archived_dirs = [
            f"{parent}/{name}" for name in files.children(self.spark, parent)
        ]
        return [
            *map(self._generation, sorted(self._generations())[:-1]),
            *archived_dirs,
        ]

    def has_landed(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return files.exists(
            self.spark, f"{self.folder}/{LOAD}={label}"
        ) or self.has_mark(label)

    def has_mark(self, label: str) -> bool:
        """Return whether this marker is set. Markers persist until the table is replaced."""
        return files.exists(self.spark, self._mark_path(label))

    def set_mark(self, label: str, is_set: bool = True) -> None:
        """Set or clear a marker, e.g. to record that another table's load has been processed."""
        target_path = self._mark_path(label)
        opposite_path = self._mark_path(f"not.{label}")
        if not is_set:
            target_path, opposite_path = opposite_path, target_path
        if files.exists(self.spark, opposite_path):
            files.rename(self.spark, opposite_path, target_path)
        else:
            files.make_folder(self.spark, target_path)

    def _mark_path(self, label: str) -> str:
        return f"{self.folder}/_marks/{label}"

    def _generation(self, generation: int) -> str:
        return f"{self.location}/v{generation:010d}"

    def _generations(self) -> list[int]:
        names = files.children(self.spark, self.location)
        return [int(name[1:]) for name in names if _GENERATION_PATTERN.fullmatch(name)]

    def _pending(self) -> list[str]:
        return files.children(self.spark, f"{self.location}/_pending")

    def _partitioning(self) -> Partitioning:
        """Return the layout, reusing the stored bucket count or, if empty, one bucket per core."""
        if not self.spec.by_hash:
            return Partitioning(self.spec)
        bucket_counts = (int(name.rpartition("of")[2]) for name in self.partitions())
        default_buckets = max(MIN_BUCKETS, self.spark.sparkContext.defaultParallelism)
        return Partitioning(self.spec, next(bucket_counts, default_buckets))

    def _rewrite(
        self,
        partitions: Collection[str],
        df: DataFrame,
        label: str,
        layout: Partitioning,
    ) -> None:
        depth = max(
            (name.count("/") + 1 for name in partitions), default=len(layout.columns)
        )
        with self._written(df, layout) as staging_dir:
            for name in partitions:
                # An empty directory marks a partition to drop without replacement.
                files.make_folder(self.spark, f"{staging_dir}/{name}")
                # A dropped load must still count as committed if its micro-batch is replayed.
                if name.startswith(LOAD) and depth == 1:
                    self.set_mark(name.removeprefix(f"{LOAD}="))
            pending_dir = f"{self.location}/_pending/{depth}.{_resolve_label(label)}"
            files.rename(self.spark, staging_dir, pending_dir)
        self.finish_rewrites()

    def _is_declared(self) -> bool:
        """Return whether the table is in the catalog. Raise if another owner uses its name."""
        if self._declared_folder or not self.spark.catalog.tableExists(self.name):
            return bool(self._declared_folder)
        owner_df = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name} ('{_OWNER_PROPERTY}')"
        )
        if owner_df.first().value != self.location:
            raise ValueError(f"The catalog has another {self.name}; choose a prefix.")
        return True

    def _has_declared_columns(self) -> bool:
        expected = _normalize_column_types(
            {**self.columns, **Partitioning(self.spec).columns}
        )
        with driver_side_listing(self.spark):
            return self.spark.table(self.name).dtypes == list(expected.items())

    def _declare(self, folder: str) -> None:
        columns = Partitioning(self.spec).columns
        partition_clause = f"PARTITIONED BY ({to_ddl(columns)})" if columns else ""
        with temporary_defaults(self.spark, {_MANAGE_PARTITIONS_CONF: "false"}):
            if self.spark.conf.get(_MANAGE_PARTITIONS_CONF) != "false":
                raise ValueError(
                    f"Leave {_MANAGE_PARTITIONS_CONF} unset to create tables."
                )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.columns)}) "
                f"USING {self.file_format} {partition_clause} LOCATION {quote_sql_string(folder)} "
                f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {quote_sql_string(self.location)})"
            )

    def _conformed(self, df: DataFrame) -> list[Column]:
        """Return columns casting `df` to the table schema. Only added columns may be missing."""
        input_columns = {*df.columns, *self.spec.columns}
        return [
            (col(f"`{name}`") if name in input_columns else lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in self.columns.items()
        ]

    @contextmanager
    def _written(self, df: DataFrame, layout: Partitioning) -> Iterator[str]:
        """Write `df` to a staging directory and yield its path. Delete it on exit unless moved."""
        staging_dir = f"{self.location}/_incoming/{uuid4().hex}"
        output_df = df.select(*self._conformed(df), *layout.columns.keys() & {LOAD})
        try:
            with temporary_defaults(df.sparkSession, _WRITE_DEFAULTS):
                files.write(
                    layout.arrange(output_df),
                    staging_dir,
                    self.file_format,
                    *layout.columns,
                )
            self._own_writes.update(islice(_iter_write_ids(self.spark, staging_dir), 1))
            if self.has_mark(UNCHANGED):
                self.set_mark(UNCHANGED, False)
            yield staging_dir
        finally:
            files.remove(self.spark, staging_dir)

    def _retire(self, folder: str, name: str) -> None:
        """Delete a directory if this process wrote all its data files; otherwise archive it."""
        if not files.exists(self.spark, folder):
            return
        write_ids = set(_iter_write_ids(self.spark, folder))
        if write_ids and write_ids <= self._own_writes:
            files.remove(self.spark, folder)
        else:
            archive_dir = "_superseded" if write_ids else "_empty"
            files.rename(self.spark, folder, f"{self.location}/{archive_dir}/{name}")


def _resolve_label(label: str) -> str:
    if not re.fullmatch(r"[\w-]*", label):
        raise ValueError(
            f"A label may hold only letters, digits, '_' and '-', not {label!r}."
        )
    return label or uuid4().hex


def _normalize_column_types(columns: Columns) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(to_ddl(columns))
    }


def _iter_partition_folders(
    spark: SparkSession, folder: str, depth: int
) -> Iterator[str]:
    for name in files.children(spark, folder):
        if "=" in name and depth == 1:
            yield name
        elif "=" in name:
            for subpartition in _iter_partition_folders(
                spark, f"{folder}/{name}", depth - 1
            ):
                yield f"{name}/{subpartition}"


def _iter_write_ids(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the Spark write ID of each data file, falling back to the file name."""
    for name in files.children(spark, folder):
        if "=" in name:
            yield from _iter_write_ids(spark, f"{folder}/{name}")
        elif not name.startswith(("_", ".")):
            yield match[1] if (match := _WRITE_ID_PATTERN.match(name)) else name

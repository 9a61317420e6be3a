"""File utilities that use the Hadoop FileSystem API for local, HDFS and object store paths."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopstrata.session import temporary_defaults

# On-disk input size for a task that sorts or groups full rows, which expand about 10x in memory.
TASK_BYTES = 24 * 2**20

# Spark's default timestamp encoding has no statistics, preventing data skipping on time filters.
_PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@dataclass(frozen=True)
class StorageUsage:
    """File count and total size in bytes."""

    files: int
    size: int


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_escape(path: str) -> str:
    """Escape Hadoop glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    if not paths:
        return []
    # Fetch a single "{path,path}" string, since thousands of individual JVM calls take seconds.
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_storage_usage(spark: SparkSession, folder: str) -> StorageUsage:
    """Return a directory's recursive size and file count, not counting its own `_SUCCESS` file."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    summary = file_system.getContentSummary(path)
    return StorageUsage(
        summary.getFileCount() - exists(spark, f"{folder}/_SUCCESS"),
        summary.getLength(),
    )


def group_by_size(sizes: Mapping[str, int]) -> list[list[str]]:
    """Pack sorted names into groups of at most `TASK_BYTES`; larger entries get their own group."""
    groups, remaining_bytes = [], -1
    for name, size in sorted(sizes.items()):
        if size > remaining_bytes:
            groups.append([])
            remaining_bytes = TASK_BYTES
        groups[-1].append(name)
        remaining_bytes -= size
    return groups


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str, **options: bool
) -> DataFrame:
    """Read Parquet files or directories, treating glob characters in `paths` as literals."""
    return spark.read.schema(schema).parquet(*map(glob_escape, paths), **options)


def write(
    rows: DataFrame, folder: str, file_format: str, *partition_columns: str
) -> None:
    """Write `rows` to a new directory. Fails if the directory already exists."""
    with temporary_defaults(rows.sparkSession, _PARQUET_DEFAULTS):
        rows.write.save(
            folder, file_format, partitionBy=list(partition_columns) or None
        )


def write_parquet(rows: DataFrame, folder: str, *partition_columns: str) -> None:
    """Write `rows` as Parquet to a new directory. Fails if the directory already exists."""
    write(rows, folder, "parquet", *partition_columns)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to `new_path`, which must not exist. Creates missing parents."""
    file_system, target = _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, path)[1], target
    ):
        raise FileExistsError(f"{path} could not be renamed to {new_path}.")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories created by the current run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=16)
def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)

"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopstrata.session import runs_on_one_machine
from shopstrata.sources import files

# This process's scratch directories share one parent so they can be cleaned up together.
_RUN_FOLDER = f"shopstrata-{uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return f"{_shared_root(spark)}/{_RUN_FOLDER}/{purpose}-{uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. Call only once no result depends on them."""
    if root := _configured_root(spark):
        files.remove(spark, f"{root}/{_RUN_FOLDER}")


def materialize(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Evaluate `rows` once by writing it to a scratch table and reading it back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics
    for deciding whether to use a broadcast join.
    """
    spark = rows.sparkSession
    return _write_and_read_back(
        rows, scratch_folder(spark, "rows"), spark, partition_columns
    )


@contextmanager
def staged(
    rows: DataFrame,
    reader: SparkSession | None = None,
    partition_columns: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the context exits.

    `reader` is the session used to read the data back. It defaults to `rows.sparkSession`.
    """
    spark = reader or rows.sparkSession
    folder = scratch_folder(spark, "staged")
    try:
        yield _write_and_read_back(rows, folder, spark, partition_columns)
    finally:
        files.remove(spark, folder)


def _write_and_read_back(
    rows: DataFrame, folder: str, reader: SparkSession, partition_columns: Sequence[str]
) -> DataFrame:
    files.write_parquet(rows, folder, *partition_columns)
    return files.read_parquet(reader, rows.schema, folder)


def _configured_root(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _shared_root(spark: SparkSession) -> str:
    if not _configured_root(spark):
        if not runs_on_one_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopstrata-"))
    return _configured_root(spark).rstrip("/")

"""Run NumPy code inside Spark tasks, with size limits on Arrow batches and broadcast models."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shopstrata.llm import ragged

# Maximum input size per kernel call, unless a single row is larger.
BATCH_BYTES = 4 * 2**20
MAX_SHARED_BYTES = 256 * 2**20
MAX_BROADCAST_ROWS = 1_000_000

_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark closes a batch only after the row that exceeds its limit, so leave headroom for that row.
_DEFAULT_ARROW_MAX_BYTES = str(BATCH_BYTES - 2**17)

Kernel = Callable[..., Sequence[Any]]


def add_columns(
    rows: DataFrame, schema: str, kernel: Kernel, *inputs: Column
) -> DataFrame:
    """Append the columns in `schema`, replacing existing columns with the same names.

    `kernel` takes one Arrow array per input and returns one array per new column. Only the
    input columns are transferred from the JVM to Python.
    """
    _set_default_arrow_batch_size(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def apply_kernel(*arrays: pa.Array) -> pa.Array:
        chunks = [
            _to_struct_array(kernel(*batch), arrow_type)
            for batch in _split_batch_by_size(arrays)
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    # Wrap the UDF in explode so a downstream filter on the new columns cannot evaluate it twice.
    result_struct = explode(F.array(arrow_udf(apply_kernel, output_schema)(*inputs)))
    temp_column = temp_column_name()
    result_df = rows.select("*", result_struct.alias(temp_column)).drop(
        *output_schema.names
    )
    return result_df.select("*", f"{temp_column}.*").drop(temp_column)


def map_partitions(
    rows: DataFrame,
    schema: str,
    func: Callable[[Iterator[list[pa.Array]]], Iterable[Sequence]],
) -> DataFrame:
    """Apply `func` to each partition's iterator of batches, where a batch is a list of columns."""
    _set_default_arrow_batch_size(rows.sparkSession)
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch_by_size(batch.columns)
        ):
            yield pa.RecordBatch.from_struct_array(
                _to_struct_array(columns, arrow_type)
            )

    return rows.mapInArrow(process_partition, schema)


def map_batches(rows: DataFrame, schema: str, kernel: Kernel) -> DataFrame:
    """Apply `kernel` to each batch's columns, producing any number of rows matching `schema`."""
    return map_partitions(
        rows, schema, lambda batches: (kernel(*batch) for batch in batches)
    )


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model after checking that its serialized size is within `MAX_SHARED_BYTES`."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_SHARED_BYTES:
        raise ValueError(
            f"A {type(model).__name__} of {len(payload)} bytes is too large to share."
        )
    return spark.sparkContext.broadcast(_PickledModel(payload))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows.

    Expects a materialized DataFrame with a few numeric values per row. Broadcasting avoids
    shuffling the texts on the other side of a join. Larger tables fall back to a shuffle join.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def text_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def sanitize_text(column: str) -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"helper_{uuid4().hex}"


class _PickledModel:
    """Wraps a cloudpickle payload and unpickles as the model itself.

    Needed because broadcasts use standard pickle, which cannot serialize class definitions.
    """

    def __init__(self, payload: bytes):
        self._payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. The JVM and Python each hold several copies of a batch."""
    if spark.conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_KEY, _DEFAULT_ARROW_MAX_BYTES)


def _split_batch_by_size(arrays: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    row_sizes = sum(_row_bytes(array) for array in arrays)
    for row_slice in ragged.slices(ragged.lengths_to_offsets(row_sizes), BATCH_BYTES):
        yield [array[row_slice] for array in arrays]


def _row_bytes(array: pa.Array) -> np.ndarray:
    if pa.types.is_list(array.type):
        return 4 * pc.list_value_length(array).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_primitive(array.type):
        return np.full(len(array), 8)
    return pc.binary_length(array).fill_null(0).to_numpy().astype(np.int64)


def _to_struct_array(columns: Sequence, arrow_type: pa.StructType) -> pa.StructArray:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

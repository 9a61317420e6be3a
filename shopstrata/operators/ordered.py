"""Skew-resistant window functions that split hot keys across tasks.

`Window.partitionBy("user_id")` sorts a shared account's billions of clicks on a single core.
`with_window_columns` splits a hot key's rows into chunks along the sort order, for example by
minute, and evaluates the window within each chunk. The carryover between chunks is computed from
one summary row per chunk and joined back. The result is identical to that of a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shopstrata.functions.numbers import zero_if_null
from shopstrata.functions.times import MINUTE, time_bucket
from shopstrata.operators.rows import filter_not_null
from shopstrata.operators.skew import HotKeyCondition

_NUM_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per chunk."""

    within: Callable[[WindowSpec], Column]
    """Compute the local value over the rows of the current chunk."""
    summary: Callable[[Column], Column]
    """Aggregate an entire chunk, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute a chunk's carryover, given the window over its key's chunk summaries."""
    combine: Callable[[Column, Column], Column]
    """Merge `within` and `carry` into the final value; `carry` is null for an unsplit key."""


def lag_struct(*columns: Column | str) -> ChunkedWindowFunction:
    """Return a struct of `columns` from the previous row, or null for a key's first row."""
    value = struct(*columns)
    return ChunkedWindowFunction(
        within=lag(value).over,
        summary=lambda sort_key: max_by(value, sort_key),
        carry=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def lead_struct(*columns: Column | str) -> ChunkedWindowFunction:
    """Return a struct of `columns` from the next row, or null for a key's last row."""
    value = struct(*columns)
    return ChunkedWindowFunction(
        within=lead(value).over,
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def running_sum(value: Column | str) -> ChunkedWindowFunction:
    """Return the sum up to the current row, including ties and treating nulls as 0."""
    return ChunkedWindowFunction(
        within=F.sum(value).over,
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carryover: zero_if_null(local) + zero_if_null(carryover),
    )


def running_max(value: Column | str) -> ChunkedWindowFunction:
    """Return the maximum non-null value up to the current row, including ties."""
    return ChunkedWindowFunction(
        within=F.max(value).over,
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def running_min(value: Column | str) -> ChunkedWindowFunction:
    """Return the minimum non-null value up to the current row, including ties."""
    return ChunkedWindowFunction(
        within=F.min(value).over,
        summary=lambda sort_key: F.min(value),
        carry=lambda summary, window: F.min(summary).over(_preceding_frame(window)),
        combine=least,
    )


def key_total(value: Column | str) -> ChunkedWindowFunction:
    """Return the sum over all rows with the same key."""
    return ChunkedWindowFunction(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda local, carryover: coalesce(carryover, local),
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    chunk_id: Column,
    busy: HotKeyCondition = True,
    **window_funcs: ChunkedWindowFunction,
) -> DataFrame:
    """Add a column per window function, partitioned by `keys` and sorted ascending by `order_by`.

    Rows with a null key are dropped. Hot keys, selected by `busy`, are split by `chunk_id`, an
    integer that must be non-decreasing along `order_by`. The largest task then holds either one
    chunk or one summary row per chunk of a key. Other keys cost no more than a plain window.
    """
    keyed_df = filter_not_null(rows, *keys)
    if busy is False:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return keyed_df.withColumns(
            {
                name: func.combine(func.within(key_window), lit(None))
                for name, func in window_funcs.items()
            }
        )

    chunk_keys = [*keys, "_chunk"]
    is_hot_key = lit(busy)
    # The summaries, window and join share this partitioning. A non-nullable chunk id stops the
    # optimizer from adding a null filter to just one branch, which would prevent shuffle reuse.
    chunked_df = keyed_df.withColumn(
        "_chunk", zero_if_null(when(is_hot_key, chunk_id))
    ).repartition(*chunk_keys)
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    local_cols = [
        func.within(chunk_window).alias(name) for name, func in window_funcs.items()
    ]
    result_cols = [
        func.combine(col(name), col("_carried")[name]).alias(name)
        for name, func in window_funcs.items()
    ]
    carryover_df = _compute_chunk_carryover(
        chunked_df.filter(is_hot_key), keys, order_by, window_funcs
    )
    return (
        chunked_df.select("*", *local_cols)
        .join(carryover_df, chunk_keys, "left")
        .select(*rows.columns, *result_cols)
    )


def with_time_ordered_window_columns(
    rows: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    busy: HotKeyCondition,
    **window_funcs: ChunkedWindowFunction,
) -> DataFrame:
    """Add window columns, chunking hot keys by minute. `order_by` must start with a timestamp."""
    return with_window_columns(
        rows, [key], order_by, time_bucket(order_by[0], MINUTE), busy, **window_funcs
    )


def with_key_total(
    rows: DataFrame, key: str, value_col: str, spread_by: str
) -> DataFrame:
    """Add `key_total`, the sum of `value_col` per key, salting rows by a hash of `spread_by`."""
    salt = pmod(xxhash64(spread_by), _NUM_SALT_BUCKETS)
    return with_window_columns(
        rows, [key], [salt], salt, key_total=key_total(value_col)
    )


def top_rows(rows: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows by `order_by`, numbered from 1 in a leading `place` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def _compute_chunk_carryover(
    chunked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    window_funcs: Mapping[str, ChunkedWindowFunction],
) -> DataFrame:
    """Return a `_carried` struct per key and chunk with each window function's carryover."""
    sort_key = struct(*order_by)
    summaries = chunked_df.groupBy(*keys, "_chunk").agg(
        *(func.summary(sort_key).alias(name) for name, func in window_funcs.items())
    )
    summary_window = Window.partitionBy(*keys).orderBy("_chunk")
    carryover_cols = [
        func.carry(col(name), summary_window).alias(name)
        for name, func in window_funcs.items()
    ]
    return summaries.select(*keys, "_chunk", struct(*carryover_cols).alias("_carried"))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

"""Detect hot keys that are too large for one task, so only they incur the cost of splitting."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc

from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.session import temporary_defaults
from shopstrata.sources.scratch import materialize

# Which keys to split: those that meet a condition, all of them (True) or none (False).
HotKeyCondition = Column | bool

BUSY_ROWS = 20_000
MOST_LISTED_KEYS = 1_000
MOST_UNSPLIT_ROWS = 500_000
SAMPLE_FRACTION = 0.002
ROWS_PER_TASK = 250_000
MAX_TASKS = 20_000
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_task_count(rows: DataFrame, per_task: int | None = None) -> int | None:
    """Estimate the number of tasks for `rows`, rounded up to a multiple of the core count.

    Each task gets at most about `per_task` rows (default `ROWS_PER_TASK`). Spark never adds shuffle
    partitions, and coalesces them by compressed size, which is far below the memory a task needs
    for hash tables and sorts. Returns None if all rows fit in one task, as any count then works.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    required_tasks = min(rows.count() / (per_task or ROWS_PER_TASK), MAX_TASKS)
    return (
        num_cores * math.ceil(required_tasks / num_cores)
        if required_tasks > 1
        else None
    )


@contextmanager
def shuffles_sized_for(rows: DataFrame, per_task: int | None = None) -> Iterator[bool]:
    """Temporarily raise the initial shuffle partition count to at least `estimate_task_count`.

    Unlike `repartition`, this preserves partial aggregation and skew join optimization. Yields
    whether the estimate exceeds the session's shuffle partition count.
    """
    spark = rows.sparkSession
    num_tasks = estimate_task_count(rows, per_task) or 0
    needs_scaling = num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        num_tasks, int(spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or 0)
    )
    with temporary_defaults(
        spark, {_INITIAL_PARTITIONS_CONF: str(num_partitions)} if needs_scaling else {}
    ):
        yield needs_scaling


def scale_shuffle_partitions(df: DataFrame, source: DataFrame) -> DataFrame:
    """Return `df`, materializing it with more shuffle partitions if `source` requires them."""
    with shuffles_sized_for(source) as needs_scaling:
        return materialize(df) if needs_scaling else df


def busy_keys(key: str, *sources: DataFrame) -> HotKeyCondition:
    """Return a condition matching the values of `key` with at least `BUSY_ROWS` rows in `sources`.

    Counts are estimated from a sample of the key column. They affect only how the work is
    partitioned: every row is processed either way, with the same result. If there are too many
    large keys to list, all keys are split.
    """
    key_values = union_by_name(
        [filter_not_null(source, key).select(key) for source in sources]
    )
    estimated_counts = (
        key_values.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .agg((count("*") / SAMPLE_FRACTION).alias("size"))
        .filter(col("size") >= BUSY_ROWS)
    )
    top_keys = estimated_counts.orderBy(desc("size")).take(MOST_LISTED_KEYS)
    if not top_keys:
        return False
    if len(top_keys) == MOST_LISTED_KEYS and top_keys[-1].size > MOST_UNSPLIT_ROWS:
        return True
    return col(key).isin([row[key] for row in top_keys])


def per_key(
    rows: DataFrame, key: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply `transform(df, is_hot)` to regular and hot keys separately and union the results.

    Regular keys are repartitioned first, so all aggregations and windows that include the key
    share one shuffle. Hot keys, which include any large group of duplicates, are not repartitioned:
    Spark partially aggregates them before each shuffle, and `transform` must split its windows.
    Rows with a null key are dropped. The task count scales with the input to bound task size.
    """
    keyed_df = filter_not_null(rows, key)
    is_hot_key = busy_keys(key, rows)
    if is_hot_key is True:
        return scale_shuffle_partitions(transform(keyed_df, True), rows)
    regular_df = keyed_df if is_hot_key is False else keyed_df.filter(~is_hot_key)
    num_tasks = estimate_task_count(rows)
    result_df = transform(
        (
            regular_df.repartition(num_tasks, key)
            if num_tasks
            else regular_df.repartition(key)
        ),
        False,
    )
    if is_hot_key is False:
        return result_df
    hot_df = keyed_df.filter(is_hot_key)
    return union_by_name(
        [result_df, scale_shuffle_partitions(transform(hot_df, True), hot_df)]
    )

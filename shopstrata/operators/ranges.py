"""As-of and range joins that use a sweep-line algorithm instead of pairwise comparison.

An equi-join with a range condition compares every pair of rows within a hot key. These operators
cost one sort of both inputs, and use `with_window_columns` to split hot keys across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from shopstrata.functions.times import shift_timestamp
from shopstrata.operators.ordered import (
    with_window_columns,
    with_time_ordered_window_columns,
    running_min,
    running_sum,
)
from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.operators.skew import HotKeyCondition


@dataclass(frozen=True)
class RangeAxis:
    """A position axis per key, split into chunks of `chunk_width` for hot keys matching `busy`."""

    keys: Sequence[str]
    chunk_width: int
    busy: HotKeyCondition = True


def asof_join(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    key: str,
    tolerance: timedelta,
    take: Sequence[str],
    busy: HotKeyCondition,
) -> DataFrame:
    """Join each row to its key's latest event at or before `time_col`, within `tolerance`.

    Adds `match`, a struct of event_time and the `take` columns. It is null if no event qualifies
    or the row's key or timestamp is null. Ties on event_time are broken by the smallest `take`
    values, nulls last.
    """
    tie_breakers = [expr for name in take for expr in (col(name).isNull(), col(name))]
    # The minimum of these structs is the latest event, with ties resolved by the tie-breakers.
    ranked_event = struct(
        -unix_micros("event_time"), *tie_breakers, "event_time"
    ).alias("event")
    candidates = filter_not_null(events, key, "event_time").select(
        key, "event_time", *take
    )
    if busy is not False:
        # Deduplicate hot keys: duplicates share a timestamp, so time chunks cannot split them.
        is_hot_key = lit(busy)
        candidates = union_by_name(
            [candidates.filter(~is_hot_key), candidates.filter(is_hot_key).distinct()]
        )
    join_sides = [
        candidates.select(key, col("event_time").alias("at"), ranked_event),
        filter_not_null(df, key, time_col).select(
            key, col(time_col).alias("at"), struct("*").alias("row")
        ),
    ]
    windowed_df = with_time_ordered_window_columns(
        union_by_name(join_sides), key, ["at"], busy, latest=running_min("event")
    )
    within_tolerance = col("latest.event_time") >= shift_timestamp("at", -tolerance)
    match = struct(*(f"latest.{name}" for name in ("event_time", *take)))
    joined_df = filter_not_null(windowed_df, "row").select(
        "row.*", when(within_tolerance, match).alias("match")
    )
    return union_by_name(
        [joined_df, df.filter(col(key).isNull() | col(time_col).isNull())]
    )


def sum_points_in_ranges(
    ranges: DataFrame, points: DataFrame, sum_cols: Sequence[str], axis: RangeAxis
) -> DataFrame:
    """For each range, sum `sum_cols` over the points with the same key that fall within it.

    Ranges must be distinct rows with integer bounds `low` (inclusive) and `high` (exclusive);
    points have a `position`. Each total is the running sum at `high` minus that at `low`.
    """
    endpoints = _explode_range_endpoints(ranges).select(
        *axis.keys, "position", "sign", struct(*ranges.columns).alias("range")
    )
    running_sums = _sweep(
        endpoints, points.select(*axis.keys, "position", *sum_cols), sum_cols, axis
    )
    totals = [
        F.sum(-col("sign") * col(f"running_{name}")).alias(name) for name in sum_cols
    ]
    return (
        filter_not_null(running_sums, "sign")
        .groupBy("range")
        .agg(*totals)
        .select("range.*", *sum_cols)
    )


def sum_ranges_at_points(
    points: DataFrame, ranges: DataFrame, sum_cols: Sequence[str], axis: RangeAxis
) -> DataFrame:
    """For each point, sum `sum_cols` over the ranges with the same key that contain it.

    A range's values are added at its start and subtracted at its end, so they should be integers
    or decimals to avoid floating-point error.
    """
    deltas = [(col("sign") * col(name)).alias(name) for name in sum_cols]
    endpoints = _explode_range_endpoints(ranges).select(
        *axis.keys, "position", "sign", *deltas
    )
    running_sums = _sweep(endpoints, points, sum_cols, axis)
    totals = [col(f"running_{name}").alias(name) for name in sum_cols]
    return running_sums.filter(col("sign").isNull()).select(*points.columns, *totals)


def _explode_range_endpoints(ranges: DataFrame) -> DataFrame:
    """Explode each range into a start row with sign 1 and an exclusive end row with sign -1."""
    start = struct(col("low").alias("position"), lit(1).alias("sign"))
    end = struct(greatest("low", "high").alias("position"), lit(-1).alias("sign"))
    endpoints = ranges.select("*", inline(array(start, end)))
    # A narrow type prevents precision loss when Spark multiplies a decimal by the sign.
    return endpoints.withColumn("sign", col("sign").cast("tinyint"))


def _sweep(
    endpoints: DataFrame, points: DataFrame, sum_cols: Sequence[str], axis: RangeAxis
) -> DataFrame:
    endpoints_first = col("sign").isNull()
    return with_window_columns(
        union_by_name([endpoints, points]),
        axis.keys,
        ["position", endpoints_first],
        floor(col("position") / axis.chunk_width),
        axis.busy,
        **{f"running_{name}": running_sum(name) for name in sum_cols},
    )

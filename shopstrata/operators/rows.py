"""DataFrame helpers for filters, joins, unions and timestamp bounds."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from shopstrata.functions.numbers import zero_if_null


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this pushes down to Parquet."""
    conditions = [col(name).isNotNull() for name in columns]
    return df.filter(reduce(and_, conditions)) if conditions else df


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with a match in `keys`, using null-safe equality on all its columns."""
    return _null_safe_join(df, keys, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in `keys`, using null-safe equality on all its columns."""
    return _null_safe_join(df, keys, "left_anti")


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def sum_by(frames: Sequence[DataFrame], *keys: str) -> DataFrame:
    """Union DataFrames, group by `keys` and sum all other columns, replacing null sums with 0."""
    df = union_by_name(frames)
    sums = [
        zero_if_null(F.sum(name)).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*sums)


def earliest(df: DataFrame, time_col: str) -> Column:
    """Eagerly compute the minimum `time_col` as a literal, which lets Parquet scans skip files."""
    return _collect_timestamp_literal(df, F.min(time_col))


def latest(df: DataFrame, time_col: str) -> Column:
    """Eagerly compute the maximum `time_col` as a literal, which is null if `df` is empty."""
    return _collect_timestamp_literal(df, F.max(time_col))


def _collect_timestamp_literal(df: DataFrame, agg_expr: Column) -> Column:
    return timestamp_micros(
        lit(df.agg(unix_micros(agg_expr)).first()[0]).cast("bigint")
    )


def _null_safe_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed_keys = keys.toDF(*(f"_key_{name}" for name in keys.columns))
    join_conditions = [
        col(name).eqNullSafe(col(f"_key_{name}")) for name in keys.columns
    ]
    return df.join(renamed_keys, join_conditions, how)

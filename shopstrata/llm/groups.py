"""Aggregate by key and join the results back to the input rows, salting keys to handle skew."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from shopstrata.llm import tasks
from shopstrata.sources.scratch import materialize

ROWS_PER_SALT = 100_000
MAX_SALTED_GROUPS = 100_000
# Approximate number of rows sampled per salt when estimating group sizes.
_SAMPLES_PER_SALT = 200


def aggregate_groups(
    rows: DataFrame, key: str, *aggs: Column, having: str = "true"
) -> DataFrame:
    """Compute `size` and `aggs` per key, filter by `having` and materialize the result."""
    return materialize(
        rows.groupBy(key).agg(count("*").alias("size"), *aggs).filter(having)
    )


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join `rows`, which must have an `id` column, with the output of `aggregate_groups`.

    `groups` is broadcast if it is small. Otherwise, the rows of each skewed group are salted by id,
    with the number of salts proportional to the group's size. Only the skewed keys are broadcast,
    and the number of rows per salt grows so that at most `MAX_SALTED_GROUPS` groups are salted.
    """
    n_groups, total = groups.agg(count("*"), F.sum("size")).first()
    if n_groups <= tasks.MAX_BROADCAST_ROWS:
        return rows.join(broadcast(groups), key)
    n_salts = _num_salts(total)
    skewed_keys = groups.select(key, n_salts.alias("salts")).filter("salts > 1")
    salt = coalesce(pmod(xxhash64("id"), col("salts")), lit(0))
    salted = rows.join(broadcast(skewed_keys), key, "left").withColumn("salt", salt)
    replicated = groups.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "salt"]).drop("salt", "salts")


def look_up(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join `rows` with a materialized lookup table that has one row per key.

    Rows with a skewed key, matched or not, are salted by their source partition id. This spreads
    out even identical rows and is deterministic across task retries. Group sizes are estimated
    from a sample, since they only affect how the work is distributed.
    """
    fraction = min(1.0, _SAMPLES_PER_SALT / ROWS_PER_SALT)
    sampled_groups = rows.sample(fraction, seed=0).groupBy(key)
    sizes = sampled_groups.agg((count("*") / fraction).alias("size"))
    sizes = materialize(sizes.filter(col("size") > ROWS_PER_SALT))
    total = sizes.agg(F.sum("size")).first()[0]
    if not total:
        return rows.join(lookup_df, key, "left")

    n_salts_col = tasks.temp_column_name()
    salt_col = tasks.temp_column_name()
    skewed_keys = broadcast(sizes.select(key, _num_salts(total).alias(n_salts_col)))
    n_salts = coalesce(n_salts_col, lit(1))
    salted, replicated = (
        df.join(skewed_keys, key, "left").withColumn(salt_col, salt).drop(n_salts_col)
        for df, salt in (
            (rows, spark_partition_id() % n_salts),
            (lookup_df, explode(sequence(lit(0), n_salts - 1))),
        )
    )
    return salted.join(replicated, [key, salt_col], "left").drop(salt_col)


def _num_salts(total: float) -> Column:
    return F.ceil(col("size") / max(ROWS_PER_SALT, ceil(total / MAX_SALTED_GROUPS)))

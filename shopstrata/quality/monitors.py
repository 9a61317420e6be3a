"""Monitor the bronze tables for outages, volume spikes, bot traffic and hot keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    least,
    length,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from shopstrata.functions.numbers import zero_if_null
from shopstrata.functions.times import (
    to_micros,
    shift_timestamp,
    time_bucket_start,
    time_bucket,
)
from shopstrata.operators.clicks import distinct_clicks
from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.schemas import CLICK_COLUMNS, CLICKS, ORDERS
from shopstrata.sources.export import BRONZE_NAMES, Export
from shopstrata.sources.scratch import materialize

_HOURS_PER_DAY = 24
_HOURS_PER_CHUNK = 2400


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns."""
    return [name for name, sql_type in df.dtypes if sql_type == "string"]


def profile_string_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, length range and mode of each string column."""
    columns = get_string_columns(df)
    unpivoted_df = df.unpivot([], columns, "column_name", "value")
    value_counts = unpivoted_df.groupBy("column_name", "value").count()
    # Ensure each column has an output row even when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name"), lit(0).alias("count")
    )
    value = col("value")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-col("count")).alias("rank"), value))
    )
    return (
        union_by_name([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(value.isNull(), col("count"))).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zero_if_null(-most_frequent["rank"]).alias("top_count"),
        )
    )


def hourly_volume(click_events: DataFrame, days: int = 7, factor: int = 3) -> DataFrame:
    """Compare click counts per UTC hour, including empty hours, with a rolling baseline.

    The baseline is the median for the same hour over the previous `days` days. Hours that deviate
    by more than a factor of `factor` get an alert. A high `repeated_rows` count suggests a replay.
    """
    occurrences = (
        filter_not_null(click_events, "event_time").groupBy(*CLICK_COLUMNS).count()
    )
    hourly_counts = occurrences.groupBy(time_bucket("event_time").alias("hour")).agg(
        count("*").alias("click_count"), F.sum(col("count") - 1).alias("repeated_rows")
    )
    hourly_counts = materialize(hourly_counts)
    # Add each count to the history of the same hour on later days; missing hours had zero clicks.
    day_offsets = sequence(lit(1), lit(days))
    history = (
        hourly_counts.select("*", explode(day_offsets).alias("later"))
        .groupBy((col("hour") + col("later") * _HOURS_PER_DAY).alias("hour"))
        .agg(sort_array(collect_list("click_count"), asc=False).alias("earlier"))
    )
    hours = (
        _build_hour_spine(hourly_counts).join(hourly_counts, "hour", "left").fillna(0)
    )
    hours = hours.join(history, "hour", "left")
    has_full_history = col("hour") - col("first") >= days * _HOURS_PER_DAY
    baseline = when(has_full_history, zero_if_null(get("earlier", (days - 1) // 2)))
    click_count = col("click_count")
    alert = when(click_count * factor < baseline, "low").when(
        (baseline > 0) & (click_count > baseline * factor), "high"
    )
    return hours.select(
        time_bucket_start(col("hour")).alias("hour_start"),
        "click_count",
        "repeated_rows",
        baseline.alias("baseline"),
        alert.alias("alert"),
    )


def bursting_users(
    click_events: DataFrame, limit: int = 30, period: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return users with at least `limit` clicks within one `period`, along with their peak burst.

    A burst spans at most two buckets of length `period`, so one contains at least half its clicks.
    Only users with such a bucket are evaluated in full. Their clicks are partitioned into time
    chunks, and clicks within one period of the next chunk are replicated into it so that each
    chunk can be processed independently.
    """
    valid_clicks = filter_not_null(click_events, "user_id", "event_time")
    bucket_counts = valid_clicks.groupBy(
        "user_id", time_bucket("event_time", period)
    ).count()
    candidates = materialize(
        bucket_counts.filter(col("count") * 2 >= limit).select("user_id").distinct()
    )

    chunk_length = 2 * period
    event_chunk = time_bucket("event_time", chunk_length)
    overlap_chunk = time_bucket(shift_timestamp("event_time", period), chunk_length)
    clicks = distinct_clicks(
        valid_clicks.join(candidates, "user_id", "left_semi")
    ).select(
        "user_id",
        "event_time",
        explode(sequence(event_chunk, overlap_chunk)).alias("chunk"),
    )
    # Spark recomputes a sliding window frame for every row; two cumulative frames take a pass each.
    running_window = Window.partitionBy("user_id", "chunk").orderBy(
        unix_micros("event_time")
    )
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -to_micros(period)
    )
    burst_size = count("*").over(running_window) - count("*").over(expired_window)
    bursts = clicks.withColumn("burst", burst_size).filter(col("chunk") == event_chunk)
    return (
        bursts.groupBy("user_id")
        .agg(
            F.max("burst").alias("peak_clicks"),
            min_by("event_time", struct(-col("burst"), "event_time")).alias(
                "peak_time"
            ),
            count_if(col("burst") >= limit).alias("burst_clicks"),
            count("*").alias("click_count"),
        )
        .filter(col("peak_clicks") >= limit)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find non-null values in at least a `min_support` fraction of rows, using bounded memory.

    A frequent-items sketch yields at most 2 / `min_support` candidates per column, with no false
    negatives. A second scan counts only those candidates, so `estimated_rows` is exact.
    """
    candidates = df.stat.freqItems(list(columns), min_support / 2).first()
    total_rows = df.count()
    candidate_exprs = [
        when(col(name).isin(values), col(name)).alias(name)
        for name, values in zip(columns, candidates, strict=True)
    ]
    unpivoted_df = df.select(*candidate_exprs).unpivot(
        [], list(columns), "column_name", "hot_value"
    )
    return (
        filter_not_null(unpivoted_df, "hot_value")
        .groupBy("column_name", "hot_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
        .filter(try_divide("estimated_rows", "total_rows") >= min_support)
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of both bronze tables."""
    export = Export(spark, data_dir)
    tables = {
        BRONZE_NAMES[CLICKS.name]: export.click_events(),
        BRONZE_NAMES[ORDERS.name]: export.order_events(),
    }
    return union_by_name(
        [
            profile_string_columns(df).select(lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        ]
    )


def hourly_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly click counts with alerts for outages and volume spikes."""
    return hourly_volume(Export(spark, data_dir).click_events())


def click_burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose click rate suggests bot activity."""
    return bursting_users(Export(spark, data_dir).click_events())


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hot user, session and page keys in the clicks table that will skew downstream jobs."""
    click_events = Export(spark, data_dir).click_events()
    return find_heavy_hitters(click_events, ["user_id", "session_id", "page"])


def _build_hour_spine(hourly_counts: DataFrame) -> DataFrame:
    """Generate every hour index from the earliest in `hourly_counts` (`first`) to the latest.

    Hours are generated in chunks distributed across partitions, so an outlier timestamp cannot
    cause an oversized array or a skewed task.
    """
    bounds = hourly_counts.agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    chunk_start = explode(sequence("first", "last", lit(_HOURS_PER_CHUNK))).alias(
        "start"
    )
    num_partitions = bounds.sparkSession.sparkContext.defaultParallelism
    chunks = bounds.select("*", chunk_start).repartition(num_partitions)
    chunk_end = least(col("start") + _HOURS_PER_CHUNK - 1, col("last"))
    return chunks.select(explode(sequence("start", chunk_end)).alias("hour"), "first")

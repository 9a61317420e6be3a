"""Order history: the commit log, time travel and change feeds."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from shopstrata.functions.numbers import zero_if_null
from shopstrata.functions.shop import order_event_sort_key
from shopstrata.functions.times import (
    HOUR,
    timestamp_literal,
    seconds_between,
    time_bucket,
    utc_day,
)
from shopstrata.operators.ordered import (
    lead_struct,
    with_window_columns,
    with_time_ordered_window_columns,
    lag_struct,
    running_sum,
)
from shopstrata.operators.orders import current_orders, get_status_transitions
from shopstrata.operators.skew import busy_keys
from shopstrata.schemas import SNAPSHOT_COLUMNS
from shopstrata.sources.export import Export
from shopstrata.sources.partitioning import Partitioning
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import Table
from shopstrata.sources.warehouse import Warehouse


def compute_commit_sizes(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Return each snapshot with its added row count and the running total at its commit time."""
    added_counts = events.groupBy("snapshot_id").count()
    commit_sizes = snapshots.join(added_counts, "snapshot_id", "left").select(
        *SNAPSHOT_COLUMNS, zero_if_null("count").alias("added_rows")
    )
    return with_window_columns(
        commit_sizes,
        [],
        ["committed_at"],
        time_bucket("committed_at"),
        total_rows=running_sum("added_rows"),
    )


def compute_freshness(
    snapshots: DataFrame, events: DataFrame, max_delay: timedelta = HOUR
) -> DataFrame:
    """Report ingestion delay and the longest gap between commits for each UTC commit day.

    A row is stale if it was committed more than `max_delay` after its event_time. Empty commits
    are ignored, so a writer that is running but receiving no data still shows as a gap.
    """
    delay = seconds_between("event_time", "committed_at")
    commit_stats = materialize(
        events.join(snapshots, "snapshot_id")
        .groupBy("committed_at")
        .agg(
            count("*").alias("added_rows"),
            count_if(delay > max_delay.total_seconds()).alias("stale_rows"),
            F.max(delay).alias("delay"),
        )
    )
    time_col = "committed_at"
    with_previous = with_window_columns(
        commit_stats, [], [time_col], time_bucket(time_col), before=lag_struct(time_col)
    )
    return with_previous.groupBy(utc_day(time_col).alias("day")).agg(
        *(F.sum(name).alias(name) for name in ("added_rows", "stale_rows")),
        F.max("delay").alias("max_delay_seconds"),
        F.max(seconds_between(f"before.{time_col}", time_col)).alias(
            "longest_gap_seconds"
        ),
    )


def compute_partition_sizes(table: Table) -> DataFrame:
    """Count rows and files per partition (load, day or bucket), most recently written first."""
    top_partition_col, *_ = Partitioning(table.spec).columns
    return (
        table.stored_rows()
        .groupBy(top_partition_col)
        .agg(
            F.max("_metadata.file_modification_time").alias("written_at"),
            count("*").alias("written_rows"),
            count_distinct("_metadata.file_path").alias("files"),
        )
        .orderBy(desc("written_at"))
    )


def orders_as_of(
    order_events: DataFrame, snapshots: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the state of each order using only events committed at or before `as_of`."""
    visible_snapshots = snapshots.filter(
        col("committed_at") <= timestamp_literal(as_of)
    )
    return current_orders(
        order_events.join(visible_snapshots, "snapshot_id", "left_semi")
    )


def order_changes(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Return old and new values for orders that are new or changed buyer, status or amount."""
    tracked_fields = struct("user_id", col("current_status").alias("status"), "amount")
    old_states = old_orders.select("order_id", tracked_fields.alias("old"))
    new_states = new_orders.select("order_id", tracked_fields.alias("new"))
    value_cols = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in ("user_id", "status", "amount")
        for side in ("old", "new")
    ]
    change_type = when(col("old").isNull(), "insert").otherwise("update")
    return (
        new_states.join(old_states, "order_id", "left")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("order_id", change_type.alias("change"), *value_cols)
    )


def status_periods(order_events: DataFrame) -> DataFrame:
    """Build SCD Type 2 order history: one version per status change, valid until the next."""
    hot_keys = busy_keys("order_id", order_events)
    period_starts = (
        get_status_transitions(order_events, hot_keys)
        .filter(~col("status").eqNullSafe(col("before.status")))
        .drop("before")
    )
    periods = with_time_ordered_window_columns(
        period_starts,
        "order_id",
        order_event_sort_key(),
        hot_keys,
        version=running_sum(lit(1)),
        after=lead_struct("event_time"),
    )
    return periods.select(
        "order_id",
        col("version").cast("int"),
        "status",
        col("event_time").alias("valid_from"),
        col("after.event_time").alias("valid_to"),
        col("after").isNull().alias("is_current"),
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits to the bronze order table, with its row count after each."""
    export = Export(spark, data_dir)
    return compute_commit_sizes(export.order_snapshots(), export.order_events())


def bronze_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily freshness metrics for the bronze order table."""
    export = Export(spark, data_dir)
    return compute_freshness(export.order_snapshots(), export.order_events())


def orders_time_travel(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 4, 6, tzinfo=UTC),
) -> DataFrame:
    """Return the order table as of the given timestamp."""
    export = Export(spark, data_dir)
    return orders_as_of(export.order_events(), export.order_snapshots(), as_of)


def order_change_feed(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2026, 4, 6, tzinfo=UTC),
    until: datetime = datetime(2026, 4, 27, tzinfo=UTC),
) -> DataFrame:
    """Write order changes between two timestamps for downstream systems, and return them."""
    changes = order_changes(
        orders_time_travel(spark, data_dir, since),
        orders_time_travel(spark, data_dir, until),
    )
    return Warehouse.scratch(spark).save("outbox.order_changes", changes)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order status history table."""
    periods = status_periods(Export(spark, data_dir).order_events())
    return Warehouse.scratch(spark).save("silver.order_status_history", periods)

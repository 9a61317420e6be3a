"""Erase users from the core tables, including updates to their orders that have no user_id."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from shopstrata.functions.times import timestamp_literal, utc_day
from shopstrata.operators.orders import order_states
from shopstrata.operators.rows import (
    filter_not_null,
    semi_join,
    union_by_name,
    sum_by,
    anti_join,
)
from shopstrata.plans.refresh import refresh_all, refresh_summary, summary_is_current
from shopstrata.schemas import (
    BRONZE_CLICKS,
    BRONZE_ORDERS,
    CORE_TABLES,
    SILVER_CLICKS,
    SILVER_ORDERS,
)
from shopstrata.session import run_concurrently
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import materialize, staged
from shopstrata.sources.tables import Table
from shopstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def erase_users(warehouse: Warehouse, users: DataFrame) -> list[str]:
    """Delete the clicks of each user_id in `users` and all events of any order referencing one.

    Only affected partitions are rewritten, after which gold is recomputed. An interrupted run is
    completed by the next one. Jobs never delete files written by another run, so this returns the
    directories outside the tables that may still contain erased rows. The erasure is complete
    only once an operator has removed them.
    """
    with staged(
        filter_not_null(users, "user_id").select("user_id").distinct()
    ) as user_ids:
        run_concurrently(
            warehouse.spark,
            lambda: _erase_clicks(warehouse.table(BRONZE_CLICKS), user_ids),
            lambda: _erase_clicks(warehouse.table(SILVER_CLICKS), user_ids),
            lambda: _erase_orders(warehouse, user_ids),
        )
        if not summary_is_current(warehouse):
            refresh_summary(warehouse)
        tables = [warehouse.table(spec) for spec in CORE_TABLES.values()]
        if remaining_count := semi_join(
            union_by_name([t.read().select("user_id") for t in tables]), user_ids
        ).count():
            raise RuntimeError(
                f"{remaining_count} rows of listed users have landed during the erasure."
            )

    orphaned_dirs = []
    for table in tables:
        table.retire_replaced()
        orphaned_dirs += table.superseded_folders() + table.unfinished_folders()
    log.info(
        "No listed user remains in the tables; %d old folders must still go",
        len(orphaned_dirs),
    )
    return orphaned_dirs


def find_inactive_users(
    click_events: DataFrame, order_events: DataFrame, since: datetime
) -> DataFrame:
    """Return the users whose latest non-null event_time is before `since`."""
    events = union_by_name(
        [df.select("user_id", "event_time") for df in (click_events, order_events)]
    )
    last_seen = (
        filter_not_null(events, "user_id")
        .groupBy("user_id")
        .agg(F.max("event_time").alias("time"))
    )
    return last_seen.filter(col("time") < timestamp_literal(since)).select("user_id")


def user_erasure(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2026, 4, 6, tzinfo=UTC),
) -> DataFrame:
    """Return row counts per table and day before and after erasing inactive users."""
    export = Export(spark, data_dir)
    warehouse = export.copied_warehouse()
    refresh_all(warehouse)
    counts_before = materialize(
        _aggregate_by_table_and_day(warehouse, count("*").alias("rows_before"))
    )
    erase_users(
        warehouse,
        find_inactive_users(export.click_events(), export.order_events(), since),
    )
    agg_exprs = [
        count("*").alias("rows_after"),
        count_distinct("user_id").alias("users_after"),
    ]
    return sum_by(
        [counts_before, _aggregate_by_table_and_day(warehouse, *agg_exprs)],
        "table_name",
        "day",
    )


def _erase_clicks(table: Table, users: DataFrame) -> None:
    table.delete(semi_join(table.stored_rows(), users), ["user_id"])


def _erase_orders(warehouse: Warehouse, users: DataFrame) -> None:
    """Delete the users' orders, bronze last because a rerun needs it to find all of them."""
    bronze = warehouse.table(BRONZE_ORDERS)
    silver = warehouse.table(SILVER_ORDERS)
    order_users = union_by_name(
        [table.read().select("order_id", "user_id") for table in (bronze, silver)]
    )
    with staged(
        semi_join(order_users, users).select("order_id").distinct()
    ) as order_ids:
        # Events with a null order_id form one order; rebuild it without the erased users' events.
        retained_events = anti_join(bronze.read().filter("order_id IS NULL"), users)
        rebuilt_order = order_states(semi_join(retained_events, order_ids)).withColumn(
            "is_deleted", lit(False)
        )
        silver.upsert(
            union_by_name(
                [rebuilt_order, order_ids.withColumn("is_deleted", lit(True))]
            )
        )
        events = bronze.stored_rows()
        events_to_delete = semi_join(events, users).union(
            semi_join(events, filter_not_null(order_ids, "order_id"))
        )
        bronze.delete(events_to_delete, ["order_id", "user_id"])


def _aggregate_by_table_and_day(warehouse: Warehouse, *agg_exprs: Column) -> DataFrame:
    def tag_with_table_and_day(table_name: str, df: DataFrame) -> DataFrame:
        time_cols = [
            col(name)
            for name in ("event_time", "last_event_time")
            if name in df.columns
        ]
        day = utc_day(coalesce(*time_cols, lit(None).cast("timestamp")))
        return df.select(
            lit(table_name).alias("table_name"), day.alias("day"), "user_id"
        )

    tables = [
        tag_with_table_and_day(name, warehouse.read(spec))
        for name, spec in CORE_TABLES.items()
    ]
    return union_by_name(tables).groupBy("table_name", "day").agg(*agg_exprs)

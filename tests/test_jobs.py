"""Batch job tests on a persistent warehouse: reruns, failures, and incremental vs. full refresh."""

from datetime import date

import duckdb
import pytest
from pyspark.sql.functions import monotonically_increasing_id

from shopstrata.functions.times import utc_day
from shopstrata.operators.messages import valid_events
from shopstrata.plans import bronze, incremental, inspection, maintenance, refresh
from shopstrata.schemas import (
    BRONZE_CLICKS,
    BRONZE_ORDERS,
    CLICKS,
    FEEDS,
    GOLD_USERS,
    ORDERS,
    SILVER_CLICKS,
    SILVER_ORDERS,
)
from shopstrata.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, rows
from tests.helpers import (
    INJECTED_FAILURE_MESSAGE,
    FaultInjectingWarehouse,
    at,
    make_events_df,
    local,
    reopen_warehouse,
)

DERIVED_TABLES = {
    "silver_clicks_refresh": SILVER_CLICKS,
    "silver_orders_refresh": SILVER_ORDERS,
    "gold_user_summary": GOLD_USERS,
}


def assert_matches_full_refresh(warehouse, export) -> None:
    for name, spec in DERIVED_TABLES.items():
        assert_matches_sql(warehouse.read(spec).drop("origin"), name, export.folder)


def get_derived_table_files(warehouse) -> list[set[str]]:
    return [set(warehouse.read(spec).inputFiles()) for spec in DERIVED_TABLES.values()]


def placed(spark, user_id: str, minutes: int, order_id: str = "o", amount: float = 5.0):
    event = {
        "order_id": order_id,
        "user_id": user_id,
        "amount": amount,
        "event_time": at(minutes),
    }
    return make_events_df(spark, ORDERS, event)


def append_third_to_bronze(warehouse, export, split_index: int) -> None:
    """Append a third of the export's rows to bronze; duplicate rows go to different splits."""
    in_split = monotonically_increasing_id() % 3 == split_index
    warehouse.table(BRONZE_CLICKS).append(export.click_events().filter(in_split))
    warehouse.table(BRONZE_ORDERS).append(export.order_events().filter(in_split))


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_rebuild_overwrites_bronze_with_valid_topic_messages(filled, awkward, feed):
    row_count = bronze.rebuild(filled, feed, awkward.topic(feed))
    rebuilt_df = reopen_warehouse(filled).read(feed.bronze)
    assert (
        assert_matches_sql(rebuilt_df, f"rebuild_bronze_{feed.name}", awkward.folder)
        == row_count
    )


def test_refresh_reports_row_counts_and_deduplicates_bronze_rows(filled, awkward):
    clicks = awkward.click_events()
    assert refresh.refresh_clicks(filled) == (clicks.count(), clicks.distinct().count())
    append_third_to_bronze(filled, awkward, 0)
    refresh.refresh_all(filled)
    assert_matches_full_refresh(filled, awkward)


@pytest.mark.parametrize(
    "unwritten", [SILVER_ORDERS, GOLD_USERS], ids=lambda spec: spec.name
)
def test_incremental_matches_full_refresh_after_failure_and_compaction(
    warehouse, awkward, unwritten
):
    append_third_to_bronze(warehouse, awkward, 0)
    incremental.catch_up_with_bronze(warehouse)
    append_third_to_bronze(warehouse, awkward, 1)
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        incremental.catch_up_with_bronze(
            FaultInjectingWarehouse(warehouse, before=unwritten)
        )
    append_third_to_bronze(warehouse, awkward, 2)
    for spec in (BRONZE_ORDERS, SILVER_CLICKS):
        maintenance.compact(warehouse.table(spec))
    incremental.catch_up_with_bronze(reopen_warehouse(warehouse))

    assert_matches_full_refresh(warehouse, awkward)


def test_incremental_matches_full_refresh_without_replacing_tables(warehouse, awkward):
    table_dirs = set()
    for split_index in range(3):
        append_third_to_bronze(warehouse, awkward, split_index)
        incremental.catch_up_with_bronze(reopen_warehouse(warehouse))
        table_dirs |= {
            warehouse.locate(spec).folder for spec in DERIVED_TABLES.values()
        }
    assert_matches_full_refresh(warehouse, awkward)
    assert len(table_dirs) == len(DERIVED_TABLES)


def test_small_batch_prunes_unaffected_partitions_and_buckets(spark, filled):
    refresh.refresh_all(filled)
    click = {"user_id": "newcomer", "timestamp": "2026-04-06T10:00:00Z"}
    clicks = make_events_df(spark, CLICKS, click)
    orders = placed(spark, "newcomer", 0, "first")
    corrupted_count = 0
    for table, batch in zip(
        map(filled.table, DERIVED_TABLES.values()), (clicks, orders, clicks)
    ):
        partitioning = table._partitioning().within_load()
        target_partition = (
            partitioning.assign(batch).select(partitioning.path()).first()[0]
        )
        for file in local(table.folder).rglob("*.parquet"):
            if file.parent.name != target_partition:
                # Corrupt the file so that the update fails if it is read.
                file.write_bytes(b"unreadable")
                corrupted_count += 1
    incremental.apply_events(filled, clicks, orders)
    assert corrupted_count > 20
    actual_df = filled.table(GOLD_USERS).lookup(clicks.select("user_id"))
    assert rows(actual_df) == [("newcomer", 1, 1, 5.0, 1.0)]


def test_revenue_keeps_precision_when_large_amount_is_retracted(spark, warehouse):
    batches = [
        placed(spark, "a", 9, "small", 0.1),
        placed(spark, "a", 9, "huge", 1e19),
        placed(spark, "b", 1, "huge", 0.2),
    ]
    for orders in batches:
        incremental.apply_events(warehouse, make_events_df(spark, CLICKS), orders)
    assert rows(warehouse.read(GOLD_USERS), "user_id", "total_revenue") == [
        ("a", 0.1),
        ("b", 0.2),
    ]


def test_silver_only_change_propagates_to_gold(spark, warehouse):
    incremental.catch_up_with_bronze(warehouse)
    incremental.apply_events(
        warehouse, make_events_df(spark, CLICKS), placed(spark, "first", 9)
    )
    incremental.upsert_orders(warehouse, placed(spark, "earlier", 1))
    incremental.catch_up_with_bronze(warehouse)
    assert rows(warehouse.read(GOLD_USERS), "user_id", "total_orders") == [
        ("earlier", 1)
    ]


def test_slow_append_reaches_silver_after_concurrent_append_and_update(
    spark, warehouse
):
    slow_table = warehouse.table(BRONZE_ORDERS)
    original_write = slow_table._written

    def write_after_concurrent_update(*args):
        other_warehouse = reopen_warehouse(warehouse)
        other_warehouse.table(BRONZE_ORDERS).append(placed(spark, "u", 0, "quick"))
        incremental.catch_up_with_bronze(other_warehouse)
        return original_write(*args)

    slow_table._written = write_after_concurrent_update
    slow_table.append(placed(spark, "u", 0, "slow"))
    incremental.catch_up_with_bronze(warehouse)
    assert rows(warehouse.read(SILVER_ORDERS), "order_id") == [("quick",), ("slow",)]


def test_duckdb_row_counts_by_path_match_after_refresh_and_compaction(filled, awkward):
    refresh.refresh_all(filled)
    append_third_to_bronze(filled, awkward, 0)
    reopened = reopen_warehouse(filled)
    assert maintenance.compact(reopened.table(BRONZE_ORDERS))
    refresh.refresh_all(reopened)
    for table in map(reopened.table, (BRONZE_ORDERS, *DERIVED_TABLES.values())):
        relation = duckdb.read_parquet(f"{local(table.folder)}/**/*.parquet")
        assert len(relation) == table.read().count()


def test_incremental_pipeline_supports_orc(spark, warehouse, awkward):
    orc_warehouse = Warehouse(
        spark, warehouse.root, warehouse.prefix, file_format="orc"
    )
    for split_indices in ([0], [1, 2]):
        for split_index in split_indices:
            append_third_to_bronze(orc_warehouse, awkward, split_index)
        incremental.catch_up_with_bronze(orc_warehouse)
    assert_matches_full_refresh(orc_warehouse, awkward)
    assert not list(local(orc_warehouse.root).rglob("*.parquet"))


def test_update_is_noop_without_new_data_and_recomputes_after_backfill(filled, awkward):
    incremental.catch_up_with_bronze(filled)
    initial_files = get_derived_table_files(filled)
    incremental.catch_up_with_bronze(filled)
    assert get_derived_table_files(filled) == initial_files

    bronze.backfill_clicks(
        filled, awkward.topic(CLICKS), date(2026, 4, 1), date(2026, 4, 1)
    )
    incremental.catch_up_with_bronze(filled)
    assert (
        filled.read(SILVER_CLICKS)
        .filter(utc_day("event_time") == date(2026, 4, 1))
        .isEmpty()
    )
    assert filled.read(GOLD_USERS).filter("user_id = 'c00'").isEmpty()


def test_replaying_events_writes_no_rows(filled, awkward):
    refresh.refresh_all(filled)
    events = [valid_events(awkward.topic(feed).read(), feed) for feed in FEEDS]
    file_snapshots = [get_derived_table_files(filled)]
    for _ in range(2):
        incremental.apply_events(filled, *events)
        file_snapshots.append(get_derived_table_files(filled))
    assert all(
        initial != applied == replayed
        for initial, applied, replayed in zip(*file_snapshots)
    )


def test_attached_table_is_reread_on_update_and_is_read_only(spark, warehouse, awkward):
    table_name = f"{warehouse.prefix}outside_orders"
    awkward.order_events().limit(5).write.saveAsTable(table_name)
    warehouse.attach(BRONZE_ORDERS, table_name)
    warehouse.attach_files(
        BRONZE_CLICKS, f"{awkward.folder}/bronze_clickstream.parquet"
    )
    incremental.catch_up_with_bronze(warehouse)
    awkward.order_events().write.insertInto(table_name)
    incremental.catch_up_with_bronze(warehouse)

    assert_matches_full_refresh(warehouse, awkward)
    with pytest.raises(ValueError, match="can only be read"):
        bronze.rebuild(warehouse, ORDERS, awkward.topic(ORDERS))


@pytest.mark.parametrize(
    ("count", "wanted"),
    [
        (2, [(1, "buyer", 0, 1), (2, "visitor", 1, 0)]),
        (3, [(1, "buyer", 0, 1), (2, "visitor", 1, 0), (3, None, 1, 0)]),
    ],
)
def test_top_users_ranks_visitors_above_users_with_negative_revenue(
    spark, count, wanted
):
    clicks = make_events_df(spark, CLICKS, *[{"user_id": "visitor"}, {}] * 2)
    orders = make_events_df(
        spark,
        ORDERS,
        {"order_id": "a", "user_id": "buyer", "amount": 1.0},
        {"order_id": "b", "user_id": "refunded", "amount": -1.0},
        {"order_id": "c"},
    )
    top_users = inspection.top_users_of_events(clicks, orders, count)
    assert rows(top_users, "place", "user_id", "total_clicks", "total_orders") == wanted

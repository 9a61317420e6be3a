"""Test erasure, retention, schema evolution, star schema and external catalogs on synthetic data."""

from datetime import UTC, datetime

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shopstrata.plans import (
    erasure,
    incremental,
    maintenance,
    refresh,
    retention,
    sales_star,
)
from shopstrata.plans.catalog_load import LAYERS, CatalogTables
from shopstrata.schemas import (
    BRONZE_CLICKS,
    BRONZE_ORDERS,
    CLICK_COLUMNS,
    CLICKS,
    GOLD_USERS,
    ORDERS,
    SILVER_CLICKS,
    SILVER_ORDERS,
)
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming import evolution
from tests.comparison import assert_matches_sql, rows
from tests.helpers import (
    INJECTED_FAILURE_MESSAGE,
    FakeBroker,
    FaultInjectingWarehouse,
    at,
    make_events_df,
    local,
    reopen_warehouse,
)


def make_order_event(
    order_id: str | None, minutes: float, user_id: str | None = None, **fields
) -> dict:
    return {
        "order_id": order_id,
        "user_id": user_id,
        "event_time": at(minutes),
        **fields,
    }


@pytest.fixture
def small_shop(spark, warehouse) -> Warehouse:
    clicks = [
        {"user_id": user_id, "session_id": "shared"}
        for user_id in ("gone", "stays", "stays")
    ]
    order_events = [
        make_order_event("theirs", 0, "gone", amount=1.0),
        make_order_event("theirs", 1, status="paid"),
        make_order_event("contested", 0, "stays", amount=2.0),
        make_order_event("contested", 1, "gone"),
        make_order_event("kept", 0, "stays", amount=4.0),
        make_order_event(None, 0, "gone", amount=8.0),
        make_order_event(None, 1, "stays", amount=16.0),
    ]
    warehouse.table(BRONZE_CLICKS).append(make_events_df(spark, CLICKS, *clicks))
    warehouse.table(BRONZE_ORDERS).append(make_events_df(spark, ORDERS, *order_events))
    refresh.refresh_all(warehouse)
    return warehouse


def assert_only_the_other_user_remains(warehouse: Warehouse) -> None:
    assert rows(warehouse.read(BRONZE_CLICKS), "user_id") == [("stays",)] * 2
    for spec in (BRONZE_ORDERS, SILVER_ORDERS):
        assert rows(warehouse.read(spec), "order_id", "amount") == [
            (None, 16.0),
            ("kept", 4.0),
        ]
    assert rows(warehouse.read(GOLD_USERS)) == [("stays", 1, 2, 20.0, 2.0)]


def test_erasure_removes_user_from_all_files_and_is_idempotent(spark, small_shop):
    users_df = spark.sql("SELECT explode(array('gone', NULL)) AS user_id")
    root = local(small_shop.root)
    assert erasure.erase_users(small_shop, users_df) == []
    assert_only_the_other_user_remains(small_shop)
    parquet_files = sorted(map(str, root.rglob("*.parquet")))
    all_rows = duckdb.read_parquet(
        parquet_files, union_by_name=True, hive_partitioning=False
    )
    assert all_rows.select("user_id").distinct().fetchall() == [("stays",)]
    erasure.erase_users(small_shop, users_df)
    assert sorted(map(str, root.rglob("*.parquet"))) == parquet_files


@pytest.mark.parametrize(
    "stop", [{"after": 2}, {"before": BRONZE_ORDERS}, {"before": GOLD_USERS}]
)
def test_rerun_completes_failed_erasure_and_reports_superseded_folders(
    spark, small_shop, stop
):
    users_df = spark.sql("SELECT 'gone' AS user_id")
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        erasure.erase_users(FaultInjectingWarehouse(small_shop, **stop), users_df)
    superseded = tuple(
        str(local(path))
        for path in erasure.erase_users(reopen_warehouse(small_shop), users_df)
    )
    assert_only_the_other_user_remains(small_shop)
    for file in map(str, local(small_shop.root).rglob("*.parquet")):
        erased_user_rows = (
            duckdb.read_parquet(file).filter("user_id = 'gone'").fetchall()
        )
        assert not erased_user_rows or file.startswith(superseded)


def test_rows_are_archived_exactly_once_across_failure_and_reruns(
    spark, filled, awkward, tmp_path
):
    archive = Warehouse(spark, str(tmp_path / "archive"), f"{filled.prefix}archive_")
    early_cutoff, late_cutoff = (datetime(2026, 4, day, tzinfo=UTC) for day in (6, 27))
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        retention.archive_bronze(
            FaultInjectingWarehouse(filled, before=BRONZE_CLICKS), archive, early_cutoff
        )
    archived_counts = []
    for cutoff in (early_cutoff, late_cutoff, late_cutoff):
        retention.archive_bronze(
            reopen_warehouse(filled), reopen_warehouse(archive), cutoff
        )
        archived_counts.append(archive.read(BRONZE_CLICKS).count())
    assert 0 < archived_counts[0] < archived_counts[1] == archived_counts[2]
    for feed, events_df in (
        (CLICKS, awkward.click_events()),
        (ORDERS, awkward.order_events()),
    ):
        combined_df = filled.read(feed.bronze).union(archive.read(feed.bronze))
        assert rows(combined_df) == rows(events_df, *feed.bronze.columns)

    with pytest.raises(ValueError, match="with its archive"):
        incremental.catch_up_with_bronze(filled)
    refresh.refresh_all(filled, archive)
    assert_matches_sql(filled.read(GOLD_USERS), "gold_user_summary", awkward.folder)


def test_schema_evolution_preserves_rows_and_enforces_new_field_types(
    spark, warehouse, tmp_path
):
    table = warehouse.table(BRONZE_CLICKS)
    broker = FakeBroker(spark, tmp_path)
    table.append(make_events_df(spark, CLICKS, {"user_id": "0"}))
    (old_file,) = table.read().inputFiles()
    payloads = [
        {"schema_version": 2, "retry": True, "client": {"kind": "app", "build": 7}},
        {"schema_version": 2.0, "retry": "true", "client": {"kind": 5, "build": "7"}},
        {"schema_version": 2**63, "retry": False, "client": [{"kind": "app"}]},
        {"client": "app", "Retry": True, "extra": {"schema_version": 3}},
        {"client": {"build": 2**70, "kind": "web"}, "schema_version": -1, "retry": 1},
    ]
    for batch in (range(2), range(2, 5)):
        broker.send(
            CLICKS, {}, *({**payloads[i], "user_id": str(i + 1)} for i in batch)
        )
        args = (CLICKS, broker.topic(CLICKS), evolution.NEWER_CLICK_FIELDS)
        evolution.start_evolved_ingest(
            reopen_warehouse(warehouse), *args
        ).awaitTermination()

    table = reopen_warehouse(warehouse).table(BRONZE_CLICKS)
    assert old_file in table.read().inputFiles()
    assert maintenance.compact(table)
    assert rows(
        spark.table(table.name), "user_id", "schema_version", "retry", "client.*"
    ) == [
        ("0", None, None, None, None),
        ("1", 2, True, "app", 7),
        ("2", None, None, "5", None),
        ("3", None, False, None, None),
        ("4", None, None, None, None),
        ("5", -1, None, "web", None),
    ]
    assert refresh.refresh_clicks(warehouse) == (6, 6)
    assert warehouse.table(SILVER_CLICKS).read().columns == list(CLICK_COLUMNS)
    for incompatible_schema in (CLICK_COLUMNS, {**table.columns, "retry": "string"}):
        with pytest.raises(ValueError, match="lose or retype"):
            table.widen(incompatible_schema)


def test_star_schema_allocates_revenue_and_preserves_surrogate_keys_after_failure(
    spark, warehouse
):
    initial_events = [
        make_order_event("a", 0, "u", amount=9.0, items=["x", None, "x", "y"])
    ]
    all_events = [
        *initial_events,
        make_order_event("b", 0, amount=5.0, items=[]),
        make_order_event(None, 0, "nobody"),
    ]
    customer_spec = sales_star.CUSTOMER_DIM.spec
    product_spec = sales_star.PRODUCT_DIM.spec
    sales_star.load_star_schema(
        warehouse, make_events_df(spark, ORDERS, *initial_events)
    )
    initial_dims = [
        set(rows(warehouse.read(spec))) for spec in (customer_spec, product_spec)
    ]
    events_df = make_events_df(spark, ORDERS, *all_events)
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        sales_star.load_star_schema(
            FaultInjectingWarehouse(warehouse, before=product_spec), events_df
        )

    order_lines_df = sales_star.load_star_schema(reopen_warehouse(warehouse), events_df)
    for spec, initial_rows in zip(
        (customer_spec, product_spec), initial_dims, strict=True
    ):
        assert initial_rows < set(rows(warehouse.read(spec)))
        order_lines_df = order_lines_df.join(
            warehouse.read(spec), next(iter(spec.columns))
        )
    assert rows(order_lines_df, "order_id", "sku", "user_id", "units", "revenue") == [
        ("a", "x", "u", 2, 6.0),
        ("a", "y", "u", 1, 3.0),
        ("b", None, None, 0, 5.0),
    ]


def test_second_star_schema_load_flags_exactly_the_new_dimension_members(
    spark, awkward
):
    order_lines = sales_star.sales_star_build(spark, awkward.folder).collect()
    initial_orders_df = refresh.silver_orders_refresh(spark, awkward.folder).dropna(
        subset="order_id"
    )
    existing_user_ids = {row.user_id for row in initial_orders_df.collect()}
    assert {line.new_customer for line in order_lines} == {True, False}
    assert all(
        line.new_customer == (line.user_id not in existing_user_ids)
        for line in order_lines
    )
    assert len({(line.order_id, line.sku) for line in order_lines}) == len(order_lines)


def test_existing_table_definition_is_preserved_and_unknown_catalog_or_format_fails(
    spark, warehouse
):
    namespaces = {layer: warehouse.catalog_name(f"own_{layer}") for layer in LAYERS}
    with pytest.raises(ValueError, match="no catalog"):
        CatalogTables(spark, catalog="nowhere")
    with pytest.raises((PySparkException, Py4JJavaError), match="papyrus"):
        CatalogTables(spark, "papyrus", namespaces=namespaces).create()

    tables = CatalogTables(spark, "orc", "spark_catalog", namespaces)
    spark.sql(
        f"CREATE TABLE {tables.name(GOLD_USERS)} (note string, conversion_rate double, "
        "total_revenue double, total_orders bigint, total_clicks bigint, user_id string) USING json"
    )
    tables.create()
    for order_id in ("a", "b"):
        orders_df = make_events_df(
            spark, ORDERS, make_order_event(order_id, 0, "u", amount=1.5)
        )
        tables.append(make_events_df(spark, CLICKS, {"user_id": "u"}), orders_df)
        tables.refresh()
    assert rows(spark.table(tables.name(GOLD_USERS))) == [(None, 2.0, 3.0, 2, 1, "u")]

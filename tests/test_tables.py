"""Tests for warehouse table write visibility and failure recovery."""

import shutil
from datetime import date
from itertools import pairwise

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from shopstrata.plans import maintenance
from shopstrata.plans.history import compute_partition_sizes
from shopstrata.schemas import BRONZE_CLICKS, SILVER_CLICKS, TableSpec
from shopstrata.sources import files, scratch
from shopstrata.sources.warehouse import Warehouse
from tests.comparison import rows
from tests.helpers import (
    INJECTED_FAILURE_MESSAGE,
    FaultInjectingWarehouse,
    at,
    local,
    reopen_warehouse,
)

NUMBERS_TABLE = TableSpec("test.numbers", {"id": "bigint"})
NAMES_TABLE = TableSpec(
    "test.names", {"id": "bigint", "name": "string"}, key=("id",), by_hash="id"
)
MINUTES_PER_DAY = 24 * 60


def ids(table) -> list[int]:
    return [row_id for (row_id,) in rows(table.read())]


def make_names_df(spark, num_rows: int, name: str):
    return spark.range(num_rows, numPartitions=1).withColumn("name", lit(name))


def inject_task_failure(df):
    """Raise an error on id 99 so the last task fails after others have written their files."""
    return df.filter(
        when(col("id") == 99, raise_error(INJECTED_FAILURE_MESSAGE)).otherwise(True)
    )


def make_clicks_for_days(spark, *days: float | None):
    event_times = [
        (None if day is None else at(day * MINUTES_PER_DAY),) for day in days
    ]
    null_columns = dict.fromkeys(
        BRONZE_CLICKS.columns.keys() - {"event_time"}, lit(None)
    )
    return spark.createDataFrame(event_times, "event_time timestamp").withColumns(
        null_columns
    )


def test_append_and_replace_are_visible_to_sql_by_table_name(spark, warehouse):
    table = warehouse.table(NUMBERS_TABLE)
    assert ids(table) == []
    table.append(spark.range(2))
    table.append(spark.range(1, 3))
    assert rows(spark.sql(f"SELECT id FROM {table.name}")) == [(0,), (1,), (1,), (2,)]
    assert rows(compute_partition_sizes(table), "written_rows") == [(2,), (2,)]
    snapshot_df = table.read()
    table.replace(spark.range(7, 8))
    assert rows(spark.sql(f"SELECT id FROM {table.name}")) == [(7,)]
    assert snapshot_df.count() == 4


def test_replace_runs_one_statement_and_append_does_not_list_existing_loads(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(NUMBERS_TABLE)
    statements = []
    listed_paths = []
    table.append(spark.range(2))
    original_sql = spark.sql
    original_children = files.children
    monkeypatch.setattr(
        spark, "sql", lambda sql: statements.append(sql) or original_sql(sql)
    )
    table.replace(spark.range(3))
    assert len(statements) == 1 and "SET LOCATION" in statements[0]

    folder = table.folder
    monkeypatch.setattr(
        files,
        "children",
        lambda s, path: listed_paths.append(path) or original_children(s, path),
    )
    table.append(spark.range(1))
    assert len(statements) == 1 and not any(
        path.startswith(folder) for path in listed_paths
    )


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.table(NUMBERS_TABLE).append(spark.range(2))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        getattr(warehouse.table(NUMBERS_TABLE), write)(
            inject_task_failure(spark.range(100, numPartitions=20))
        )
    table = reopen_warehouse(warehouse).table(NUMBERS_TABLE)
    assert ids(table) == [0, 1] and table.unfinished_folders() == []


def test_labelled_write_is_idempotent_after_compaction_and_expiry(spark, warehouse):
    for label in ("first", "second", "second"):
        warehouse.table(NUMBERS_TABLE).append(spark.range(2, numPartitions=2), label)
    table = reopen_warehouse(warehouse).table(NUMBERS_TABLE)
    assert maintenance.compact(table)
    for folder in table.superseded_folders():
        shutil.rmtree(local(folder))
    table.append(spark.range(2), "second")
    assert ids(table) == [0, 0, 1, 1]


def test_upsert_updates_inserts_and_deletes_keys_in_plain_parquet(spark, warehouse):
    def make_changes_df(*records):
        return spark.createDataFrame(
            records, "id long, name string, is_deleted boolean"
        )

    table = warehouse.table(NAMES_TABLE)
    table.replace(
        make_changes_df(
            (1, "a", False), (2, "b", False), (3, "c", False), (None, "n", False)
        )
    )
    table.upsert(make_changes_df((2, "B", False), (3, None, True), (4, "d", False)))
    table.upsert(make_changes_df((None, "N", False), (4, None, True)))
    expected = [(None, "N"), (1, "a"), (2, "B")]
    assert rows(table.read()) == expected
    assert rows(table.lookup(spark.range(2, 5))) == [(2, "B")]
    parquet_relation = duckdb.read_parquet(f"{local(table.folder)}/**/*.parquet")
    assert (
        parquet_relation.select("id, name").order("id NULLS FIRST").fetchall()
        == expected
    )
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"


def test_upsert_only_deletes_files_from_current_run(spark, warehouse):
    warehouse.table(NAMES_TABLE).replace(make_names_df(spark, 50, "first"))
    old_files = {path.name for path in local(warehouse.root).rglob("*.parquet")}
    table = reopen_warehouse(warehouse).table(NAMES_TABLE)
    for name in ("second", "third"):
        table.upsert(make_names_df(spark, 50, name))
    superseded = map(local, table.superseded_folders())
    assert {
        path.name for folder in superseded for path in folder.rglob("*.parquet")
    } == old_files


@pytest.mark.parametrize("renames", [2, 3, 8])
def test_interrupted_partition_swap_is_detected_and_completed(
    spark, warehouse, monkeypatch, renames
):
    warehouse.table(NAMES_TABLE).replace(make_names_df(spark, 100, "old"))
    original_rename = files.rename
    allowed_renames = iter(range(renames))

    def rename_or_fail(*args):
        if next(allowed_renames, None) is None:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(files, "rename", rename_or_fail)
        reopen_warehouse(warehouse).table(NAMES_TABLE).upsert(
            make_names_df(spark, 60, "new"), "batch"
        )
    with pytest.raises(RuntimeError, match="must be run again"):
        reopen_warehouse(warehouse).read(NAMES_TABLE)
    table = reopen_warehouse(warehouse).table(NAMES_TABLE)
    table.upsert(make_names_df(spark, 60, "replayed"), "batch")
    assert rows(table.read().groupBy("name").count()) == [("new", 60), ("old", 40)]


def test_compaction_rebuckets_keyed_table_with_oversized_buckets(spark, warehouse):
    table = warehouse.table(NAMES_TABLE)
    table.replace(make_names_df(spark, 20_000, "old"))
    num_buckets = len(table.partitions())
    size_bytes = files.get_storage_usage(spark, table.folder).size
    assert not maintenance.compact(table)
    assert maintenance.compact(
        table, target_bytes=size_bytes / maintenance.BUCKET_SHARE / num_buckets / 3
    )
    table.upsert(make_names_df(spark, 5, "new"))
    assert len(table.partitions()) > 2 * num_buckets
    assert rows(table.read().groupBy("name").count()) == [("new", 5), ("old", 19_995)]


def test_delete_does_not_rewrite_unaffected_partitions(spark, warehouse):
    table = warehouse.table(BRONZE_CLICKS)
    table.append(make_clicks_for_days(spark, 0, 1, 1, 1.5, 2, None).coalesce(1))
    files_before = set(table.read().inputFiles())
    delete_condition = col("event_time").isNull() | (
        col("event_time") == at(MINUTES_PER_DAY)
    )
    table.delete(table.stored_rows().filter(delete_condition), ["event_time"])
    assert rows(table.read_files(), "event_time") == [
        (at(0),),
        (at(1.5 * MINUTES_PER_DAY),),
        (at(2 * MINUTES_PER_DAY),),
    ]
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_interrupted_compaction_preserves_all_rows(spark, warehouse):
    table = warehouse.table(NUMBERS_TABLE)
    for _ in range(3):
        table.append(spark.range(20, numPartitions=5))
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        maintenance.compact(
            FaultInjectingWarehouse(warehouse, after=1).table(NUMBERS_TABLE)
        )

    table = reopen_warehouse(warehouse).table(NUMBERS_TABLE)
    assert not maintenance.compact(table)
    assert len(table.read().inputFiles()) == 1
    assert ids(table) == sorted([*range(20)] * 3)


def test_compaction_sorts_clicks_by_time_and_splits_duplicates_across_files(
    spark, warehouse
):
    timestamp_col = when(col("id") % 2 == 0, "copy").otherwise(
        format_string("%04d", "id")
    )
    null_columns = dict.fromkeys(SILVER_CLICKS.columns, lit(None))
    table = warehouse.table(SILVER_CLICKS)
    table.append(
        spark.range(4000)
        .repartition(9)
        .withColumns({**null_columns, "timestamp": timestamp_col})
    )
    maintenance.compact(
        table, target_bytes=files.get_storage_usage(spark, table.folder).size / 3.9
    )

    grouped_by_file = table.read_files().groupBy("_metadata.file_name")
    file_stats = rows(
        grouped_by_file.agg(F.min("timestamp"), F.max("timestamp"), F.count("*"))
    )
    assert all(previous[2] <= current[1] for previous, current in pairwise(file_stats))
    assert (
        sum(count for *_, count in file_stats) == 4000
        and max(count for *_, count in file_stats) < 1500
    )


def test_compaction_preserves_concurrent_appends_and_skips_large_files(
    spark, warehouse
):
    table = warehouse.table(NUMBERS_TABLE)
    large_load = table.append(spark.range(100, 5100, numPartitions=1))
    size_bytes = files.get_storage_usage(spark, table.folder).size
    original_rewrite = table.rewrite
    for _ in range(2):
        table.append(spark.range(3))

    def append_then_rewrite(*args):
        reopen_warehouse(warehouse).table(NUMBERS_TABLE).append(spark.range(50, 51))
        original_rewrite(*args)

    table.rewrite = append_then_rewrite
    assert maintenance.compact(table, target_bytes=size_bytes)
    assert ids(table)[:7] == [0, 0, 1, 1, 2, 2, 50] and len(ids(table)) == 5007
    assert len(table.loads()) == 3 and large_load in table.loads()


def test_table_name_collision_raises_and_preserves_existing_table(
    spark, warehouse, tmp_path
):
    warehouse.table(NUMBERS_TABLE).append(spark.range(1))
    with pytest.raises(ValueError, match="choose a prefix"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).table(NUMBERS_TABLE)

    spark.range(3).write.saveAsTable(warehouse.catalog_name("test.managed"))
    with pytest.raises(ValueError, match="choose a prefix"):
        warehouse.save("test.managed", spark.range(1))
    assert spark.table(warehouse.catalog_name("test.managed")).count() == 3


def test_save_overwrites_previous_result_and_allows_schema_change(spark, warehouse):
    for row_id in (1, 2):
        assert rows(warehouse.save("test.result", spark.range(row_id, row_id + 1))) == [
            (row_id,)
        ]
    assert rows(
        warehouse.save("test.result", spark.sql("SELECT 'a' AS x, 1 AS y"))
    ) == [("a", 1)]


def test_migration_creates_independent_copy_and_is_idempotent(awkward, warehouse):
    clicks_df = awkward.click_events()
    orders_df = awkward.order_events()
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        maintenance.migrate_bronze(
            clicks_df, orders_df, FaultInjectingWarehouse(warehouse, after=1)
        )
    reconciliation_df = maintenance.migrate_bronze(
        clicks_df, orders_df, reopen_warehouse(warehouse)
    )

    totals_df = reconciliation_df.groupBy("table_name").sum(
        "source_rows", "target_rows", "mismatched_rows"
    )
    assert rows(totals_df) == [
        ("bronze_clickstream", clicks_df.count(), clicks_df.count(), 0),
        ("bronze_order_events", orders_df.count(), orders_df.count(), 0),
    ]
    migrated_df = warehouse.read(BRONZE_CLICKS)
    assert rows(migrated_df) == rows(clicks_df)
    assert all("ware%20house" in path for path in migrated_df.inputFiles())


def test_reconciliation_counts_missing_extra_and_duplicate_rows(spark):
    source_df = make_clicks_for_days(spark, 0, 0, 1, None)
    target_df = make_clicks_for_days(spark, 0, 2, None, None)
    assert rows(maintenance.reconcile_copy(source_df, target_df)) == [
        (None, 1, 2, 1, None, 1),
        (date(2026, 5, 10), 2, 1, 1, at(0), 1),
        (date(2026, 5, 11), 1, 0, 0, None, 1),
        (date(2026, 5, 12), 0, 1, 1, at(2 * MINUTES_PER_DAY), 1),
    ]


def test_staged_scratch_table_uses_checkpoint_dir_and_is_cleaned_up(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch.staged(spark.range(3, numPartitions=1)) as staged_df:
        (file,) = map(local, staged_df.inputFiles())
        assert file.exists() and file.is_relative_to(local(checkpoint_dir))
    assert not file.parent.exists()

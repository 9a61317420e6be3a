"""Check on synthetic data that task sizes and shuffle counts stay bounded as tables grow."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, crc32, lit, spark_partition_id, timestamp_seconds

from shopstrata.analytics import navigation, pages, sessions
from shopstrata.learning import chances
from shopstrata.operators import skew
from shopstrata.operators.clicks import deduplicate_clicks
from shopstrata.plans import catalog_load, maintenance, publishing, refresh
from shopstrata.schemas import BRONZE_CLICKS, CLICK_COLUMNS, SILVER_CLICKS
from shopstrata.sources import files
from tests.comparison import assert_matches_sql, rows


@pytest.fixture
def writes(monkeypatch, capsys) -> list[tuple[str, int]]:
    """Record the physical plan and partition count of each write made during the test."""
    recorded_writes, original_write = [], files.write

    def record_and_write(df, *args):
        # Changing this setting while another thread runs a query would corrupt that query's result.
        assert (
            df.sparkSession.conf.get("spark.sql.unionOutputPartitioning", None) is None
        )
        df.explain()
        recorded_writes.append((capsys.readouterr().out, df.rdd.getNumPartitions()))
        original_write(df, *args)

    monkeypatch.setattr(files, "write", record_and_write)
    return recorded_writes


@pytest.fixture
def in_small_tasks(awkward, monkeypatch):
    """Return a query runner that targets 1/20 of the clicks per task and checks parallelism."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", awkward.click_events().count() // 20)

    def run_query(query):
        partition_counts = []

        def per_key_spy(events, key, transform):
            def record_and_transform(df, is_hot):
                partition_counts.append(df.rdd.getNumPartitions())
                return transform(df, is_hot)

            return skew.per_key(events, key, record_and_transform)

        monkeypatch.setattr(f"{query.__module__}.per_key", per_key_spy)
        result = query(awkward.spark, awkward.folder)
        assert min(partition_counts) >= 16
        return result

    return run_query


@pytest.fixture
def shuffle_sizes(writes, capsys):
    """Return a function listing the partition counts of shuffles with a given leading key.

    It inspects the plan of the result and the plans of all preceding writes.
    """

    def get_partition_counts(result, column: str) -> list[int]:
        result.explain()
        plans = "".join([capsys.readouterr().out, *(plan for plan, _ in writes)])
        return [
            int(n)
            for n in re.findall(rf"hashpartitioning\({column}#.*, (\d+)\), ", plans)
        ]

    return get_partition_counts


@pytest.fixture
def with_few_moves_per_task(awkward, in_small_tasks, writes, monkeypatch):
    """Extend `in_small_tasks` to also target 1/20 of the page transitions per task."""
    transition_count = navigation.PageGraph.of(awkward.click_events()).moves.count()
    monkeypatch.setattr(navigation, "MOVES_PER_TASK", transition_count / 20)
    writes.clear()
    return in_small_tasks


def make_hourly_clicks(spark, days: int, num_partitions: int):
    event_time = timestamp_seconds(col("id") * 3600)
    columns = dict.fromkeys(CLICK_COLUMNS, col("id").cast("string"))
    columns |= {"event_type": lit("search"), "event_time": event_time}
    return (
        spark.range(24 * days, numPartitions=num_partitions)
        .withColumns(columns)
        .drop("id")
    )


def test_copy_rebalances_only_when_input_is_not_clustered_by_day(
    spark, warehouse, writes
):
    table = warehouse.table(BRONZE_CLICKS)
    clicks = make_hourly_clicks(spark, 40, 24)
    table.copy_from(clicks)
    table.copy_from(clicks.repartition(24))
    assert ["REBALANCE" in plan for plan, _ in writes] == [False, True]
    assert rows(table.read()) == rows(clicks)


def test_silver_clicks_are_not_reshuffled_by_day(filled, writes, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "BUSY_ROWS", 3)
    refresh.refresh_clicks(filled)
    assert ["REBALANCE" in plan for plan, _ in writes] == [False]
    assert rows(filled.read(SILVER_CLICKS)) == rows(
        deduplicate_clicks(filled.read(BRONZE_CLICKS))
    )


def test_compaction_uses_one_task_per_small_day_partition(
    spark, warehouse, writes, monkeypatch
):
    table = warehouse.table(BRONZE_CLICKS)
    clicks = make_hourly_clicks(spark, 3, 2)
    for _ in range(2):
        table.append(clicks)
    monkeypatch.setattr(files, "TASK_BYTES", 1)
    assert maintenance.compact(table)
    plan, num_partitions = writes[-1]
    assert (
        "Exchange" not in plan and num_partitions == len(table.read().inputFiles()) == 3
    )
    assert rows(table.read()) == rows(clicks.union(clicks))


@pytest.mark.parametrize("task_bytes", [1000, 5000])
def test_reconciliation_splits_input_and_matches_rows_across_splits(
    spark, warehouse, tmp_path, writes, monkeypatch, task_bytes
):
    table = warehouse.table(BRONZE_CLICKS)
    clicks = make_hourly_clicks(spark, 3, 3)
    table.append(clicks)
    duplicate_df = clicks.filter("page = '1'")
    modified_df = (
        clicks.filter("page != '0'").replace("2", None, "page").union(duplicate_df)
    )
    modified_df.coalesce(1).write.parquet(str(tmp_path / "changed"))
    modified_publication = replace(
        publishing.Publication.of(table), path=str(tmp_path / "changed")
    )
    monkeypatch.setattr(files, "TASK_BYTES", task_bytes)
    assert rows(publishing.compare_readings(table)) == [
        (BRONZE_CLICKS.name, "search", 72, 72, 0)
    ]
    plan, _ = writes[-1]
    assert plan.count("Exchange") == 1 and plan.count("Coalesce 1") > 1

    monkeypatch.setattr(publishing.Publication, "of", lambda _: modified_publication)
    assert rows(publishing.compare_readings(table)) == [
        (BRONZE_CLICKS.name, "search", 72, 72, 4)
    ]


@pytest.mark.parametrize("key", ["id DIV 5", "if(id % 10 = 0, -1, id DIV 5)"])
def test_partition_size_is_bounded_for_non_hot_keys(spark, key):
    def count_per_partition(df, is_hot):
        return df.groupBy(spark_partition_id(), lit(is_hot).alias("is_busy")).count()

    tasks = skew.per_key(
        spark.range(3_000_000).selectExpr(f"{key} AS key"), "key", count_per_partition
    ).collect()
    assert sum(task["count"] for task in tasks) == 3_000_000
    assert max(task["count"] for task in tasks if not task.is_busy) < 275_000


@pytest.mark.parametrize(
    "query",
    [
        pages.page_transitions,
        pages.top_session_paths,
        navigation.checkout_reach_probability,
        navigation.page_depth_from_home,
        navigation.page_rank,
        sessions.sessionize_by_inactivity,
        sessions.session_summary,
        pages.search_term_report,
    ],
)
def test_parallelism_scales_with_clicks_and_preserves_results(
    in_small_tasks, awkward_dir, query
):
    assert_matches_sql(in_small_tasks(query), query.__name__, awkward_dir)


def test_catalog_tables_colocate_sessions_and_profile_columns_without_expand(
    spark, awkward, warehouse, monkeypatch, capsys
):
    clicks = awkward.click_events()
    monkeypatch.setattr(skew, "ROWS_PER_TASK", clicks.count() // 20)
    namespaces = {
        layer: warehouse.catalog_name(f"own_{layer}") for layer in catalog_load.LAYERS
    }
    tables = catalog_load.CatalogTables(spark, "orc", namespaces=namespaces)
    tables.create()
    tables.append(clicks, awkward.order_events())
    tables.refresh()

    silver_df = tables.read(SILVER_CLICKS)
    assert (
        rows(silver_df) == rows(deduplicate_clicks(clicks))
        and len(silver_df.inputFiles()) > 8
    )
    session_files = (
        silver_df.select("session_id", "_metadata.file_name").dropna().distinct()
    )
    assert session_files.groupBy("session_id").count().filter("count > 1").isEmpty()
    tables.describe().explain()
    assert "Expand" not in capsys.readouterr().out


def test_migration_does_not_shuffle_clicks_clustered_by_day(
    spark, awkward, warehouse, writes
):
    clicks = make_hourly_clicks(spark, 6, 3)
    report = maintenance.migrate_bronze(clicks, awkward.order_events(), warehouse)
    assert ["Exchange" in plan for plan, _ in writes] == [False, False]
    assert report.filter("mismatched_rows > 0").isEmpty()


def test_checkout_outcomes_are_unchanged_with_small_partitions(
    in_small_tasks, awkward_dir
):
    scored_df = in_small_tasks(chances.session_checkout_model)
    assert_matches_sql(scored_df.drop("score"), "checkout_outcomes", awkward_dir)


def test_per_key_lets_spark_coalesce_small_input(spark):
    result = skew.per_key(spark.range(1000), "id", lambda df, _: df)
    assert result.rdd.getNumPartitions() == 1


def test_reconciliation_uses_one_task_per_split(spark, warehouse, monkeypatch):
    table = warehouse.table(BRONZE_CLICKS)
    partition_counts = []
    original_sum_by = publishing.sum_by
    table.append(make_hourly_clicks(spark, 3, 3))

    def record_and_sum(dfs, *keys):
        partition_counts.append(dfs[0].rdd.getNumPartitions())
        return original_sum_by(dfs, *keys)

    monkeypatch.setattr(files, "TASK_BYTES", 2000)
    monkeypatch.setattr(publishing, "sum_by", record_and_sum)
    publishing.compare_readings(table)
    assert partition_counts[0] >= 3


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (pages.top_session_paths, "page_1"),
        (pages.page_transitions, r"from_page#\d+, to_page"),
    ],
)
def test_path_aggregation_parallelism_scales_with_clicks(
    spark, in_small_tasks, shuffle_sizes, awkward_dir, query, column
):
    result = in_small_tasks(query)
    assert min(shuffle_sizes(result, column)) >= 20
    assert shuffle_sizes(spark.range(9).repartition("id"), "id") == [8]
    assert_matches_sql(result, query.__name__, awkward_dir)


def test_checkout_reach_parallelism_scales_with_transitions(
    with_few_moves_per_task, shuffle_sizes, awkward_dir
):
    result = with_few_moves_per_task(navigation.checkout_reach_probability)
    for column in ("_groupingexpression", "node", "receiver"):
        assert min(shuffle_sizes(result, column)) >= 20
    assert_matches_sql(result, "checkout_reach_probability", awkward_dir)


def test_page_depth_parallelism_scales_with_transitions(
    with_few_moves_per_task, shuffle_sizes, awkward_dir
):
    result = with_few_moves_per_task(navigation.page_depth_from_home)
    assert min(shuffle_sizes(result, "target")) >= 20
    assert_matches_sql(result, "page_depth_from_home", awkward_dir)


def test_pagerank_parallelism_scales_with_transitions(
    with_few_moves_per_task, shuffle_sizes, awkward_dir
):
    result = with_few_moves_per_task(navigation.page_rank)
    for column in ("source", "receiver"):
        assert min(shuffle_sizes(result, column)) >= 20
    assert_matches_sql(result, "page_rank", awkward_dir)


@pytest.mark.parametrize("all_are_busy", [False, True])
def test_sessionization_parallelism_scales_with_hot_key_clicks(
    awkward, shuffle_sizes, monkeypatch, all_are_busy
):
    is_hot = all_are_busy or crc32("user_id") % 2 == 0
    clicks = (
        awkward.click_events()
        .filter(lit(is_hot))
        .dropna(subset=["user_id", "event_time"])
    )
    monkeypatch.setattr(skew, "busy_keys", lambda *_: is_hot)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", clicks.count() // 20)
    result = sessions.number_visits(awkward.click_events())
    assert min(shuffle_sizes(result, r"\w+")) >= 20
    assert_matches_sql(result, "sessionize_by_inactivity", awkward.folder)


def test_session_summary_uses_one_shuffle(in_small_tasks, shuffle_sizes):
    partition_counts = shuffle_sizes(in_small_tasks(sessions.session_summary), r"\w+")
    assert len(partition_counts) == 1 and partition_counts[0] >= 20


def test_splitting_hot_keys_preserves_session_summary(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(skew, "busy_keys", lambda key, _: crc32(key) % 2 == 0)
    assert_matches_sql(
        sessions.session_summary(spark, awkward_dir), "session_summary", awkward_dir
    )


def test_checkout_features_and_labels_use_one_shuffle(in_small_tasks, writes):
    in_small_tasks(chances.session_checkout_model)
    plan, num_partitions = writes[0]
    assert plan.count("Exchange") == 1 and num_partitions >= 20


def test_splitting_hot_keys_preserves_checkout_outcomes_and_scores(
    spark, awkward_dir, monkeypatch
):
    expected = dict(
        rows(chances.session_checkout_model(spark, awkward_dir), "session_id", "score")
    )
    monkeypatch.setattr(skew, "busy_keys", lambda key, _: crc32(key) % 2 == 0)
    scored_df = chances.session_checkout_model(spark, awkward_dir)
    assert_matches_sql(scored_df.drop("score"), "checkout_outcomes", awkward_dir)
    assert dict(rows(scored_df, "session_id", "score")) == pytest.approx(expected)

"""Test SQL model builds and the data tests declared alongside the models."""

from graphlib import CycleError
from pathlib import Path

import pytest

from shopstrata.functions.shop import ORDER_STATUSES
from shopstrata.plans.daily import build_and_test
from shopstrata.plans.sql_models import (
    BUILT_IN_MODELS,
    BuildError,
    Model,
    build_models,
    load_models,
)
from shopstrata.quality.data_tests import count_failures, load_tests
from shopstrata.sources.partitioning import BUCKET
from tests.comparison import assert_matches_sql, rows


def create_model_folder(parent_dir: Path, sql: str, tests_toml: str) -> Path:
    (parent_dir / "models" / "mart").mkdir(parents=True, exist_ok=True)
    (parent_dir / "models" / "mart" / "things.sql").write_text(sql)
    (parent_dir / "models" / "tests.toml").write_text(tests_toml)
    return parent_dir / "models"


def test_built_in_models_match_job_output(spark, filled, awkward_dir):
    build_models(filled, load_models())
    query_by_table = {
        "default.stg_clickstream": "silver_clicks_refresh",
        "default.stg_orders": "silver_orders_refresh",
        "gold.user_summary": "gold_user_summary",
    }
    for table, query in query_by_table.items():
        actual_df = spark.table(filled.catalog_name(table)).drop(BUCKET)
        assert_matches_sql(actual_df, query, awkward_dir)


def test_failed_model_keeps_existing_table_and_skips_only_downstream_models(
    spark, warehouse
):
    build_models(warehouse, [Model("base", "SELECT 1 AS n")])
    models = [
        Model("top", "SELECT * FROM {middle}"),
        Model("middle", "SELECT * FROM {base}"),
        Model("base", "SELECT int(raise_error('broken')) AS n FROM range(1)"),
        Model("apart", "SELECT count(*) AS n FROM {bronze_orders}"),
    ]
    with pytest.raises(BuildError) as exc_info:
        build_models(warehouse, models)
    assert ([*exc_info.value.failed], exc_info.value.skipped) == (
        ["base"],
        ["middle", "top"],
    )
    assert rows(spark.table(warehouse.catalog_name("default.base"))) == [(1,)]
    assert rows(spark.table(warehouse.catalog_name("default.apart"))) == [(0,)]
    assert not spark.catalog.tableExists(warehouse.catalog_name("default.middle"))


@pytest.mark.parametrize(
    ("models", "error"),
    [
        ([Model("a", "FROM {b}"), Model("b", "FROM {a}")], CycleError),
        ([Model("a", "FROM {missing}")], ValueError),
        ([Model("a", "SELECT 1"), Model("a", "SELECT 2", "gold")], ValueError),
    ],
)
def test_invalid_dependency_graph_is_rejected(warehouse, models, error):
    with pytest.raises(error):
        build_models(warehouse, models)


@pytest.mark.parametrize(
    ("values", "failures"),
    [("'a', 'b'", [0, 0, 0]), ("'a', 'a', 'a', 'A', 'A', NULL, NULL, NULL", [1, 3, 2])],
)
def test_custom_data_tests_determine_run_outcome(
    spark, warehouse, tmp_path, values, failures
):
    tests_toml = (
        '[things.id]\nnot_null = true\nunique = true\naccepted_values = ["a", "b"]'
    )
    models_dir = create_model_folder(
        tmp_path, f"SELECT explode(array({values})) AS id", tests_toml
    )
    outcome = build_and_test(warehouse, models_dir)
    assert [count for _, count in rows(outcome.report, "rule", "failures")] == failures
    assert outcome.passed == (sum(failures) == 0)
    assert not spark.table(warehouse.catalog_name("mart.things")).isEmpty()


def test_data_tests_are_skipped_after_failed_build(spark, warehouse, tmp_path):
    with pytest.raises(BuildError):
        build_and_test(
            warehouse,
            create_model_folder(tmp_path, "SELECT id", "things.id.unique = true"),
        )
    assert not spark.catalog.tableExists(warehouse.catalog_name("quality.test_report"))


@pytest.mark.parametrize(
    ("tests", "complaint"),
    [
        ("things.id.uniqe = true", "Unknown rule"),
        ("thing.id.unique = true", "unknown models"),
        ("things.id.unique = false", "No test"),
    ],
)
def test_invalid_data_test_declaration_raises(spark, tmp_path, tests, complaint):
    with pytest.raises(ValueError, match=complaint):
        count_failures(
            {"things": spark.range(1)},
            load_tests(create_model_folder(tmp_path, "", tests)),
        )


def test_accepted_statuses_match_order_lifecycle():
    _, accepted_values = load_tests(BUILT_IN_MODELS)["stg_orders"]["current_status"]
    assert tuple(accepted_values.accepted) == ORDER_STATUSES

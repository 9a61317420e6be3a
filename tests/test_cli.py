"""End-to-end CLI tests that run commands in sequence on one warehouse, as a scheduler would."""

import inspect
import os
import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from shopstrata.cli import main, registry
from shopstrata.cli.commands import CommandContext
from shopstrata.schemas import BRONZE_CLICKS, BRONZE_ORDERS, CLICKS, GOLD_USERS, ORDERS
from tests.comparison import assert_matches_sql, rows
from tests.helpers import FakeBroker, local, reopen_warehouse


@pytest.fixture
def command(spark, warehouse):
    """Run a command on the test's warehouse and return its exit code."""

    def run(*args: object) -> int:
        argv = [
            *map(str, args),
            "--warehouse",
            warehouse.root,
            "--prefix",
            warehouse.prefix,
        ]
        return main.run(spark, main.build_parser().parse_args(argv, CommandContext()))

    return run


@pytest.fixture
def path(awkward_dir):
    return lambda table: f"{awkward_dir}/{table}.parquet"


def test_exit_code_reflects_data_test_results(spark, command, warehouse, tmp_path):
    broker = FakeBroker(spark, tmp_path)
    topic_args = [
        "--clicks",
        broker.topic(CLICKS).path,
        "--orders",
        broker.topic(ORDERS).path,
    ]
    broker.send(CLICKS, {"user_id": "u", "session_id": "s"})
    broker.send(
        ORDERS, {"order_id": "o", "user_id": "u", "status": "placed", "amount": 9.5}
    )
    assert command("run", *topic_args) == 0

    broker.send(CLICKS, {"user_id": "u"})
    assert command("run", *topic_args) == 1
    assert rows(warehouse.read(GOLD_USERS)) == [("u", 2, 1, 9.5, 0.5)]


def test_jobs_and_sql_models_run_in_sequence_on_same_warehouse(
    command, warehouse, path, awkward_dir
):
    assert (
        command("import", path("bronze_clickstream"), path("bronze_order_events")) == 0
    )
    for job, exit_code in (("daily", 1), ("update", 0), ("models", 0), ("refresh", 0)):
        assert command(job) == exit_code
        summary = reopen_warehouse(warehouse).read(GOLD_USERS)
        assert_matches_sql(summary, "gold_user_summary", awkward_dir)


def test_imported_tables_support_append_compaction_and_migration(
    command, warehouse, path, awkward, tmp_path
):
    command("import", path("bronze_clickstream"), path("bronze_order_events"))
    command("ingest", "orders", path("order_topic"))
    command("compact")
    assert len(warehouse.table(BRONZE_ORDERS).loads()) == 1
    expected_count = (
        awkward.order_events().count() + awkward.topic(ORDERS).read().count()
    )
    assert warehouse.read(BRONZE_ORDERS).count() == expected_count
    assert command("migrate", tmp_path / "elsewhere") == 0


def test_reports_can_read_external_bronze_tables(
    spark, command, warehouse, path, awkward_dir
):
    bronze_args = ["--bronze", path("bronze_clickstream"), path("bronze_order_events")]
    for name in ("daily_kpis", "order_integrity_audit"):
        command("report", name, *bronze_args)
        assert_matches_sql(
            spark.table(warehouse.catalog_name(f"gold.{name}")), name, awkward_dir
        )
    assert warehouse.read(BRONZE_CLICKS).isEmpty()


def test_inspection_commands_on_rebuilt_table(command, path, capsys):
    command("rebuild", "orders", path("order_topic"))
    expected_outputs = {
        ("show", "bronze.order_events"): "written_rows",
        ("counts",): "returned",
        ("paths", "bronze.order_events", "--verify"): '"file_format": "parquet"',
        ("star",): "customer_key",
        ("profile", "bronze.order_events"): "crowded",
        (
            "audit",
            "lag",
            "orders",
            path("order_topic"),
            "--offsets",
            path("consumer_offsets"),
        ): ("order_topic"),
    }
    for args, expected in expected_outputs.items():
        assert command(*args) == 0
        assert expected in capsys.readouterr().out


def test_orders_at_with_since_writes_change_feed(spark, path, tmp_path, awkward_dir):
    tables = [path("bronze_order_events"), path("order_snapshots")]
    output = str(tmp_path / "out")
    argv = [
        "orders-at",
        *tables,
        "2026-04-27",
        "--since",
        "2026-04-06",
        "--output",
        output,
    ]
    main.run(spark, main.build_parser().parse_args(argv, CommandContext()))
    assert_matches_sql(spark.read.parquet(output), "order_change_feed", awkward_dir)


def test_schema_evolution_retention_and_erasure_commands(
    spark, command, warehouse, tmp_path, capsys
):
    broker = FakeBroker(spark, tmp_path)
    archive = tmp_path / "archive"
    click_dates = {"early": "2026-01-01", "late": "2026-06-01", "gone": "2026-06-01"}
    broker.send(
        CLICKS,
        *({"user_id": user, "timestamp": day} for user, day in click_dates.items()),
    )
    assert (
        command(
            "widen", "clicks", broker.topic(CLICKS).path, "--field", "retry=boolean"
        )
        == 0
    )
    assert (
        command("retain", archive, "2026-03-01")
        == command("refresh", "--archive", archive)
        == 0
    )

    spark.sql("SELECT 'gone' AS user_id").write.parquet(str(tmp_path / "list"))
    assert command("erase", tmp_path / "list") == 1
    for directory in capsys.readouterr().out.splitlines():
        shutil.rmtree(local(directory))
    assert command("erase", tmp_path / "list") == 0
    assert rows(warehouse.read(BRONZE_CLICKS), "user_id") == [("late",)]
    assert rows(warehouse.read(GOLD_USERS), "user_id") == [("early",), ("late",)]


def test_streaming_recovery_and_training_commands(
    spark, command, warehouse, path, tmp_path, capsys
):
    topic_args = ["--clicks", path("click_topic"), "--orders", path("order_topic")]
    steps = [
        ("stream", "validated_ingest", *topic_args, "--batch-size", 10**6),
        ("recover",),
        ("backfill", path("click_topic"), "2026-05-10", "2026-05-12"),
        ("resume", "orders", path("order_topic"), path("consumer_offsets")),
        ("publish", "orders", tmp_path / "published"),
        ("refresh",),
        ("learn", "user_segments"),
        ("top-users",),
    ]
    assert {command(*args) for args in steps} == {0}
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("recoverable", "segment", "conversion_rate"))

    rows_before = rows(warehouse.read(BRONZE_ORDERS))
    command("rebuild", "orders", tmp_path / "published")
    assert rows(warehouse.read(BRONZE_ORDERS)) == rows_before


def test_data_tests_run_on_any_column(command, filled):
    table = "bronze.order_events"
    assert command("test", table, "order_id", "not_null") == 1
    assert (
        command("test", table, "order_id", "unique", "--where", "order_id IS NULL") == 0
    )
    assert command("test", table, "status", "accepted_values", "placed", "paid") == 1


def test_stream_reports_missing_topic_argument(command, path):
    with pytest.raises(SystemExit, match="needs --orders"):
        command("stream", "user_summary", "--clicks", path("click_topic"))


@pytest.mark.parametrize(
    ("functions", "inputs"),
    [
        (registry.REPORTS, "click_events order_events"),
        (registry.AUDITS, "feed messages bronze_events offsets"),
        (registry.STREAMS, "warehouse clicks orders"),
        (
            registry.MODELS,
            "warehouse click_events order_events user_summary first_day cutoff",
        ),
    ],
)
def test_registered_functions_require_only_supplied_arguments(functions, inputs):
    for function in functions.values():
        parameters = inspect.signature(function).parameters.values()
        assert {p.name for p in parameters if p.default is p.empty} <= set(
            inputs.split()
        )


def test_new_process_discovers_tables_from_warehouse_directory(
    filled, awkward, tmp_path
):
    filled.save("gold.answer", filled.spark.sql("SELECT 42 AS answer"))
    query = "SELECT count(*), (SELECT max(answer) FROM gold.answer) FROM bronze.order_events"
    result = subprocess.run(
        [sys.executable, "-m", "shopstrata", "sql", query, "--warehouse", filled.root],
        env={
            **os.environ,
            "PYTHONPATH": str(Path(__file__).parents[1]),
            "SPARK_SUBMIT_OPTS": filled.spark.conf.get("spark.driver.extraJavaOptions"),
        },
        cwd=tmp_path,
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert f"|{awkward.order_events().count()}|42|" in result.stdout.replace(" ", "")

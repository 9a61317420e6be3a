"""Commands that build and test the silver and gold tables."""

from pathlib import Path

from shopstrata.cli import registry
from shopstrata.cli.commands import (
    EXTERNAL_BRONZE_ARG,
    TABLE_ARG,
    TOPIC_HELP,
    WAREHOUSE_ARG,
    CommandContext,
    CommandRegistry,
    argument,
    call_with_matching_args,
    show,
)
from shopstrata.plans import daily, incremental, refresh
from shopstrata.plans.sql_models import BUILT_IN_MODELS, build_models, load_models
from shopstrata.quality import data_tests

commands = CommandRegistry()

MODELS_ARG = argument(
    "--models", type=Path, default=BUILT_IN_MODELS, help="SQL model folder"
)
_REFRESH_JOBS = {
    "clicks": refresh.refresh_clicks,
    "orders": refresh.refresh_orders,
    "summary": refresh.refresh_summary,
    "all": refresh.refresh_all,
}


@commands.add(
    "run",
    WAREHOUSE_ARG,
    *(argument(f"--{name}", required=True, help=TOPIC_HELP) for name in registry.FEEDS),
)
def run(call: CommandContext) -> int:
    """Ingest both topics into bronze, build silver and gold, then run the data tests."""
    clicks_topic = call.open(call.clicks)
    orders_topic = call.open(call.orders)
    return _get_exit_code(
        daily.run_from_topics(call.warehouse, clicks_topic, orders_topic)
    )


@commands.add(
    "refresh",
    WAREHOUSE_ARG,
    argument("what", choices=_REFRESH_JOBS, nargs="?", default="all"),
    argument("--archive", help="the folder of the archive that `retain` has filled"),
    EXTERNAL_BRONZE_ARG,
)
def refresh_tables(call: CommandContext) -> None:
    """Rebuild silver tables from bronze, or the gold summary from silver."""
    archive = call.archive and call.other_warehouse(call.archive, "archive")
    call_with_matching_args(
        _REFRESH_JOBS[call.what], {"warehouse": call.warehouse, "archive": archive}
    )


@commands.add("update", WAREHOUSE_ARG)
def update(call: CommandContext) -> None:
    """Incrementally update silver and gold from new bronze rows."""
    incremental.catch_up_with_bronze(call.warehouse)


@commands.add("models", WAREHOUSE_ARG, MODELS_ARG, EXTERNAL_BRONZE_ARG)
def models(call: CommandContext) -> None:
    """Build the SQL models as tables, in dependency order."""
    build_models(call.warehouse, load_models(call.models))


@commands.add("daily", WAREHOUSE_ARG, MODELS_ARG, EXTERNAL_BRONZE_ARG)
def build_and_test(call: CommandContext) -> int:
    """Build the SQL models, then run the data tests declared in the model directory."""
    return _get_exit_code(daily.build_and_test(call.warehouse, call.models))


@commands.add(
    "test",
    WAREHOUSE_ARG,
    TABLE_ARG,
    argument("column"),
    argument("rule", choices=data_tests.RULE_NAMES),
    argument("accepted", nargs="*", help="the accepted values"),
    argument("--where", default="true", help="SQL condition for the rows to test"),
    EXTERNAL_BRONZE_ARG,
)
def check_column(call: CommandContext) -> int:
    """Run a data test on one column and save the failures as quality.<column>_<rule>."""
    df = call.warehouse.read(call.table).filter(call.where)
    if call.rule == data_tests.NotNull.name:
        failures = data_tests.find_rows_with_nulls(df, [call.column])
    else:
        rule = data_tests.rule_from_name(call.rule, call.accepted)
        failures = data_tests.find_failing_values(df, call.column, rule)
    saved_failures = call.warehouse.save(f"quality.{call.column}_{call.rule}", failures)
    show(saved_failures)
    return 0 if saved_failures.isEmpty() else 1


def _get_exit_code(result: data_tests.DataTestResult) -> int:
    show(result.report.orderBy("passed", "model", "column_name", "rule"))
    return 0 if result.passed else 1

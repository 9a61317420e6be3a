"""Commands that inspect tables and topics, compute reports and train models."""

from datetime import UTC, date, datetime, time

from pyspark.sql.functions import lit

from shopstrata.cli import registry
from shopstrata.cli.commands import (
    FEED_ARG,
    OUTPUT_ARG,
    EXTERNAL_BRONZE_ARG,
    TABLE_ARG,
    TABLE_HELP,
    TOPIC_ARG,
    WAREHOUSE_ARG,
    CommandContext,
    CommandRegistry,
    argument,
    call_with_matching_args,
    moment,
    name_argument,
    show,
    table_or_path,
    write_or_show,
)
from shopstrata.plans import inspection
from shopstrata.plans.history import (
    order_changes,
    orders_as_of,
    compute_partition_sizes,
)
from shopstrata.quality import monitors
from shopstrata.schemas import BRONZE_CLICKS, BRONZE_ORDERS, GOLD_USERS

commands = CommandRegistry()


@commands.add("show", WAREHOUSE_ARG, TABLE_ARG)
def show_table(call: CommandContext) -> None:
    """Print a table's row count, a preview of its rows and its latest loads."""
    table = call.warehouse.table(call.table)
    df = table.read()
    print(f"{call.table.name} has {df.count()} rows")
    show(inspection.latest_events(df) if "event_time" in df.columns else df)
    show(compute_partition_sizes(table))


@commands.add("counts", WAREHOUSE_ARG)
def counts(call: CommandContext) -> None:
    """Count raw clicks by type and raw order events by status, directly from the data files."""
    for spec, column in ((BRONZE_CLICKS, "event_type"), (BRONZE_ORDERS, "status")):
        show(
            inspection.value_counts(
                call.warehouse.locate(spec).read_files(), column, "events"
            )
        )


@commands.add("top-users", WAREHOUSE_ARG)
def top_users(call: CommandContext) -> None:
    """Print the 20 users with the highest revenue in the gold summary."""
    show(inspection.top_users(call.warehouse.read(GOLD_USERS)))


@commands.add(
    "sql",
    WAREHOUSE_ARG,
    argument("statement", help="a SELECT in Spark SQL"),
    OUTPUT_ARG,
)
def run_sql(call: CommandContext) -> None:
    """Run a Spark SQL query against the warehouse tables."""
    call.warehouse.declare_stored_tables(registry.TABLES)
    write_or_show(call.spark.sql(call.statement), call.output)


@commands.add(
    "orders-at",
    argument(
        "events",
        type=table_or_path,
        help=f"order events with a snapshot_id: {TABLE_HELP}",
    ),
    argument(
        "snapshots",
        type=table_or_path,
        help="their commits: snapshot_id and committed_at",
    ),
    argument("moment", type=moment, help="ISO-8601 commit time, UTC by default"),
    argument(
        "--since", type=moment, help="only what has changed since this earlier moment"
    ),
    OUTPUT_ARG,
)
def orders_at(call: CommandContext) -> None:
    """Reconstruct the orders as of a past commit time, using a snapshot log."""
    events = call.spark.table(call.events)
    snapshots = call.spark.table(call.snapshots)
    orders = orders_as_of(events, snapshots, call.moment)
    if call.since:
        orders = order_changes(orders_as_of(events, snapshots, call.since), orders)
    write_or_show(orders, call.output)


@commands.add("profile", WAREHOUSE_ARG, TABLE_ARG, EXTERNAL_BRONZE_ARG)
def profile(call: CommandContext) -> None:
    """Print a profile of a table's string columns and their heavy hitters."""
    df = call.warehouse.read(call.table)
    show(monitors.profile_string_columns(df))
    show(monitors.find_heavy_hitters(df, monitors.get_string_columns(df)))


@commands.add(
    "audit",
    WAREHOUSE_ARG,
    name_argument(registry.AUDITS),
    FEED_ARG,
    TOPIC_ARG,
    argument("--offsets", help="Parquet offset log of the reader to be audited"),
    EXTERNAL_BRONZE_ARG,
)
def audit(call: CommandContext) -> None:
    """Audit a topic and save the findings as quality.<feed>_<name>."""
    inputs = {
        "feed": call.feed,
        "messages": call.open(call.topic)
        .read()
        .withColumn("topic", lit(call.feed.topic)),
        "bronze_events": call.warehouse.read(call.feed.bronze),
    }
    if call.offsets:
        inputs["offsets"] = call.read_offsets(call.offsets)
    findings = call_with_matching_args(registry.AUDITS[call.name], inputs)
    show(call.warehouse.save(f"quality.{call.feed.name}_{call.name}", findings))


@commands.add(
    "report", WAREHOUSE_ARG, name_argument(registry.REPORTS), EXTERNAL_BRONZE_ARG
)
def report(call: CommandContext) -> None:
    """Compute a report from the bronze tables and save it as gold.<name>."""
    report_df = call_with_matching_args(
        registry.REPORTS[call.name], call.bronze_events()
    )
    show(call.warehouse.save(f"gold.{call.name}", report_df))


@commands.add(
    "learn",
    WAREHOUSE_ARG,
    name_argument(registry.MODELS),
    argument(
        "--cutoff", type=date.fromisoformat, help="first day not to learn from (today)"
    ),
    EXTERNAL_BRONZE_ARG,
)
def learn(call: CommandContext) -> None:
    """Train and save a model, and write its predictions to ml.<name>."""
    cutoff_date = call.cutoff or datetime.now(UTC).date()
    inputs = {
        "warehouse": call.warehouse,
        "user_summary": call.warehouse.read(GOLD_USERS),
        "first_day": cutoff_date,
        "cutoff": datetime.combine(cutoff_date, time(), UTC),
        **call.bronze_events(),
    }
    show(call_with_matching_args(registry.MODELS[call.name], inputs).rows)


@commands.add(
    "query",
    name_argument(registry.export_queries()),
    argument("data_dir", help="folder with the exported tables"),
    OUTPUT_ARG,
)
def query(call: CommandContext) -> None:
    """Run any job or report on exported Parquet tables, without an existing warehouse."""
    write_or_show(
        registry.export_queries()[call.name](call.spark, call.data_dir), call.output
    )

"""Commands that move messages between the topics and the warehouse."""

from datetime import date

from shopstrata.cli import registry
from shopstrata.cli.commands import (
    FEED_ARG,
    EXTERNAL_BRONZE_ARG,
    TOPIC_ARG,
    TOPIC_HELP,
    WAREHOUSE_ARG,
    CommandContext,
    CommandRegistry,
    argument,
    call_with_matching_args,
    name_argument,
    key_value_argument,
    show,
)
from shopstrata.plans import bronze, recovery
from shopstrata.streaming import evolution, ingest

commands = CommandRegistry()

START_ARG = argument("--start", choices=("earliest", "latest"), default="earliest")
NEW_FIELDS_ARG = key_value_argument("--field", "a top-level field and its SQL type")
TRIGGER_ARGS = (
    argument(
        "--every", help="run until stopped, e.g. '30 seconds'; default: until caught up"
    ),
    argument(
        "--batch-size",
        type=int,
        help="most Kafka messages or file bytes per micro-batch",
    ),
)


@commands.add("ingest", WAREHOUSE_ARG, FEED_ARG, TOPIC_ARG, START_ARG, *TRIGGER_ARGS)
def ingest_topic(call: CommandContext) -> None:
    """Stream a topic into its bronze table."""
    topic = call.open(call.topic)
    ingest.start_ingest(
        call.warehouse, call.feed, topic, call.start, call.every
    ).awaitTermination()


@commands.add(
    "widen", WAREHOUSE_ARG, FEED_ARG, TOPIC_ARG, NEW_FIELDS_ARG, *TRIGGER_ARGS
)
def widen(call: CommandContext) -> None:
    """Evolve a bronze table's schema to include new JSON fields, then ingest valid messages."""
    topic = call.open(call.topic)
    new_fields = dict(call.field)
    query = evolution.start_evolved_ingest(
        call.warehouse, call.feed, topic, new_fields, call.every
    )
    query.awaitTermination()


@commands.add(
    "resume",
    WAREHOUSE_ARG,
    FEED_ARG,
    TOPIC_ARG,
    argument("offsets", help="its offset log"),
    *TRIGGER_ARGS,
)
def resume(call: CommandContext) -> None:
    """Resume ingesting a topic from a stopped consumer's committed offsets."""
    topic = call.open(call.topic)
    offsets = call.read_offsets(call.offsets)
    query = ingest.start_resumed_ingest(
        call.warehouse, call.feed, topic, offsets, call.every
    )
    query.awaitTermination()


@commands.add(
    "tail",
    TOPIC_ARG,
    argument(
        "--checkpoint", required=True, help="folder that remembers what was shown"
    ),
    argument("--sink", default="console", help="any streaming sink of Spark"),
    key_value_argument("--option", "an option of the sink"),
    START_ARG,
    *TRIGGER_ARGS,
)
def tail(call: CommandContext) -> None:
    """Show a topic's raw keys and values as strings."""
    topic = call.open(call.topic)
    sink_options = dict(call.option)
    query = ingest.start_tail(
        topic, call.checkpoint, call.sink, sink_options, call.start, call.every
    )
    query.awaitTermination()


@commands.add(
    "stream",
    WAREHOUSE_ARG,
    name_argument(registry.STREAMS),
    *(argument(f"--{name}", help=TOPIC_HELP) for name in registry.FEEDS),
    *TRIGGER_ARGS,
)
def stream(call: CommandContext) -> None:
    """Run a streaming job that updates tables directly from the topics."""
    addresses = {name: getattr(call, name) for name in registry.FEEDS}
    topics = {
        name: call.open(address) for name, address in addresses.items() if address
    }
    inputs = {"warehouse": call.warehouse, "every": call.every, **topics}
    call_with_matching_args(registry.STREAMS[call.name], inputs).awaitTermination()


@commands.add("rebuild", WAREHOUSE_ARG, FEED_ARG, TOPIC_ARG)
def rebuild(call: CommandContext) -> None:
    """Rebuild a bronze table from all valid messages in its topic."""
    bronze.rebuild(call.warehouse, call.feed, call.open(call.topic))


@commands.add(
    "backfill",
    WAREHOUSE_ARG,
    TOPIC_ARG,
    argument("first_day", type=date.fromisoformat),
    argument("last_day", type=date.fromisoformat),
)
def backfill(call: CommandContext) -> None:
    """Backfill a date range of bronze clicks from the topic, replacing the existing rows."""
    bronze.backfill_clicks(
        call.warehouse, call.open(call.topic), call.first_day, call.last_day
    )


@commands.add("recover", WAREHOUSE_ARG)
def recover(call: CommandContext) -> None:
    """Summarize the dead letters and re-ingest otherwise valid messages sent to the wrong topic."""
    show(recovery.triage_dead_letters(call.warehouse.read(ingest.DEAD_LETTERS)))
    recovery.recover_misrouted(call.warehouse)


@commands.add("publish", WAREHOUSE_ARG, FEED_ARG, TOPIC_ARG, EXTERNAL_BRONZE_ARG)
def publish(call: CommandContext) -> None:
    """Publish a bronze table's events to a topic as keyed JSON messages."""
    bronze.publish(
        call.warehouse.read(call.feed.bronze), call.feed, call.open(call.topic)
    )

"""Streaming tests with synthetic message batches, injected failures and restarts."""

import json
from collections import Counter
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from shopstrata.plans import bronze, daily, incremental, recovery, refresh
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
from shopstrata.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming import ingest, layers, orders, traffic
from tests import awkward_shop
from tests.comparison import assert_matches_sql, rows
from tests.helpers import (
    INJECTED_FAILURE_MESSAGE,
    FakeBroker,
    FaultInjectingWarehouse,
    at,
    make_events_df,
    reopen_warehouse,
    run_ahead,
)

MESSAGES = awkward_shop.generate_tables()


@pytest.fixture
def broker(spark, tmp_path) -> FakeBroker:
    return FakeBroker(spark, tmp_path / "topics [new]")


def make_stream_runner(start_query, *args):
    return lambda warehouse: start_query(warehouse, *args).awaitTermination()


def click(minutes: float, user_id: str = "u", event_type: str = "checkout") -> dict:
    timestamp = at(minutes).isoformat()
    return {
        "user_id": user_id,
        "session_id": "s",
        "event_type": event_type,
        "timestamp": timestamp,
    }


def update(order_id: str, status: str, minutes: float, **payload) -> dict:
    return {
        "order_id": order_id,
        "status": status,
        "timestamp": at(minutes).isoformat(),
        **payload,
    }


def streaming(start_query, *feeds):
    """Return a job that runs a streaming query over all available messages for the feeds."""
    return lambda warehouse, broker, export: make_stream_runner(
        start_query, *map(broker.topic, feeds)
    )(warehouse)


def make_ingest_job(feed):
    return streaming(
        lambda warehouse, topic: ingest.start_ingest(warehouse, feed, topic), feed
    )


def enriching(warehouse, broker, export) -> None:
    if not warehouse.locate(SILVER_ORDERS).partitions():
        warehouse.table(BRONZE_ORDERS).append(export.order_events())
        refresh.refresh_orders(warehouse)
    orders.start_order_enrichment(warehouse, broker.topic(ORDERS)).awaitTermination()


def resuming(warehouse, broker, export) -> None:
    topic = broker.topic(ORDERS)
    offsets = export.consumer_offsets()
    for _ in range(2):
        ingest.start_resumed_ingest(
            warehouse, ORDERS, topic, offsets
        ).awaitTermination()


def whole_flow(warehouse, broker, export) -> None:
    daily.run_from_topics(warehouse, *map(broker.topic, FEEDS))


# Maps each reference query to the job that must match its result and that job's output table.
JOBS = {
    "topics_to_gold": (whole_flow, GOLD_USERS),
    "ingest_clicks_stream": (make_ingest_job(CLICKS), BRONZE_CLICKS),
    "ingest_orders_stream": (make_ingest_job(ORDERS), BRONZE_ORDERS),
    "dead_letter_stream": (
        streaming(ingest.start_validated_ingest, *FEEDS),
        ingest.DEAD_LETTERS,
    ),
    "resume_from_offsets": (resuming, ingest.resumed_tables(ORDERS)[0]),
    "stream_click_dedup": (
        streaming(layers.start_silver_clicks, CLICKS),
        SILVER_CLICKS,
    ),
    "stream_order_state": (
        streaming(layers.start_silver_orders, ORDERS),
        SILVER_ORDERS,
    ),
    "stream_user_summary": (streaming(layers.start_user_summary, *FEEDS), GOLD_USERS),
    "stream_user_sessions": (
        streaming(traffic.start_user_visits, CLICKS),
        traffic.USER_VISITS,
    ),
    "stream_order_enrichment": (enriching, orders.ENRICHED_UPDATES),
    "stream_traffic_windows": (
        streaming(traffic.start_traffic_windows, CLICKS),
        traffic.TRAFFIC_WINDOWS,
    ),
    "stream_checkout_order_match": (
        streaming(orders.start_checkout_matches, *FEEDS),
        orders.CHECKOUT_MATCHES,
    ),
    "stream_unpaid_order_alerts": (
        streaming(orders.start_unpaid_alerts, ORDERS),
        orders.UNPAID_ALERTS,
    ),
}


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward, tmp_path_factory):
    """Deliver the edge-case messages in three batches, failing the job during the second."""
    base_dir = tmp_path_factory.mktemp("streams")

    def run_with_failure(name: str, writes_before_stop: int) -> Warehouse:
        (job, _), prefix = JOBS[name], f"test_{uuid4().hex[:8]}_"
        warehouse = Warehouse(
            spark, str(base_dir / prefix / "ware house"), prefix=prefix
        )
        broker = FakeBroker(spark, base_dir / prefix / "topics [new]")
        for batch in range(3):
            for feed in FEEDS:
                broker.deliver(
                    feed, MESSAGES[feed.topic][200 * batch : 200 * (batch + 1)]
                )
            if batch == 1:
                with pytest.raises(
                    (StreamingQueryException, RuntimeError),
                    match=INJECTED_FAILURE_MESSAGE,
                ):
                    job(
                        FaultInjectingWarehouse(warehouse, after=writes_before_stop),
                        broker,
                        awkward,
                    )
            else:
                job(reopen_warehouse(warehouse), broker, awkward)
        return warehouse

    with run_ahead(request, run_with_failure) as futures:
        yield futures


@pytest.fixture
def restarted(request, interrupted_runs) -> Warehouse:
    """Return the warehouse produced by the job `name` after one failure and a restart."""
    return interrupted_runs[request.node.name].result()


@pytest.mark.parametrize("writes_before_stop", [1, 3, 4])
@pytest.mark.parametrize("name", ["dead_letter_stream"])
def test_messages_are_written_exactly_once_to_bronze_or_dead_letters(
    restarted, awkward_dir, name, writes_before_stop
):
    assert_matches_sql(
        restarted.read(BRONZE_CLICKS), "rebuild_bronze_clicks", awkward_dir
    )
    assert_matches_sql(
        restarted.read(BRONZE_ORDERS), "rebuild_bronze_orders", awkward_dir
    )
    rejected_df = restarted.read(ingest.DEAD_LETTERS)
    assert_matches_sql(rejected_df, name, awkward_dir)
    audit_df = (
        restarted.read(ingest.INGEST_AUDIT)
        .groupBy("topic")
        .sum("rows_in", "rows_rejected")
    )
    rejected_counts = rows(rejected_df.groupBy("topic").count())
    assert rows(audit_df) == [
        (topic, len(MESSAGES[topic]), count) for topic, count in rejected_counts
    ]


@pytest.mark.parametrize(("name", "writes_before_stop"), [("resume_from_offsets", 1)])
def test_resumed_ingest_stores_end_offsets(restarted, name, writes_before_stop):
    events_df, offsets_df = map(restarted.read, ingest.resumed_tables(ORDERS))
    expected_offsets_df = events_df.selectExpr(
        "partition_id", "msg_offset + 1 AS end_offset"
    )
    assert rows(offsets_df.groupBy("partition_id").max("end_offset")) == rows(
        expected_offsets_df.groupBy("partition_id").max("end_offset")
    )


def test_restart_completes_partially_written_batch(warehouse, broker):
    broker.send(CLICKS, click(0), {"page": "/home"})
    broker.send(ORDERS, update("o", "paid", 0))
    job = make_stream_runner(ingest.start_validated_ingest, *map(broker.topic, FEEDS))
    with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
        job(FaultInjectingWarehouse(warehouse, before=ingest.DEAD_LETTERS))
    job(reopen_warehouse(warehouse))
    specs = BRONZE_CLICKS, BRONZE_ORDERS, ingest.DEAD_LETTERS, ingest.INGEST_AUDIT
    assert [warehouse.read(spec).count() for spec in specs] == [1, 1, 1, 2]


def test_latest_starting_offset_skips_backlog_only_on_first_run(
    warehouse, broker, caplog
):
    caplog.set_level("INFO", logger="shopstrata")
    job = make_stream_runner(
        ingest.start_ingest, CLICKS, broker.topic(CLICKS), "latest"
    )
    for user_id in ("old", "new", "newer"):
        broker.send(CLICKS, click(0, user_id))
        job(warehouse)
    assert rows(warehouse.read(BRONZE_CLICKS), "user_id") == [("new",), ("newer",)]
    assert "Batch 2 landed 1 rows" in caplog.text


def test_stream_with_trigger_interval_runs_until_stopped(warehouse, broker):
    query = ingest.start_ingest(
        warehouse, CLICKS, broker.topic(CLICKS), every="100 milliseconds"
    )
    try:
        for count in (1, 2):
            broker.send(CLICKS, click(count))
            query.processAllAvailable()
            assert (
                query.isActive
                and reopen_warehouse(warehouse).read(BRONZE_CLICKS).count() == count
            )
    finally:
        query.stop()


def test_missing_topic_folder_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        FolderTopic(spark, str(tmp_path / "nowhere")).stream()


def test_backlog_is_ingested_in_bounded_batches(warehouse, broker):
    for minutes in range(3):
        broker.send(CLICKS, click(minutes))
    topic = FolderTopic(warehouse.spark, broker.topic(CLICKS).path, batch_bytes=1)
    ingest.start_ingest(warehouse, CLICKS, topic).awaitTermination()
    assert len(warehouse.table(BRONZE_CLICKS).loads()) == 3


def test_tail_outputs_each_raw_message_once(spark, broker, tmp_path):
    values = [b' {"a": 1} ', b"", None, b"caf\xc3\xa9 \xff\xe2\x82", b"x" * 20_000]
    output_dir = str(tmp_path / "shown")
    checkpoint = str(tmp_path / "checkpoint")
    for batch in (values[:2], values[2:]):
        broker.deliver(CLICKS, [awkward_shop.message(0, value) for value in batch])
        query = ingest.start_tail(
            broker.topic(CLICKS), checkpoint, "parquet", {"path": output_dir}
        )
        query.awaitTermination()
    expected = sorted(
        value.decode(errors="replace") for value in values if value is not None
    )
    assert rows(spark.read.parquet(output_dir), "value") == [
        (text,) for text in (None, *expected)
    ]


def test_console_tail_prints_each_message_once_across_restart(
    broker, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(ingest, "PAGE_BYTES", 500)
    values = [f"message\n{i:03}" for i in range(150)]
    for batch in (values[:100], values[100:]):
        broker.deliver(
            CLICKS, [awkward_shop.message(0, value.encode()) for value in batch]
        )
        ingest.start_tail(
            broker.topic(CLICKS), str(tmp_path / "checkpoint")
        ).awaitTermination()
    printed_values = [
        json.loads(line)["value"] for line in capsys.readouterr().out.splitlines()
    ]
    assert sorted(printed_values) == values


def test_latest_starting_offset_works_on_published_folder_topic(
    spark, warehouse, broker
):
    topic = broker.topic(CLICKS)
    for user_id in ("old", "new"):
        bronze.publish(
            make_events_df(spark, CLICKS, *[{"user_id": user_id}] * 2), CLICKS, topic
        )
        ingest.start_ingest(warehouse, CLICKS, topic, "latest").awaitTermination()
    assert rows(warehouse.read(BRONZE_CLICKS), "user_id") == [("new",)] * 2
    assert (
        topic.read().dropna().select("partition_id", "msg_offset").distinct().count()
        == 4
    )


def test_tail_of_export_returns_all_click_messages(spark, awkward_dir):
    def decode(raw: bytes | None) -> str | None:
        return None if raw is None else raw.decode(errors="replace")

    expected = Counter(
        (decode(msg["key"]), decode(msg["value"])) for msg in MESSAGES[CLICKS.topic]
    )
    assert Counter(rows(ingest.topic_tail_stream(spark, awkward_dir))) == expected


def test_unpaid_alert_fires_on_event_time_and_late_payment_retracts_it(
    warehouse, broker
):
    def send_and_get_alerts(*events: dict) -> list[tuple]:
        broker.send(ORDERS, *events)
        orders.start_unpaid_alerts(warehouse, broker.topic(ORDERS)).awaitTermination()
        return rows(warehouse.read(orders.UNPAID_ALERTS), "order_id")

    assert (
        send_and_get_alerts(update("a", "placed", 0), update("other", "shipped", 60))
        == []
    )
    assert send_and_get_alerts(update("other", "delivered", 61)) == [("a",)]
    assert send_and_get_alerts(update("a", "paid", 60), update("b", "placed", -5)) == [
        ("b",)
    ]


def test_late_click_merges_two_visits(warehouse, broker):
    def send_and_get_visits(*events: dict) -> list[tuple]:
        broker.send(CLICKS, *events)
        traffic.start_user_visits(warehouse, broker.topic(CLICKS)).awaitTermination()
        return rows(
            warehouse.read(traffic.USER_VISITS),
            "visit_start",
            "visit_end",
            "click_count",
        )

    assert send_and_get_visits(click(0), click(60)) == [
        (at(0), at(0), 1),
        (at(60), at(60), 1),
    ]
    assert send_and_get_visits(click(30), click(60)) == [(at(0), at(60), 3)]


def test_late_placed_event_reassigns_order_to_another_user(warehouse, broker):
    def send_and_get_totals(event: dict) -> list[tuple]:
        broker.send(ORDERS, event)
        layers.start_user_summary(
            warehouse, *map(broker.topic, FEEDS)
        ).awaitTermination()
        return rows(
            warehouse.read(GOLD_USERS), "user_id", "total_orders", "total_revenue"
        )

    assert send_and_get_totals(update("o", "placed", 9, user_id="a", amount=5)) == [
        ("a", 1, 5.0)
    ]
    assert send_and_get_totals(update("o", "placed", 1, user_id="b")) == [("b", 1, 5.0)]


def test_stream_without_checkpoint_rejects_non_empty_table(warehouse, broker, awkward):
    warehouse.table(SILVER_CLICKS).append(awkward.click_events())
    with pytest.raises(ValueError, match="no checkpoint"):
        layers.start_silver_clicks(warehouse, broker.topic(CLICKS))


def test_incremental_update_does_not_truncate_tables_written_by_stream(
    warehouse, broker
):
    broker.send(CLICKS, click(0))
    layers.start_user_summary(warehouse, *map(broker.topic, FEEDS)).awaitTermination()
    with pytest.raises(ValueError, match="holds rows that"):
        incremental.catch_up_with_bronze(reopen_warehouse(warehouse))
    assert (
        warehouse.read(SILVER_CLICKS).count() == warehouse.read(GOLD_USERS).count() == 1
    )


@pytest.mark.parametrize("writes_before_stop", [1, 3])
def test_misrouted_messages_are_recovered_once(warehouse, broker, writes_before_stop):
    broker.send(CLICKS, update("o", "paid", 0), {"page": "/home"})
    broker.send(ORDERS, click(0))
    ingest.start_validated_ingest(
        warehouse, *map(broker.topic, FEEDS)
    ).awaitTermination()
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        recovery.recover_misrouted(
            FaultInjectingWarehouse(warehouse, after=writes_before_stop)
        )
    broker.send(CLICKS, {"page": "/later"})
    ingest.start_validated_ingest(
        warehouse, *map(broker.topic, FEEDS)
    ).awaitTermination()
    assert [recovery.recover_misrouted(warehouse) for _ in range(2)] == [2, 0]
    assert rows(warehouse.read(BRONZE_ORDERS), "order_id", "status") == [("o", "paid")]
    assert rows(warehouse.read(BRONZE_CLICKS), "user_id", "event_time") == [
        ("u", at(0))
    ]


def test_kafka_url_opens_topic_with_bounded_reads_and_common_schema(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/clicks")
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "clicks")
    assert topic.reader_options(startingOffsets="latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": topic.task_messages,
    }
    records_df = spark.createDataFrame(
        [(b"k", b"v", "clicks", 3, 17, at(0))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert rows(from_kafka_records(records_df)) == [(3, 17, b"k", b"v", at(0))]
    ssl_topic = open_topic(
        spark, "kafka://one:9093/clicks?kafka.security.protocol=SSL", batch_size=5
    )
    assert ssl_topic.reader_options()["kafka.security.protocol"] == "SSL"
    assert (ssl_topic.name, ssl_topic.batch_messages) == ("clicks", 5)
    with pytest.raises(ValueError, match="Expected kafka"):
        open_topic(spark, "kafka://one:9092")

"""Test reports on small synthetic inputs against hand-computed results."""

import json
import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from shopstrata.analytics import attribution, buyers, pages
from shopstrata.learning import recommendations
from shopstrata.operators import skew
from shopstrata.plans import history, recovery
from shopstrata.quality import data_tests, monitors, topic_audits
from shopstrata.schemas import CLICKS, ORDERS
from tests.comparison import rows
from tests.helpers import at, make_events_df

MINUTES_PER_DAY = 24 * 60


def order(
    order_number: int, user_id: str, minutes: float, amount: float = 1.0, **overrides
) -> dict:
    defaults = {
        "order_id": f"o{order_number}",
        "user_id": user_id,
        "status": "placed",
        "amount": amount,
    }
    return {**defaults, "event_time": at(minutes), **overrides}


def make_product_click(user_id: str, page: str, minutes: float) -> dict:
    return {
        "user_id": user_id,
        "page": page,
        "event_type": "product_click",
        "event_time": at(minutes),
    }


def test_linear_attribution_keeps_small_amounts_precise_alongside_extreme_ones(spark):
    clicks = [
        make_product_click("u", "/a", 0),
        make_product_click("u", "/b", 1),
        make_product_click("u", "/c", 3 * MINUTES_PER_DAY),
    ]
    orders = [
        order(1, "u", 2, 1e19),
        order(2, "u", 3 * MINUTES_PER_DAY, 0.07),
        order(3, "v", 1, -3e200),
    ]
    clicks += [make_product_click("v", "/d", 0), make_product_click("w", "/e", 0)]
    orders += [order(4, "w", 1, math.inf)]
    attribution_df = attribution.shared_credit(
        make_events_df(spark, CLICKS, *clicks), make_events_df(spark, ORDERS, *orders)
    )
    assert rows(attribution_df) == [
        ("/a", 0.5, 5e18),
        ("/b", 0.5, 5e18),
        ("/c", 1.0, 0.07),
        ("/d", 1.0, pytest.approx(-3e200)),
        ("/e", 1.0, math.inf),
    ]


def test_buyer_ranks_and_scores_keep_cent_precision_with_extreme_amounts(spark):
    amounts_by_user = {
        "a": [1e40, 0.02],
        "b": [1e40, 0.01],
        "c": [0.1, 0.2],
        "d": [0.3],
        "e": [-1e40],
    }
    sales = [
        (user_id, amount)
        for user_id, amounts in amounts_by_user.items()
        for amount in amounts
    ]
    events = make_events_df(
        spark, ORDERS, *(order(n, u, n, x) for n, (u, x) in enumerate(sales))
    )
    assert rows(buyers.rank_by_revenue(events)) == [
        ("a", 1e40, 1, 0.2, 1.0),
        ("b", 1e40, 2, 0.4, 2.0),
        ("c", 0.3, 3, 0.8, 2.0),
        ("d", 0.3, 3, 0.8, 2.0),
        ("e", -1e40, 5, 1.0, 1.0),
    ]
    scores = rows(buyers.grade_buyers(events), "user_id", "monetary_score")
    assert dict(scores) == {"a": 5, "b": 4, "c": 2, "d": 2, "e": 1}


def test_buyer_ranks_and_scores_handle_non_finite_amounts(spark):
    amounts = {"a": math.inf, "b": 5.0, "c": -math.inf, "d": math.nan}
    events = make_events_df(
        spark, ORDERS, *(order(ord(u), u, 0, x) for u, x in amounts.items())
    )
    ranks = rows(buyers.rank_by_revenue(events), "user_id", "revenue_rank")
    assert dict(ranks) == {"a": 1, "b": 2, "c": 3, "d": 4}
    scores = dict(rows(buyers.grade_buyers(events), "user_id", "monetary_score"))
    assert scores["a"] > scores["b"] > scores["c"]


def test_revenue_to_date_is_identical_with_and_without_hot_key_splitting(
    spark, monkeypatch
):
    events = make_events_df(
        spark, ORDERS, *(order(n, "u", n / 7, 0.1) for n in range(500))
    )
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    for hot_key_threshold in (10, 10**6):
        monkeypatch.setattr(skew, "BUSY_ROWS", hot_key_threshold)
        actual = rows(buyers.number_orders(events), "order_number", "revenue_to_date")
        assert actual == [(n, n / 10) for n in range(1, 501)]


def test_hourly_volume_distributes_gap_filling_for_far_future_click(spark):
    minutes = [day * MINUTES_PER_DAY for day in range(7)] + [
        100 * 365 * MINUTES_PER_DAY
    ]
    clicks = make_events_df(
        spark, CLICKS, *({"event_time": at(minute)} for minute in minutes)
    )
    hourly_df = monitors.hourly_volume(clicks)
    partition_sizes = [
        count for _, count in rows(hourly_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 100 * 365 * 24 + 1 > max(partition_sizes)
    assert rows(
        hourly_df.dropna(subset="alert"), "hour_start", "baseline", "alert"
    ) == [(at(day * MINUTES_PER_DAY), 1, "low") for day in range(7, 11)]


def test_recommendations_keep_and_rank_all_links_of_hub_product(spark, warehouse):
    purchases = [
        (f"u{n}", sku) for n in range(150) for sku in ("hub", f"s{n % 100:02}")
    ]
    purchases += [
        ("collector", sku) for sku in ("hub", *(f"s{n:02}" for n in range(70)))
    ]
    events = [
        order(n, user_id, n, items=[sku]) for n, (user_id, sku) in enumerate(purchases)
    ]
    events_df = make_events_df(spark, ORDERS, *events)
    recommendations_df = recommendations.recommend_products(
        warehouse, events_df, at(MINUTES_PER_DAY)
    ).rows
    links = spark.table(warehouse.catalog_name("ml.product_links"))
    assert links.filter("sku = 'hub'").count() == 100
    for user_id, first_sku_index in (("u0", 1), ("collector", 70)):
        actual = rows(
            recommendations_df.filter(col("user_id") == user_id), "place", "sku"
        )
        assert actual == [
            (rank + 1, f"s{first_sku_index + rank:02}") for rank in range(10)
        ]


def test_cohort_value_accumulates_weekly_and_excludes_cancelled_orders(spark):
    events = [
        order(1, "a", MINUTES_PER_DAY, 10.0),
        order(2, "b", 2 * MINUTES_PER_DAY, 30.0),
        order(3, "a", 15 * MINUTES_PER_DAY, 20.0),
        order(4, "c", MINUTES_PER_DAY, 99.0, status="cancelled"),
    ]
    assert rows(buyers.cohort_value(make_events_df(spark, ORDERS, *events))) == [
        (date(2026, 5, 11), 0, 2, 2, 40.0, 2, 20.0),
        (date(2026, 5, 11), 2, 1, 1, 20.0, 2, 30.0),
    ]


def test_freshness_counts_stale_rows_and_ignores_empty_commits(spark):
    commits = [(1, at(10)), (2, at(20)), (3, at(100))]
    snapshots = spark.createDataFrame(commits, ["snapshot_id", "committed_at"])
    ingested_rows = [(1, at(9)), (3, at(40)), (3, at(30)), (3, None)]
    events = spark.createDataFrame(ingested_rows, ["snapshot_id", "event_time"])
    assert rows(history.compute_freshness(snapshots, events)) == [
        (date(2026, 5, 10), 4, 1, 4200.0, 5400.0)
    ]


def test_dead_letter_triage_counts_messages_valid_for_another_feed(spark):
    data = [(0, b'{"order_id":"o"}', "missing_key"), (1, b"{}", "missing_key")]
    data += [(0, None, "empty")]
    dead_letters = spark.createDataFrame(data, ["partition_id", "value", "reason"])
    assert rows(
        recovery.triage_dead_letters(
            dead_letters.withColumn("topic", lit(CLICKS.topic))
        )
    ) == [
        (CLICKS.topic, "empty", 1, 0, 1, 0),
        (CLICKS.topic, "missing_key", 2, 18, 2, 1),
    ]


def test_relationship_check_flags_orphan_values_and_ignores_nulls(spark):
    child_df = spark.sql("SELECT explode(array('a', 'b', 'b', NULL)) AS id")
    parent_df = spark.sql("SELECT explode(array('a', 'a', 'B')) AS id")
    assert rows(data_tests.find_unmatched_values(child_df, "id", parent_df)) == [
        ("b", 2)
    ]


def test_topic_audits_report_retry_delays_and_key_usage(spark):
    data = [
        ("a", b"a", 0, 0),
        ("a", None, 1, 0.5),
        ("a", b"a", 0, 0.25),
        ("b", b"a", 0, 0),
    ]
    data += [("c", b"c", 2, 0), ("c", b"c", 2, 30 * MINUTES_PER_DAY)]
    messages = spark.createDataFrame(
        [
            (json.dumps({"user_id": user_id}).encode(), key, partition, at(minutes))
            for user_id, key, partition, minutes in data
        ],
        "value binary, key binary, partition_id bigint, broker_time timestamp",
    )
    delays = topic_audits.retry_delays(messages, CLICKS)
    assert rows(delays, "events", "retries", "max_seconds") == [
        (1, 1, 2_592_000.0),
        (1, 2, 30.0),
    ]
    assert rows(topic_audits.key_usage(messages, CLICKS)) == [(6, 1, 1, 3, 1, 0.5)]


def test_search_outcomes_count_click_throughs_and_exits(spark):
    search_event = {
        "event_type": "search",
        "page": "/search?q=lamp",
        "event_time": at(0),
    }
    clicks = [
        *(
            {**search_event, "session_id": session_id}
            for session_id in ("found", "left", "left")
        ),
        {**make_product_click("u", "/product/1", 1), "session_id": "found"},
    ]
    outcomes = pages.search_outcomes(make_events_df(spark, CLICKS, *clicks))
    assert rows(outcomes) == [("lamp", 2, 2, 1, 1, 0.5)]

"""Check physical plans for minimal shuffles, pruned scans and the absence of Python UDFs."""

import re

import pytest

from shopstrata.analytics import attribution, sessions
from shopstrata.operators.clicks import distinct_clicks, page_steps, filter_new_clicks
from shopstrata.operators.messages import valid_events, validate
from shopstrata.operators.orders import order_states
from shopstrata.operators.skew import per_key
from shopstrata.operators.users import summarize_events
from shopstrata.schemas import BRONZE_CLICKS, CLICKS, ORDERS


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_silver_uses_one_shuffle_per_table_with_partial_aggregation(awkward, plan_of):
    for df in (
        distinct_clicks(awkward.click_events()),
        order_states(awkward.order_events()),
    ):
        plan = plan_of(df)
        assert count_shuffles(plan) == 1
        assert re.search(r"Exchange \(\d+\)\s+\+- \w+Aggregate", plan)


def test_gold_adds_one_shuffle_per_input_and_prunes_items_column(awkward, plan_of):
    plan = plan_of(summarize_events(awkward.click_events(), awkward.order_events()))
    assert count_shuffles(plan) == 4
    assert "items" not in plan


@pytest.mark.parametrize("read", [valid_events, validate])
def test_messages_are_parsed_once_in_jvm_without_shuffle(awkward, plan_of, read):
    plan = plan_of(read(awkward.topic(ORDERS).read(), ORDERS).filter("status = 'paid'"))
    assert plan.count("from_json") == 1
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_non_hot_keys_are_deduplicated_and_sorted_in_one_shuffle(awkward, plan_of):
    assert (
        count_shuffles(
            plan_of(per_key(awkward.click_events(), "session_id", page_steps))
        )
        == 1
    )
    assert count_shuffles(plan_of(sessions.number_visits(awkward.click_events()))) == 1


def test_attribution_pushes_down_filter_and_avoids_join(awkward, plan_of):
    plan = plan_of(
        attribution.last_clicks(awkward.click_events(), awkward.order_events())
    )
    assert "EqualTo(event_type,product_click)" in plan
    assert "Join" not in plan


def test_small_merge_prefilters_stored_clicks_with_broadcast_semi_join(
    awkward, plan_of
):
    incoming_df = valid_events(awkward.topic(CLICKS).read(), CLICKS)
    plan = plan_of(filter_new_clicks(incoming_df, awkward.click_events()))
    assert "BroadcastHashJoin LeftSemi" in plan


def test_day_filter_prunes_partitions(spark, filled, plan_of):
    clicks = spark.table(filled.catalog_name(BRONZE_CLICKS.name))
    assert re.search(
        r"PartitionFilters: .*2026-04-06", plan_of(clicks.filter("day = '2026-04-06'"))
    )

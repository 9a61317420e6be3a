"""Tests for column expressions using synthetic values, many of them deliberately malformed."""

import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, concat, lit, struct, to_json, transform

from shopstrata.functions.json_values import (
    parse_json_members,
    parse_json_object,
    blank_json_strings,
    json_type,
)
from shopstrata.functions.numbers import magnitude_bucket, sum_amounts, to_cents
from shopstrata.functions.shop import is_valid_transition, search_term, sku_of_page
from shopstrata.functions.times import parse_instant, utc_day, utc_week
from shopstrata.schemas import ORDER_FIELDS
from tests.comparison import rows


@pytest.fixture
def check(spark):
    """Assert that a single-column expression maps each key of `cases` to its value."""

    def run(expression, sql_type: str, cases: dict) -> None:
        input_df = spark.createDataFrame(list(enumerate(cases)), f"n int, x {sql_type}")
        actual = [
            value for _, value in rows(input_df.select("n", expression(col("x"))))
        ]
        assert dict(zip(cases, actual, strict=True)) == cases

    return run


def test_parse_json_object_requires_single_valid_object(check):
    cases = {
        b'{"order_id": "a"}': "a",
        b' \n{"x": {"order_id": "inner"}, "order_id": "a}"}\t': "a}",
        b'{"order_id": 7}': "7",
        b'{"order_id": ""}': "",
        b'{"order_id": "a", "order_id": "b"}': "b",
        b'{"order_id": "a", "_end_of_message": 1}': "a",
        b'{"ORDER_ID": "a"}': None,
        b'{"order_id": "a"} ': "a",
        b'{"order_id": "a"}x': None,
        b'{"order_id": "a"}]': None,
        b'{"order_id": "a"},{"_end_of_message": 0}': None,
        b'{"order_id": "a",}': None,
        b'{"order_id": "a"': None,
        b'[{"order_id": "a"}]': None,
        b"{'order_id': 'a'}": None,
        b'{"order_id": "\xff"}': None,
        b'{"order_id": "a", "amount": NaN}': None,
        b"": None,
        None: None,
    }
    check(
        lambda value: parse_json_object(value, ORDER_FIELDS)["order_id"],
        "binary",
        cases,
    )


def test_type_mismatch_nulls_only_affected_field(check):
    def extract_fields(value):
        payload = parse_json_object(value, ORDER_FIELDS)
        return to_json(
            struct(*(payload[n].alias(n) for n in ("amount", "items", "status")))
        )

    cases = {
        b'{"amount": "9.5", "items": "sku-1", "status": "x"}': '{"status":"x"}',
        b'{"amount": [1], "items": {"a": 1}, "status": "x"}': '{"status":"x"}',
        b'{"amount": 9, "items": [1, null, "b"]}': '{"amount":9.0,"items":["1",null,"b"]}',
        b'{"amount": true, "items": []}': '{"items":[]}',
    }
    check(extract_fields, "binary", cases)


def test_string_field_preserves_numeric_literals(check):
    numbers = [
        "7.50",
        "1e3",
        "-1.0E+2",
        "-0",
        "0",
        "1e999",
        "0.12345678901234567890123",
        "9" * 30,
    ]
    cases = {b'{"order_id": %s}' % number.encode(): number for number in numbers} | {
        b'{"order_id": "7.5", "x": {"order_id": 7.50}}': "7.5",
        b'{"order_id": 7.500, "order_id": 7.50}': "7.50",
        rb'{"x": "\"order_id\": 7.500, \\", "order_id": 7.50, "y": [true, 1]}': "7.50",
        b'{"x": "%s", "order_id": 7.50}' % (rb"a\n" * 20_000): "7.50",
        b'{"order_id": 7.50.1}': None,
    }
    check(
        lambda value: parse_json_object(value, ORDER_FIELDS)["order_id"],
        "binary",
        cases,
    )


def test_items_preserve_numeric_literals_while_amount_is_parsed(check):
    cases = {
        b'{"amount": 7.50, "items": [7.50, "a", null, true]}': (
            '{"amount":7.5,"items":["7.50","a",null,"true"]}'
        )
    }
    check(
        lambda value: to_json(parse_json_object(value, ORDER_FIELDS)), "binary", cases
    )


def test_json_members_preserve_types_and_keep_last_duplicate_key(check):
    def describe_members(value):
        return transform(
            parse_json_members(value), lambda m: concat(m.key, json_type(m.value))
        )

    cases = {
        b'{"a": "1", "b": 1.5, "c": true}': ["astring", "bnumber", "cboolean"],
        b'{"a": [], "b": {"c": 1}, "c": null}': ["aarray", "bobject", "cnull"],
        b'{"a": 1, "A": 2, "a": "x"}': ["Anumber", "astring"],
        b"{}": [],
        b'{"a": 1} 2': None,
    }
    check(describe_members, "binary", cases)


def test_blank_json_strings_preserves_keys_types_and_validity(spark):
    rng = random.Random(5)

    def make_text() -> str:
        return "".join(rng.choices('aa1/,:}] "\\é', k=rng.randrange(4)))

    def make_message() -> bytes:
        members = {
            make_text(): rng.choice(
                [make_text(), [make_text(), 1], {make_text(): make_text()}]
            )
            for _ in range(3)
        }
        payload = json.dumps(members, separators=rng.choice([None, (",", ":")]))
        pos = rng.randrange(2 * len(payload))
        return (
            payload[:pos] + rng.choice(["", "", '"', "a", "\n"]) + payload[pos + 1 :]
        ).encode()

    def describe_members(value):
        return transform(
            parse_json_members(value), lambda m: concat(m.key, json_type(m.value))
        )

    df = spark.createDataFrame([(make_message(),) for _ in range(3000)], "value binary")
    blanked = blank_json_strings(df.value)
    assert df.filter(
        describe_members(df.value).isNotNull() & (blanked != df.value)
    ).count()
    assert (
        rows(
            df.filter(~describe_members(blanked).eqNullSafe(describe_members(df.value)))
        )
        == []
    )


def test_timestamps_are_parsed_strictly_in_utc(check):
    expected = datetime(2026, 3, 8, 5, 45, tzinfo=UTC)
    cases = {
        "2026-03-08T05:45:00+00:00": expected,
        "2026-03-08T05:45:00Z": expected,
        "2026-03-08T05:45:00": expected,
        "2026-03-08T02:15:00-03:30": expected,
        "2026-03-08 05:45": expected,
        "20260308T064500+01": expected,
        "2026-03-08T05:45:00.000001999Z": expected.replace(microsecond=1),
        "2026-03-08": expected.replace(hour=0, minute=0),
        "2026-02-30T00:00:00Z": None,
        "08/03/2026 05:45": None,
        "1772948700000": None,
        "05:45": None,
        "2026": None,
        "": None,
    }
    check(parse_instant, "string", cases)


def test_utc_day_and_week_ignore_session_time_zone(check):
    sunday_night = datetime(2026, 3, 8, 23, 59, 59, 999999, tzinfo=UTC)
    monday = datetime(2026, 3, 9, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    timestamps = (sunday_night, monday, before_epoch)
    check(utc_day, "timestamp", {ts: ts.date() for ts in timestamps})
    check(
        utc_week,
        "timestamp",
        {sunday_night: date(2026, 3, 2), monday: date(2026, 3, 9)},
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_amounts_is_independent_of_partitioning(spark, partitions):
    amounts = spark.range(1000, numPartitions=partitions).select(
        lit(0.1).alias("amount")
    )
    assert amounts.select(sum_amounts(col("amount"))).first()[0] == 100.0


def test_sum_amounts_handles_decimal_overflow_and_empty_input(spark):
    amounts = spark.createDataFrame([(1e30,), (1.0,), (None,)], "amount double")
    assert amounts.select(sum_amounts(col("amount"))).first()[0] == 1e30
    assert amounts.limit(0).select(sum_amounts(col("amount"))).first()[0] == 0.0


def test_to_cents_rounds_half_away_from_zero(check):
    cases = {0.125: "0.13", -0.125: "-0.13", 1.005: "1.01", None: "0.00"}
    check(lambda amount: to_cents(amount).cast("string"), "double", cases)


def test_magnitude_bucket_is_monotonic(spark):
    numbers = [(x,) for x in (-1e300, -5.0, -0.01, 0.0, 0.01, 1.0, 1.0001, 1e9, 1e300)]
    bucketed_df = spark.createDataFrame(numbers, "x double").select(
        "x", magnitude_bucket(col("x"))
    )
    buckets = [bucket for _, bucket in sorted(bucketed_df.collect())]
    assert buckets == sorted(buckets)


def test_extracts_sku_and_search_term_from_page(check):
    products = {
        "/product/07": "sku-07",
        "/product/7?a\nb": "sku-7",
        "/product/7/": None,
    }
    check(sku_of_page, "string", {**products, "/product/7\n": None, "/product/٣": None})
    terms = {
        "/search?q=red+h%C3%A4t": "red hät",
        "/search?a=1&q=100%": "100%",
        "/search": None,
    }
    check(search_term, "string", {**terms, "/search?faq=x": None, "/offers?q=x": None})


def test_order_lifecycle_allows_six_transitions(spark):
    statuses = ["placed", "paid", "shipped", "delivered", "cancelled", "returned"]
    transitions = spark.createDataFrame(
        [(a, b) for a in statuses for b in statuses], ["a", "b"]
    )
    assert rows(transitions.filter(is_valid_transition(col("a"), col("b")))) == [
        ("paid", "cancelled"),
        ("paid", "shipped"),
        ("placed", "cancelled"),
        ("placed", "paid"),
        ("shipped", "cancelled"),
        ("shipped", "delivered"),
    ]

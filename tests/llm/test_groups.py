"""Tests for joining group aggregates back to skewed data where one key has a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shopstrata.llm import groups, tasks


@pytest.fixture
def rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id div 2) AS key")


@pytest.mark.parametrize("most_broadcast", [0, 10**6])
def test_join_groups_matches_inner_join(rows, monkeypatch, most_broadcast):
    monkeypatch.setattr(tasks, "MAX_BROADCAST_ROWS", most_broadcast)
    monkeypatch.setattr(groups, "ROWS_PER_SALT", 10)
    aggregates_df = groups.aggregate_groups(
        rows, "key", F.min("id").alias("first"), having="size > 1"
    )
    joined_df = groups.join_groups(rows, aggregates_df, "key")
    assert sorted(joined_df.collect()) == sorted(
        rows.join(aggregates_df, "key").collect()
    )


def test_join_groups_spreads_hot_key_across_partitions(rows, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(groups, "ROWS_PER_SALT", 10)
    joined_df = groups.join_groups(rows, groups.aggregate_groups(rows, "key"), "key")
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 600


@pytest.mark.parametrize("rows_per_salt", [10, 10**6])
@pytest.mark.parametrize("lowest_key", [-1, 0])
def test_lookup_equals_left_join_for_matched_and_unmatched_hot_key(
    rows, monkeypatch, rows_per_salt, lowest_key
):
    monkeypatch.setattr(groups, "ROWS_PER_SALT", rows_per_salt)
    rows = rows.selectExpr(
        "id", "nullif(key, 7) AS key", "'mine' AS size", "'mine' AS salt"
    )
    lookup_df = rows.sparkSession.range(lowest_key, 500).selectExpr(
        "id AS key", "-id AS value"
    )
    actual = groups.look_up(rows, lookup_df, "key")
    expected = rows.join(lookup_df, "key", "left")
    assert actual.columns == expected.columns
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_lookup_spreads_unmatched_duplicates_across_partitions(rows, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_SALT", 10)
    session = rows.sparkSession
    keys_df = session.range(0, 3000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = groups.look_up(
        keys_df, session.range(500).selectExpr("id AS key", "id AS value"), "key"
    )
    partition_counts = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "value").collect()
    )
    assert max(partition_counts.values()) < 600

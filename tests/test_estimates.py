"""Tests comparing sketch-based estimates with exact counts and ranks."""

import math

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from shopstrata.analytics import audience, revenue
from shopstrata.expected_sql import expected_sql
from shopstrata.quality.monitors import find_heavy_hitters, heavy_hitter_keys
from tests.comparison import run_duckdb_query, rows

EXACT_AUDIENCE_SQL = """
    SELECT grain, period_start, count(*), count(DISTINCT user_id), count(DISTINCT session_id)
    FROM (
        SELECT *,
            unnest(['day', 'week', 'total']) AS grain,
            unnest([event_time::DATE, date_trunc('week', event_time)::DATE, NULL]) AS period_start
        FROM bronze_clickstream
        WHERE event_time IS NOT NULL
    )
    GROUP BY ALL
    ORDER BY ALL
"""


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, exports) -> str:
    return awkward_dir if request.param == "awkward" else str(exports / request.param)


def test_merged_daily_sketches_approximate_exact_counts(spark, data_dir):
    exact = [
        tuple(row.values())
        for row in run_duckdb_query(EXACT_AUDIENCE_SQL, data_dir).to_pylist()
    ]
    estimated = rows(audience.approx_active_users(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03, abs=2)


def test_quantiles_are_observed_amounts_within_half_percent_rank_error(spark, data_dir):
    amounts_by_status = {}
    for order in run_duckdb_query(expected_sql("known_orders"), data_dir).to_pylist():
        if order["amount"] is not None:
            amounts_by_status.setdefault(order["current_status"], []).append(
                order["amount"]
            )

    quantiles = rows(revenue.approx_amount_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(amounts_by_status)
    for status, percentile, n, amount in quantiles:
        min_rank = math.floor((percentile - 0.5) * n / 100)
        max_rank = math.ceil((percentile + 0.5) * n / 100)
        assert n == len(amounts_by_status[status])
        assert (
            amount in sorted(amounts_by_status[status])[max(min_rank - 1, 0) : max_rank]
        )


def test_detects_heavy_hitter_at_exact_one_percent_threshold(spark):
    row_id = col("id")
    value = when(row_id % 100 == 0, "enough").when(row_id % 200 == 1, "too rare")
    df = spark.range(40_000, numPartitions=7).select(
        coalesce(value, row_id.cast("string")).alias("mixed"),
        lit(None).cast("string").alias("empty"),
    )
    assert rows(find_heavy_hitters(df, df.columns)) == [
        ("mixed", "enough", 400, 40_000)
    ]


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    clicks = run_duckdb_query("FROM bronze_clickstream", data_dir).to_pandas()
    actual = {row[:2]: row[2:] for row in heavy_hitter_keys(spark, data_dir).collect()}
    for column in ("user_id", "session_id", "page"):
        for value, count in clicks[column].value_counts().items():
            expected = (count, len(clicks)) if 100 * count >= len(clicks) else None
            assert actual.pop((column, value), None) == expected
    assert not actual

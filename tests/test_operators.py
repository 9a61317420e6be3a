"""Test the reusable operators against window and brute-force references on synthetic data."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    first,
    floor,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from shopstrata.functions.shop import order_event_sort_key
from shopstrata.operators import graphs, ordered, ranges, similarity, skew, walks
from shopstrata.operators.clicks import distinct_clicks, build_date_pushdown_filter
from shopstrata.operators.itemsets import mine_association_rules
from shopstrata.operators.orders import update_order_states, order_states
from shopstrata.operators.similarity import find_similar_sets
from shopstrata.schemas import (
    CLICK_FIELDS,
    CLICKS,
    ORDER_COLUMNS,
    ORDER_EVENT_COLUMNS,
    to_ddl,
)
from shopstrata.sources.scratch import materialize
from tests.comparison import assert_same_rows, rows
from tests.helpers import at, make_events_df


@pytest.fixture(params=["all keys", "one key", "no key"])
def busy(request, spark):
    return {"all keys": True, "one key": col("key") == "a", "no key": False}[
        request.param
    ]


def test_with_window_columns_matches_native_window_functions(spark, busy):
    rng = random.Random(1)
    data = [
        (rng.choice("aaabc"), n, rng.choice([None, -3, 1, 8])) for n in range(-40, 160)
    ]
    df = spark.createDataFrame(data, "key string, n int, value int")
    actual_df = ordered.with_window_columns(
        df,
        ["key"],
        ["n"],
        floor(col("n") / 7),
        busy,
        before=ordered.lag_struct("value"),
        after=ordered.lead_struct("value"),
        so_far=ordered.running_sum("value"),
        highest=ordered.running_max("value"),
        lowest=ordered.running_min("value"),
        total=ordered.key_total("value"),
    )
    window = Window.partitionBy("key").orderBy("n")
    expected_df = df.select(
        "*",
        lag(struct("value")).over(window),
        lead(struct("value")).over(window),
        zeroifnull(F.sum("value").over(window)),
        F.max("value").over(window),
        F.min("value").over(window),
        F.sum("value").over(Window.partitionBy("key")),
    )
    assert rows(actual_df) == rows(expected_df.toDF(*actual_df.columns))


def test_hot_key_is_split_across_partitions(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(1_200_000).select(
        key.alias("key"), timestamp_seconds("id").alias("at")
    )
    numbered_df = ordered.with_time_ordered_window_columns(
        df, "key", ["at"], skew.busy_keys("key", df), n=ordered.running_sum(lit(1))
    )
    hot_df = numbered_df.withColumn("task", spark_partition_id()).filter("key = -1")
    tasks = (
        hot_df.groupBy("task")
        .agg(F.count("*").alias("size"), F.max("n").alias("n"))
        .collect()
    )
    assert max(task.n for task in tasks) == 400_000
    assert max(task.size for task in tasks) < 200_000


def test_per_key_treats_heavily_duplicated_key_as_hot(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") > 1, col("id") % 1000)
    df = spark.range(150_000).select(key.alias("key"))
    keys_df = skew.per_key(
        df,
        "key",
        lambda subset, is_hot: subset.distinct().withColumn("is_busy", lit(is_hot)),
    )
    assert rows(keys_df) == [(-1, True), *((n, False) for n in range(1000))]


def test_all_keys_are_split_when_too_many_exceed_row_limit(spark, monkeypatch):
    df = spark.range(200_000).select((col("id") % 4).alias("key"))
    assert skew.busy_keys("key", spark.range(200_000).toDF("key")) is False
    monkeypatch.setattr(skew, "MOST_LISTED_KEYS", 3)
    assert df.filter(skew.busy_keys("key", df)).distinct().count() == 3
    monkeypatch.setattr(skew, "MOST_UNSPLIT_ROWS", 25_000)
    assert skew.busy_keys("key", df) is True


def test_asof_join_matches_brute_force(spark, busy):
    rng = random.Random(2)

    def sample_key_and_time() -> tuple:
        return rng.choice(["a", "a", "b", None]), rng.choice(
            [None, *map(at, range(0, 90, 3))]
        )

    probes = [(n, *sample_key_and_time()) for n in range(60)]
    events = [(*sample_key_and_time(), rng.choice(["x", "y", None])) for _ in range(60)]
    tolerance = timedelta(minutes=6)
    joined_df = ranges.asof_join(
        spark.createDataFrame(probes, "n int, key string, time timestamp"),
        "time",
        spark.createDataFrame(events, "key string, event_time timestamp, tag string"),
        "key",
        tolerance,
        ["tag"],
        busy,
    )

    def find_latest_match(key, time) -> tuple:
        candidates = [e[1:] for e in events if key and time and e[0] == key and e[1]]
        candidates = [
            (ts, tag) for ts, tag in candidates if time - tolerance <= ts <= time
        ]
        return min(
            candidates, key=lambda e: (time - e[0], e[1] or "z"), default=(None, None)
        )

    expected = [(n, *find_latest_match(key, time)) for n, key, time in probes]
    assert rows(joined_df, "n", "match.event_time", "match.tag") == expected


def test_range_sums_match_brute_force(spark, busy):
    rng = random.Random(3)
    intervals = [
        (n, rng.choice("ab"), rng.randrange(50), rng.randrange(50)) for n in range(40)
    ]
    points = [(n, rng.choice("abc"), rng.randrange(50)) for n in range(80)]
    ranges_df = spark.createDataFrame(
        intervals, "span int, key string, low long, high long"
    )
    points_df = spark.createDataFrame(points, "spot int, key string, position long")
    matches = [
        (r[0], p[0])
        for r in intervals
        for p in points
        if r[1] == p[1] and r[2] <= p[2] < r[3]
    ]
    axis = ranges.RangeAxis(["key"], 6, busy)
    one = lit(1)

    range_sums = ranges.sum_points_in_ranges(
        ranges_df, points_df.withColumn("n", one), ["n"], axis
    )
    point_sums = ranges.sum_ranges_at_points(
        points_df, ranges_df.withColumn("n", one), ["n"], axis
    )
    points_per_range = Counter(r for r, _ in matches)
    ranges_per_point = Counter(p for _, p in matches)
    assert rows(range_sums, "span", "n") == [
        (n, points_per_range[n]) for n in range(40)
    ]
    assert rows(point_sums, "spot", "n") == [
        (n, ranges_per_point[n]) for n in range(80)
    ]


def test_distinct_clicks_keeps_earliest_row_per_composite_key(awkward):
    events = awkward.click_events()
    row_number = F.row_number().over(
        Window.partitionBy(*CLICK_FIELDS).orderBy("event_time")
    )
    earliest_df = (
        events.withColumn("number", row_number).filter("number = 1").drop("number")
    )
    assert rows(distinct_clicks(events)) == rows(earliest_df)
    assert rows(distinct_clicks(events)) == rows(events.dropDuplicates([*CLICK_FIELDS]))


def test_date_pushdown_filter_prunes_other_dates_despite_malformed_timestamps(spark):
    incoming = [
        "2026-05-10T01:00:00Z",
        "2026-05-10T09:00:00Z",
        "20/05/2026",
        "29/05/2026",
        "",
        None,
    ]
    incoming += [str(1_778_000_000_000 + 10**6 * n) for n in range(500)]
    stored = [*incoming, "2026-05-09T01:00:00Z", "2026-03-02T00:00:00Z"]
    incoming_df, stored_df = (
        make_events_df(spark, CLICKS, *({"timestamp": ts} for ts in timestamps))
        for timestamps in (incoming, stored)
    )
    assert rows(stored_df.filter(build_date_pushdown_filter(incoming_df))) == rows(
        incoming_df
    )


@pytest.mark.parametrize("days", [128, 129])
def test_date_pushdown_filter_keeps_all_matches_across_many_dates(spark, days):
    df = spark.range(days).select(
        date_from_unix_date("id").cast("string").alias("timestamp")
    )
    assert materialize(df).filter(build_date_pushdown_filter(df)).count() == days


def test_order_states_match_window_reference(awkward):
    events = awkward.order_events()

    def make_window(*tiebreakers: str):
        window = Window.partitionBy("order_id").orderBy(
            *order_event_sort_key(), *tiebreakers
        )
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    expected_df = events.select(
        "order_id",
        first("user_id", ignorenulls=True).over(make_window("user_id")),
        last("status", ignorenulls=True).over(make_window()),
        first("amount", ignorenulls=True).over(make_window("amount")),
        first("items", ignorenulls=True).over(make_window("items")),
        first("event_time").over(make_window()),
        last("event_time").over(make_window()),
    )
    actual_df = order_states(events).select(*ORDER_COLUMNS)
    assert_same_rows(
        actual_df.toArrow(), expected_df.toDF(*ORDER_COLUMNS).distinct().toArrow()
    )


ORDER_EVENTS = st.tuples(
    st.sampled_from(["a", "b", "c", None]),
    st.sampled_from(["u", "v", None, None]),
    st.sampled_from(["placed", "paid", "cancelled", "odd", None]),
    st.sampled_from([1.0, 2.0, None, None]),
    st.sampled_from([[], [None], ["x"], None, None]),
    st.none(),
    st.sampled_from([at(0), at(1), at(2), at(3), None]),
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ORDER_EVENTS, min_size=8), st.lists(ORDER_EVENTS, min_size=8))
def test_order_update_with_late_and_duplicate_events_matches_full_refresh(
    spark, early, late
):
    def to_df(events):
        return spark.createDataFrame(events, to_ddl(ORDER_EVENT_COLUMNS)).coalesce(2)

    updated_df = update_order_states(
        order_states(to_df(early)), to_df(late + early[:3])
    )
    assert rows(updated_df) == rows(order_states(to_df(late + early)))


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    star = [("hub", f"s{n}") for n in range(300)]
    edges = spark.createDataFrame(
        [*chain, *star, ("x", "x")], "source string, target string"
    )
    components = (
        graphs.connected_components(edges).groupBy("component").agg(collect_set("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in components.collect()) == [
        sorted({node for edge in subgraph for node in edge})
        for subgraph in (chain, star)
    ]


def test_salting_hub_edges_preserves_pagerank_scores(spark):
    weights = np.zeros((12, 12))
    weights[0, 1:] = 1 / 11
    weights[range(1, 9), [0, 0, 0, 5, 6, 4, 7, 0]] = 1
    edges = spark.createDataFrame(
        [
            (str(src), str(dst), float(weights[src, dst]))
            for src, dst in np.argwhere(weights)
        ],
        "source string, target string, weight double",
    )
    nodes = spark.range(12).select(col("id").cast("string").alias("node"))
    scores = np.full(12, 1 / 12)
    for _ in range(3):
        scores = 0.15 / 12 + 0.85 * (scores @ weights + scores[9:].sum() / 12)

    actual = dict(
        walks.compute_pagerank(nodes, edges, 3, 0.85, edges_per_lane=3).collect()
    )
    assert [actual[str(n)] for n in range(12)] == pytest.approx(scores)


@pytest.mark.parametrize(
    ("threshold", "sets_per_lane"), [(0.2, 500), (0.6, 500), (0.2, 4)]
)
def test_find_similar_sets_matches_brute_force(
    spark, monkeypatch, threshold, sets_per_lane
):
    monkeypatch.setattr("shopstrata.operators.similarity.SETS_PER_LANE", sets_per_lane)
    rng = random.Random(4)
    sets = {
        f"s{n:02}": {"everywhere", *map(str, rng.sample(range(12), rng.randrange(9)))}
        for n in range(40)
    }
    memberships = spark.createDataFrame(
        [(set_id, member) for set_id, members in sets.items() for member in members]
        * 2,
        "set_id string, member string",
    )
    eligible_ids = [set_id for set_id in sets if len(sets[set_id]) >= 3]
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(eligible_ids, 2)
    ]
    expected = [pair for pair in pairs if pair[3] >= threshold]
    assert (
        expected
        and rows(find_similar_sets(memberships, threshold, min_size=3)) == expected
    )


def test_association_rules_are_capped_at_three_items(spark):
    items = [f"i{n}" for n in range(30)]
    baskets = spark.createDataFrame(
        [(n, items + [None, "i0"]) for n in range(3)]
        + [(3, []), (4, None), (5, ["rare"])],
        "basket_id int, items array<string>",
    )
    rules = mine_association_rules(baskets, min_baskets=3)
    assert rules.count() == 2 * 435 + 3 * 4060
    assert rows(rules.select("baskets", "confidence", "lift").distinct()) == [
        (3, 1.0, 4 / 3)
    ]


def test_large_basket_counts_toward_support_without_enumerating_its_itemsets(spark):
    rng = random.Random(5)
    all_items = [f"i{n:05}" for n in range(30_000)]
    small_baskets = [rng.sample(all_items[:8], 3) for _ in range(12)]
    large_baskets = [
        all_items,
        *(all_items[5:11] + all_items[n : n + 200] for n in (1000, 2000)),
    ]
    baskets = spark.createDataFrame(
        [*enumerate(small_baskets + large_baskets)], ["basket_id", "items"]
    )
    support_counts = Counter(
        itemset
        for items in small_baskets + large_baskets
        for size in (2, 3)
        for itemset in combinations(sorted(set(items) & set(all_items[:11])), size)
    )
    rules = rows(
        mine_association_rules(baskets, 3), "if_1", "if_2", "consequent", "baskets"
    )
    actual = {tuple(sorted(filter(None, members))): count for *members, count in rules}
    assert actual == {
        itemset: count for itemset, count in support_counts.items() if count >= 3
    }


def test_frequent_members_pair_small_sets_without_large_set_candidates(
    spark, monkeypatch
):
    candidate_dfs = []
    find_candidates = similarity._meetings
    monkeypatch.setattr(
        similarity,
        "_meetings",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[0],
    )
    unique_members_sql = (
        "transform(sequence(1, if(id < 20, 3, 200)), n -> concat(id, '-', n))"
    )
    members_sql = (
        f"explode(concat(array('crawler', 'spider'), {unique_members_sql})) AS member"
    )
    memberships = spark.range(500).selectExpr("id AS set_id", members_sql)
    assert find_similar_sets(memberships, 0.2, min_size=5).count() == 20 * 19 / 2
    assert candidate_dfs[0].filter("size < 10").count() < 1000


def test_breadth_first_search_handles_chain_with_shortcut_and_cycle(spark):
    edge_list = [(n, n + 1) for n in range(25)] + [(0, 5), (20, 2), (98, 99)]
    edges = spark.createDataFrame(edge_list, "source string, target string")
    depths = graphs.breadth_first_search(spark.sql("SELECT '0' AS node"), edges)
    expected = {str(n): (n if n < 5 else n - 4, str(n - 1)) for n in range(26)}
    expected |= {"0": (0, None), "5": (1, "0")}
    assert rows(depths) == sorted((node, *values) for node, values in expected.items())

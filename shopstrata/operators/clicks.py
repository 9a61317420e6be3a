"""Deduplicate raw click events and derive page-to-page transitions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    lit,
    regexp_substr,
    substring,
    when,
    xxhash64,
)

from shopstrata.operators.ordered import with_time_ordered_window_columns, lag_struct
from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.operators.skew import (
    HotKeyCondition,
    busy_keys,
    per_key,
    estimate_task_count,
)
from shopstrata.schemas import CLICK_COLUMNS, CLICK_FIELDS

CLICK_SORT_COLUMNS = ("event_time", "page")
_DATE_PREFIX_PATTERN = r"\A\d{4}-\d\d-\d\d"
_MAX_RANGES = 128


def distinct_clicks(click_events: DataFrame, *required_columns: str) -> DataFrame:
    """Return the distinct clicks that are non-null in all `required_columns`.

    A click is identified by its five raw fields, and event_time is derived from one of them.
    Grouping by all six columns therefore gives the same rows, and keeps the plan a hash
    aggregation that drops duplicates before the shuffle.
    """
    return (
        filter_not_null(click_events, *required_columns)
        .select(*CLICK_COLUMNS)
        .distinct()
    )


def deduplicate_clicks(click_events: DataFrame) -> DataFrame:
    """Deduplicate clicks, even if different readers gave the duplicates different event times.

    Each click keeps its earliest event_time, with nulls ordered first.
    """
    earliest_time = when(every(col("event_time").isNotNull()), F.min("event_time"))
    return click_events.groupBy(*CLICK_FIELDS).agg(earliest_time.alias("event_time"))


def deduplicate_and_cluster_clicks(click_events: DataFrame) -> DataFrame:
    """Apply `deduplicate_clicks`, clustering the result by session for better compression.

    The input is scanned more than once.
    """
    session_clicks = per_key(
        click_events, "session_id", lambda events, _: deduplicate_clicks(events)
    )
    return union_by_name(
        [
            session_clicks,
            deduplicate_clicks(click_events.filter(col("session_id").isNull())),
        ]
    )


def one_per_click_by_time(click_events: DataFrame) -> DataFrame:
    """Apply `deduplicate_clicks`, range-partitioning the result by the timestamp string.

    A single shuffle thus both removes duplicates and clusters clicks by day. Hot keys are
    pre-aggregated before that shuffle. The input is scanned more than once.
    """
    events = click_events.select(*CLICK_COLUMNS)
    is_hot_key = col("timestamp").isNull() | lit(busy_keys("timestamp", events))
    preaggregated = union_by_name(
        [events.filter(~is_hot_key), deduplicate_clicks(events.filter(is_hot_key))]
    )
    other_fields = [name for name in CLICK_FIELDS if name != "timestamp"]
    num_partitions = (
        estimate_task_count(events)
        or events.sparkSession.sparkContext.defaultParallelism
    )
    return deduplicate_clicks(
        preaggregated.repartitionByRange(num_partitions, "timestamp", *other_fields)
    )


def filter_new_clicks(click_events: DataFrame, stored_clicks: DataFrame) -> DataFrame:
    """Return the distinct clicks that are not already in `stored_clicks`.

    Stored clicks are prefiltered by a semi join on the events' hashes. For a micro-batch these are
    few enough for Spark to broadcast, so the stored table is scanned but not shuffled. The full
    key fields are then compared to rule out hash collisions.
    """
    digest = xxhash64(*CLICK_FIELDS).alias("digest")
    hash_matches = stored_clicks.select(*CLICK_FIELDS, digest).join(
        click_events.select(digest).distinct(), "digest", "left_semi"
    )
    return (
        union_by_name([click_events.select(*CLICK_COLUMNS), hash_matches])
        .groupBy(*CLICK_FIELDS)
        .agg(
            F.max("event_time").alias("event_time"),
            count("digest").alias("times_stored"),
        )
        .filter(col("times_stored") == 0)
        .drop("times_stored")
    )


def build_date_pushdown_filter(click_events: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that matches all stored duplicates of these events.

    It matches one range of the timestamp string, which is part of the click key, per date in the
    events. Strings without a date are grouped into ranges by prefix. With too many ranges it
    matches every row, which is slower but still correct.
    """
    timestamp = col("timestamp")
    prefix = coalesce(
        regexp_substr(timestamp, lit(_DATE_PREFIX_PATTERN)), substring(timestamp, 1, 3)
    )
    ranges = (
        click_events.groupBy(prefix)
        .agg(F.min(timestamp), F.max(timestamp))
        .take(_MAX_RANGES + 1)
    )
    if len(ranges) > _MAX_RANGES:
        return lit(True)
    predicates = [
        timestamp.isNull() if low is None else timestamp.between(low, high)
        for _, low, high in ranges
    ]
    return reduce(or_, predicates, lit(False))


def page_steps(click_events: DataFrame, busy_sessions: HotKeyCondition) -> DataFrame:
    """Return each distinct click's session_id, event_time and page, with the previous click as `before`.

    Clicks with a null in any of the three are dropped. Ties on event_time are ordered by page.
    """
    columns = ("session_id", *CLICK_SORT_COLUMNS)
    clicks = distinct_clicks(click_events, *columns).select(*columns)
    previous_click = lag_struct(*CLICK_SORT_COLUMNS)
    return with_time_ordered_window_columns(
        clicks, "session_id", CLICK_SORT_COLUMNS, busy_sessions, before=previous_click
    )

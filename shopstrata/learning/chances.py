"""Propensity models for user purchases, order cancellations and session checkouts."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    pmod,
    row_number,
    some,
    struct,
    when,
)

from shopstrata.functions.shop import EVENT_TYPES
from shopstrata.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    seconds_between,
    time_bucket,
)
from shopstrata.learning.classifier import (
    Classifier,
    PredictionResult,
    log_scale,
    one_hot,
)
from shopstrata.operators.clicks import distinct_clicks
from shopstrata.operators.orders import filter_placed_events
from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.operators.skew import per_key
from shopstrata.schemas import CLICK_COLUMNS
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import staged
from shopstrata.sources.warehouse import Warehouse

_NUM_INITIAL_CLICKS = 3
# One indicator feature per position and event type in a session's initial clicks.
_INITIAL_CLICK_FEATURES = {
    f"{event_type}_{position}": (position, event_type)
    for position in range(1, _NUM_INITIAL_CLICKS + 1)
    for event_type in EVENT_TYPES
}
# User activity counts: feature name -> (event type filter, lookback window).
_ACTIVITY_FEATURES = {
    "clicks_7d": (None, 7 * DAY),
    "clicks_42d": (None, 42 * DAY),
    "searches_42d": ("search", 42 * DAY),
    "cart_adds_42d": ("add_to_cart", 42 * DAY),
    "checkouts_42d": ("checkout", 42 * DAY),
}
_ORDER_LOOKBACK = 42 * DAY


def predict_purchases(
    warehouse: Warehouse,
    click_events: DataFrame,
    order_events: DataFrame,
    cutoff: datetime,
    horizon: timedelta = 14 * DAY,
) -> PredictionResult:
    """Predict whether each user who clicked before `cutoff` will order within `horizon` after it.

    The model is trained on a snapshot from one horizon earlier, so all training labels are
    known by the cutoff.
    """
    orders = filter_placed_events(order_events).select(
        "user_id", "order_id", "event_time"
    )
    clicks = click_events.filter(col("event_time") < timestamp_literal(cutoff)).select(
        *CLICK_COLUMNS
    )
    activity = union_by_name(
        [
            clicks.withColumn("is_order", lit(False)),
            orders.withColumn("is_order", lit(True)),
        ]
    )
    train_agg = _aggregate_user_features(cutoff - horizon, horizon).alias("then")
    test_agg = _aggregate_user_features(cutoff, horizon).alias("now")
    user_features = per_key(
        activity,
        "user_id",
        lambda events, _: events.distinct().groupBy("user_id").agg(train_agg, test_agg),
    )
    features = [
        log_scale(name) for name in (*_ACTIVITY_FEATURES, "recent_orders", "idle_days")
    ]
    with staged(user_features) as users:
        train_df, test_df = (
            users.select("user_id", f"{snapshot}.*").filter(col("past_clicks") > 0)
            for snapshot in ("then", "now")
        )
        model = Classifier("purchase_propensity", "ordered", features)
        return model.run(warehouse, train_df, test_df, keep=["user_id", "past_clicks"])


def predict_cancellations(
    warehouse: Warehouse,
    order_events: DataFrame,
    cutoff: datetime,
    settling: timedelta = 4 * DAY,
) -> PredictionResult:
    """Predict cancellation risk for orders placed at or after `cutoff`, using placement data only.

    Orders placed within `settling` before the cutoff are excluded from training, since many of
    their cancellations have not happened yet.
    """
    is_placement = (col("status") == "placed") & col("event_time").isNotNull()
    is_cancellation = col("status") == "cancelled"
    placement = struct(col("event_time").alias("placed_at"), "amount", "items")
    order_histories = (
        filter_not_null(order_events, "order_id")
        .filter(is_placement | is_cancellation)
        .groupBy("order_id")
        .agg(
            F.min(when(is_placement, placement)).alias("placement"),
            some(is_cancellation).alias("cancelled"),
            F.min(when(is_cancellation, col("event_time"))).alias("cancelled_at"),
        )
        .select("order_id", "placement.*", "cancelled", "cancelled_at")
    )
    quarter_of_day = pmod(time_bucket("placed_at", 6 * HOUR), 4)
    features = [
        log_scale("amount"),
        col("amount") > 0,
        log_scale(array_size("items")),
        *one_hot(quarter_of_day, range(4)),
    ]
    with staged(order_histories) as orders:
        cancelled_before_cutoff = (
            col("cancelled_at") < timestamp_literal(cutoff)
        ).eqNullSafe(True)
        mature_orders = orders.filter(
            col("placed_at") < timestamp_literal(cutoff - settling)
        )
        train_df = mature_orders.withColumn("cancelled", cancelled_before_cutoff)
        test_df = orders.filter(col("placed_at") >= timestamp_literal(cutoff))
        model = Classifier("cancellation_risk", "cancelled", features)
        return model.run(warehouse, train_df, test_df, keep=["order_id", "placed_at"])


def predict_checkouts(
    warehouse: Warehouse, click_events: DataFrame, cutoff: datetime
) -> PredictionResult:
    """Predict checkout after the first three clicks for sessions starting at or after `cutoff`."""
    elapsed_seconds = seconds_between("started_at", "opened_by")
    features = [
        *map(col, _INITIAL_CLICK_FEATURES),
        log_scale(elapsed_seconds),
        elapsed_seconds < _NUM_INITIAL_CLICKS,
    ]
    session_features = per_key(
        click_events, "session_id", partial(_build_session_features, cutoff=cutoff)
    )
    with staged(session_features) as sessions:
        train_df = sessions.filter(
            col("opened_by") < timestamp_literal(cutoff)
        ).withColumn("checks_out", col("checked_out_by_cutoff"))
        test_df = sessions.filter(col("started_at") >= timestamp_literal(cutoff))
        model = Classifier("session_checkout", "checks_out", features)
        return model.run(
            warehouse, train_df, test_df, keep=["session_id", "started_at"]
        )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 4, 27, tzinfo=UTC),
) -> DataFrame:
    """Return each user's purchase probability and actual outcome for the two weeks from `cutoff`."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return predict_purchases(
        warehouse, export.click_events(), export.order_events(), cutoff
    ).rows


def order_cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 4, 20, tzinfo=UTC),
) -> DataFrame:
    """Return the cancellation probability and actual outcome of each order from `cutoff` onward."""
    order_events = Export(spark, data_dir).order_events()
    return predict_cancellations(Warehouse.scratch(spark), order_events, cutoff).rows


def session_checkout_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 4, 20, tzinfo=UTC),
) -> DataFrame:
    """Return the checkout probability and actual outcome of each session from `cutoff` onward."""
    click_events = Export(spark, data_dir).click_events()
    return predict_checkouts(Warehouse.scratch(spark), click_events, cutoff).rows


def _aggregate_user_features(as_of: datetime, horizon: timedelta) -> Column:
    """Aggregate user features before `as_of` and the `ordered` label over the next `horizon`."""
    event_time = col("event_time")
    is_order = col("is_order")

    def in_time_range(start: datetime, end: datetime) -> Column:
        return (event_time >= timestamp_literal(start)) & (
            event_time < timestamp_literal(end)
        )

    def count_clicks(event_type: str | None, lookback: timedelta) -> Column:
        matches_type = col("event_type") == event_type if event_type else ~is_order
        return count_if(matches_type & in_time_range(as_of - lookback, as_of))

    is_past_click = ~is_order & (event_time < timestamp_literal(as_of))
    idle_seconds = seconds_between(
        F.max(when(is_past_click, event_time)), timestamp_literal(as_of)
    )
    return struct(
        count_if(is_past_click).alias("past_clicks"),
        *(
            count_clicks(*definition).alias(name)
            for name, definition in _ACTIVITY_FEATURES.items()
        ),
        count_if(is_order & in_time_range(as_of - _ORDER_LOOKBACK, as_of)).alias(
            "recent_orders"
        ),
        (idle_seconds / DAY.total_seconds()).alias("idle_days"),
        (count_if(is_order & in_time_range(as_of, as_of + horizon)) > 0).alias(
            "ordered"
        ),
    )


def _get_initial_clicks_and_checkouts(
    click_events: DataFrame, is_busy: bool
) -> DataFrame:
    """Return each session's initial clicks, numbered by `place`, and its `checkout_at` times."""
    sort_columns = ("event_time", "event_type", "page", "user_id")
    clicks = distinct_clicks(click_events, "event_time")
    position = row_number().over(
        Window.partitionBy("session_id").orderBy(*sort_columns)
    )
    ranked = clicks.withColumn("place", position)
    is_initial = col("place") <= _NUM_INITIAL_CLICKS
    is_checkout = col("event_type") == "checkout"
    checkout_at = when(is_checkout, col("event_time")).alias("checkout_at")
    if not is_busy:
        return ranked.filter(is_initial | is_checkout).select("*", checkout_at)
    # Spark applies the row_number limit per task before the shuffle, avoiding skew on long sessions.
    return union_by_name(
        [
            ranked.filter(is_initial),
            clicks.filter(is_checkout).select("session_id", checkout_at),
        ]
    )


def _build_session_features(
    click_events: DataFrame, is_busy: bool, cutoff: datetime
) -> DataFrame:
    """Build initial-click features and subsequent-checkout labels for each session.

    Sessions with fewer than `_NUM_INITIAL_CLICKS` clicks are dropped.
    """
    click_indicators = [
        some((col("place") == position) & (col("event_type") == event_type)).alias(name)
        for name, (position, event_type) in _INITIAL_CLICK_FEATURES.items()
    ]
    is_initial = col("place") <= _NUM_INITIAL_CLICKS
    initial_checkouts = count_if(is_initial & (col("event_type") == "checkout"))
    checkouts_before_cutoff = count_if(col("checkout_at") < timestamp_literal(cutoff))
    return (
        _get_initial_clicks_and_checkouts(click_events, is_busy)
        .groupBy("session_id")
        .agg(
            *click_indicators,
            count_if(is_initial).alias("clicks"),
            F.min("event_time").alias("started_at"),
            F.max(when(is_initial, col("event_time"))).alias("opened_by"),
            (count("checkout_at") > initial_checkouts).alias("checks_out"),
            (checkouts_before_cutoff > initial_checkouts).alias(
                "checked_out_by_cutoff"
            ),
        )
        .filter(col("clicks") == _NUM_INITIAL_CLICKS)
    )

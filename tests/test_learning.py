"""Tests for ML models, evaluated on held-out days with metrics computed independently of Spark."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from shopstrata.learning import chances, forecast, recommendations, segments
from shopstrata.operators.users import summarize_events
from shopstrata.sources.export import Export
from tests.comparison import assert_matches_sql, assert_same_rows, run_duckdb_query

APRIL_20, APRIL_27 = (datetime(2026, 4, day, tzinfo=UTC) for day in (20, 27))
# Maps each classifier query to the reference SQL for all of its columns except the score.
CLASSIFIERS = {
    chances.purchase_propensity: "purchase_outcomes",
    chances.order_cancellation_risk: "cancellation_outcomes",
    chances.session_checkout_model: "checkout_outcomes",
}
PURCHASES_SQL = """
    SELECT user_id, sku, min(event_time) < '2026-04-27' AS is_past
    FROM bronze_order_events, unnest(items) AS lines(sku)
    WHERE user_id IS NOT NULL AND sku IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
"""


@pytest.fixture(scope="module")
def shop(spark, exports) -> Export:
    return Export(spark, str(exports / "sf0.1"))


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def get_purchases_per_user(data_dir: str) -> list[dict[str, set[str]]]:
    """Return the SKUs each user first bought before the cutoff, and on or after it."""
    purchases = run_duckdb_query(PURCHASES_SQL, data_dir).to_pandas()
    splits = purchases[purchases.is_past], purchases[~purchases.is_past]
    return [
        {user: set(skus) for user, skus in split.groupby("user_id").sku}
        for split in splits
    ]


@pytest.mark.parametrize("query", CLASSIFIERS, ids=lambda query: query.__name__)
def test_classifiers_meet_minimum_auc_on_held_out_data(spark, shop, query):
    scored_pdf = query(spark, shop.folder).toArrow().to_pandas()
    assert area_under_roc(scored_pdf.score, scored_pdf.iloc[:, 2]) >= 0.65


@pytest.mark.parametrize("query", CLASSIFIERS, ids=lambda query: query.__name__)
def test_edge_case_rows_have_expected_labels_and_valid_probabilities(
    spark, awkward_dir, query
):
    scored_df = query(spark, awkward_dir)
    assert (
        assert_matches_sql(scored_df.drop("score"), CLASSIFIERS[query], awkward_dir) > 0
    )
    assert scored_df.toArrow().to_pandas().score.between(0, 1).all()


def test_purchase_scores_have_no_leakage_from_post_cutoff_events(warehouse, awkward):
    events = awkward.click_events(), awkward.order_events()
    pre_cutoff_events = [df.where(df.event_time < APRIL_27) for df in events]
    scores = [
        chances.predict_purchases(warehouse, *inputs, APRIL_27)
        .rows.drop("ordered")
        .toArrow()
        for inputs in (events, pre_cutoff_events)
    ]
    assert_same_rows(*scores)


def test_cancellation_scores_have_no_leakage_from_later_cancellations(
    warehouse, awkward
):
    events = awkward.order_events()
    censored_events = events.where(
        (events.event_time < APRIL_20) | (events.status == "placed")
    )
    scores = [
        chances.predict_cancellations(warehouse, df, APRIL_20)
        .rows.drop("cancelled")
        .toArrow()
        for df in (events, censored_events)
    ]
    assert_same_rows(*scores)


def test_model_is_saved_and_reports_correct_auc(warehouse, awkward):
    prediction = chances.predict_cancellations(
        warehouse, awkward.order_events(), APRIL_20
    )
    scored_pdf = prediction.rows.toArrow().to_pandas()
    expected_auc = area_under_roc(scored_pdf.score, scored_pdf.cancelled)
    assert prediction.quality["area_under_roc"] == pytest.approx(expected_auc)
    models_dir = Path(warehouse.root.removeprefix("file:"), "models")
    assert len(list(models_dir.glob("cancellation_risk/*/metadata"))) == 1


def test_segments_have_low_variance_and_assign_users_to_nearest_centroid(
    warehouse, shop
):
    summary = summarize_events(shop.click_events(), shop.order_events())
    prediction = segments.segment_users(warehouse, summary)
    users = prediction.rows.toArrow().to_pandas()
    log_features = np.log1p(
        users[["total_clicks", "total_orders", "total_revenue"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[users.index, users.segment]

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() / scaled_features.size <= 0.3
    unexplained_variance = prediction.quality["unexplained_variance"]
    assert unexplained_variance == pytest.approx(
        assigned_sq_distances.sum() / scaled_features.size, abs=0.01
    )


def test_recommendations_outperform_bestseller_baseline(warehouse, shop):
    prediction = recommendations.recommend_products(
        warehouse, shop.order_events(), APRIL_27
    )
    grouped_skus = prediction.rows.toArrow().to_pandas().groupby("user_id").sku
    recs_by_user = {user: set(skus) for user, skus in grouped_skus}
    past, future = get_purchases_per_user(shop.folder)
    buyer_counts = pd.Series(
        [sku for skus in past.values() for sku in skus]
    ).value_counts()
    bestsellers = sorted(buyer_counts.index, key=lambda sku: (-buyer_counts[sku], sku))

    def compute_hit_rate(recommend) -> float:
        return np.mean(
            [bool(future[user] & recommend(user)) for user in future if user in past]
        )

    expected = {
        "hit_rate": compute_hit_rate(recs_by_user.get),
        "bestseller_hit_rate": compute_hit_rate(
            lambda user: set([sku for sku in bestsellers if sku not in past[user]][:10])
        ),
    }
    assert prediction.quality == pytest.approx(expected)
    assert expected["hit_rate"] > expected["bestseller_hit_rate"]


def test_recommends_up_to_ten_unpurchased_products_per_buyer(spark, awkward_dir):
    recs = (
        recommendations.product_recommendations(spark, awkward_dir)
        .toArrow()
        .to_pandas()
    )
    past, _ = get_purchases_per_user(awkward_dir)
    catalogue = set().union(*past.values())
    assert set(recs.user_id) <= past.keys()
    for user, purchased in past.items():
        user_recs = recs[recs.user_id == user].sort_values("place")
        assert list(user_recs.place) == list(
            range(1, min(10, len(catalogue - purchased)) + 1)
        )
        assert user_recs.sku.is_unique and set(user_recs.sku) <= catalogue - purchased
        assert user_recs.score.is_monotonic_decreasing


def test_forecast_outperforms_seasonal_naive_baseline(warehouse, shop):
    prediction = forecast.forecast_demand(
        warehouse, shop.order_events(), date(2026, 4, 27)
    )
    demand = {
        (sku, day): n
        for sku, day, n in forecast.compute_daily_demand(shop.order_events()).collect()
    }
    forecast_pdf = prediction.rows.toArrow().to_pandas()
    baseline = [
        demand.get((sku, date(2026, 4, 20) + timedelta(days=day.weekday())), 0)
        for sku, day in zip(forecast_pdf.sku, forecast_pdf.day, strict=True)
    ]
    rmses = [
        np.sqrt(((forecast_pdf.actual - predicted) ** 2).mean())
        for predicted in (forecast_pdf.forecast, baseline)
    ]
    assert list(prediction.quality.values()) == pytest.approx(rmses)
    assert rmses[0] <= 0.85 * rmses[1]


def test_edge_case_rows_have_expected_demand_and_finite_forecast(spark, awkward_dir):
    forecast_df = forecast.sku_demand_forecast(spark, awkward_dir)
    assert (
        assert_matches_sql(forecast_df.drop("forecast"), "demand_outcomes", awkward_dir)
        > 0
    )
    assert forecast_df.toArrow().to_pandas().forecast.between(0, 1000).all()

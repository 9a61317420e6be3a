"""Registries of the feeds, queries, reports, audits, streams, models and tables exposed by the CLI.

The CLI passes inputs to each function by parameter name.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from shopstrata import analytics, learning, plans, quality, schemas, streaming
from shopstrata.analytics import (
    attribution,
    audience,
    buyers,
    fulfilment,
    navigation,
    pages,
    products,
    revenue,
    sessions,
)
from shopstrata.learning import chances, forecast, recommendations, segments
from shopstrata.plans import inspection, recovery, sales_star
from shopstrata.plans.history import status_periods
from shopstrata.quality import monitors, order_audits, topic_audits
from shopstrata.streaming import ingest, layers, orders, traffic

FEEDS = {feed.name: feed for feed in schemas.FEEDS}

# Report functions take `click_events`, `order_events` or both.
REPORTS = {
    "abandoned_carts": attribution.carts_left_behind,
    "approx_amount_quantiles": revenue.amount_quantiles,
    "basket_rules": products.bought_together,
    "checkout_funnel": sessions.daily_funnel,
    "checkout_reach_probability": navigation.chance_to_reach,
    "click_burst_users": monitors.bursting_users,
    "cohort_retention": audience.weekly_cohorts,
    "cohort_revenue": buyers.cohort_value,
    "customer_order_sequence": buyers.number_orders,
    "daily_kpis": revenue.kpis_per_day,
    "fulfilment_durations": fulfilment.stage_durations,
    "hourly_volume_monitor": monitors.hourly_volume,
    "last_click_attribution": attribution.last_clicks,
    "layer_row_counts": inspection.count_layers,
    "lifecycle_violations": order_audits.forbidden_steps,
    "linear_attribution": attribution.shared_credit,
    "linked_user_groups": audience.user_groups,
    "open_order_backlog": fulfilment.daily_backlog,
    "order_integrity_audit": order_audits.order_problems,
    "order_status_history": status_periods,
    "page_depth_from_home": navigation.page_depths,
    "page_rank": navigation.page_importance,
    "page_transitions": pages.transitions,
    "product_performance": products.interest_and_sales,
    "revenue_concentration": buyers.rank_by_revenue,
    "revenue_rollup": revenue.revenue_by_week_and_status,
    "rfm_scores": buyers.grade_buyers,
    "rolling_active_users": audience.active_users,
    "search_term_report": pages.search_outcomes,
    "session_summary": sessions.summarize_sessions,
    "sessionize_by_inactivity": sessions.number_visits,
    "similar_products": products.viewed_together,
    "top_pages_per_day": pages.daily_top_pages,
    "top_session_paths": pages.common_paths,
}

# Audit functions take `messages` and, as needed, `feed`, `bronze_events` or consumer `offsets`.
AUDITS = {
    "lag": topic_audits.partition_lag,
    "lateness": topic_audits.lateness,
    "retries": topic_audits.retry_delays,
    "keys": topic_audits.key_usage,
    "drift": topic_audits.field_usage,
    "reconciliation": topic_audits.reconcile,
}

# Streaming jobs take a warehouse and the `clicks` topic, the `orders` topic or both.
STREAMS = {
    "validated_ingest": ingest.start_validated_ingest,
    "silver_clicks": layers.start_silver_clicks,
    "silver_orders": layers.start_silver_orders,
    "user_summary": layers.start_user_summary,
    "traffic_windows": traffic.start_traffic_windows,
    "user_visits": traffic.start_user_visits,
    "checkout_matches": orders.start_checkout_matches,
    "unpaid_alerts": orders.start_unpaid_alerts,
    "order_enrichment": orders.start_order_enrichment,
}

# Model functions take a warehouse, events or the `user_summary`, and a training cutoff.
MODELS = {
    "purchase_propensity": chances.predict_purchases,
    "cancellation_risk": chances.predict_cancellations,
    "session_checkout": chances.predict_checkouts,
    "user_segments": segments.segment_users,
    "recommendations": recommendations.recommend_products,
    "demand_forecast": forecast.forecast_demand,
}

# Tables written by append or upsert.
TABLES = {
    spec.name: spec
    for spec in (
        *schemas.CORE_TABLES.values(),
        ingest.DEAD_LETTERS,
        ingest.INGEST_AUDIT,
        *ingest.resumed_tables(schemas.CLICKS),
        *ingest.resumed_tables(schemas.ORDERS),
        traffic.TRAFFIC_WINDOWS,
        traffic.USER_VISITS,
        orders.CHECKOUT_CLICKS,
        orders.CHECKOUT_MATCHES,
        orders.UNPAID_ALERTS,
        orders.AWAITING_PAYMENT,
        orders.ENRICHED_UPDATES,
        sales_star.CUSTOMER_DIM.spec,
        sales_star.PRODUCT_DIM.spec,
        recovery.RECOVERED_MESSAGES,
    )
}
COMPACTABLE_TABLES = [
    name for name in TABLES if name != recovery.RECOVERED_MESSAGES.name
]


def export_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming, quality, analytics, learning)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }

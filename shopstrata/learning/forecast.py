"""Forecast each product's daily orders.

Most products have sales too sparse to model individually, so the forecast is top-down: total demand
is estimated per weekday and allocated by product share. Both steps weight recent days more heavily.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    date_add,
    date_diff,
    explode,
    lit,
    pmod,
    sqrt,
    weekday,
)

from shopstrata.functions.numbers import zero_if_null
from shopstrata.functions.times import utc_day
from shopstrata.learning.classifier import PredictionResult, reported
from shopstrata.operators.orders import filter_placed_events
from shopstrata.operators.rows import filter_not_null
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import staged
from shopstrata.sources.warehouse import Warehouse

_DAYS_PER_WEEK = 7


def compute_daily_demand(order_events: DataFrame) -> DataFrame:
    """Count distinct orders placed per SKU and UTC day as `actual`, omitting days with no orders."""
    line_items = filter_placed_events(order_events, "order_id").withColumn(
        "sku", explode("items")
    )
    return (
        filter_not_null(line_items, "sku")
        .groupBy("sku", utc_day("event_time").alias("day"))
        .agg(count_distinct("order_id").alias("actual"))
    )


def forecast_demand(
    warehouse: Warehouse,
    order_events: DataFrame,
    first_day: date,
    days: int = 14,
    half_life_days: float = 42,
) -> PredictionResult:
    """Save a forecast for `days` days starting on `first_day`, fitted on earlier demand.

    Reports the RMSE of the forecast and of a seasonal naive baseline that repeats the last week.
    """
    with staged(compute_daily_demand(order_events)) as demand:
        history = demand.filter(col("day") < first_day)
        forecast = _extrapolate(history, first_day, days, half_life_days)
        forecast_with_actuals = forecast.join(demand, ["sku", "day"], "left").select(
            "sku", "day", zero_if_null("actual").alias("actual"), "forecast"
        )
        saved_df = warehouse.save("ml.demand_forecast", forecast_with_actuals)

        last_week = history.filter(
            col("day") >= first_day - timedelta(days=_DAYS_PER_WEEK)
        ).selectExpr("sku", "weekday(day) AS weekday", "actual AS repeated")
        metrics = (
            saved_df.withColumn("weekday", weekday("day"))
            .join(last_week, ["sku", "weekday"], "left")
            .agg(
                _rmse("forecast").alias("rmse"),
                _rmse("repeated").alias("last_week_rmse"),
            )
        )
        return reported("demand_forecast", saved_df, **metrics.first().asDict())


def sku_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 4, 27)
) -> DataFrame:
    """Save and return a two-week forecast per product, alongside actual demand."""
    order_events = Export(spark, data_dir).order_events()
    return forecast_demand(Warehouse.scratch(spark), order_events, first_day).rows


def _extrapolate(
    history: DataFrame, first_day: date, days: int, half_life_days: float
) -> DataFrame:
    decay = 0.5 ** (1 / half_life_days)
    age = date_diff(lit(first_day), "day")
    weighted_demand = F.sum(col("actual") * F.pow(decay, age)).alias("weighted")

    # `phase` is the day-of-week offset (0 to 6) relative to first_day.
    demand_by_phase = history.groupBy(pmod(-age, _DAYS_PER_WEEK).alias("phase")).agg(
        weighted_demand, F.max(age).alias("age")
    )
    weekday_stats = demand_by_phase.collect()
    max_age = max((row.age for row in weekday_stats), default=0)
    total_demand = sum(row.weighted for row in weekday_stats) or 1
    seasonal_factors = [0.0] * _DAYS_PER_WEEK
    for row in weekday_stats:
        weight_sum = sum(
            decay**n
            for n in range(_DAYS_PER_WEEK - row.phase, max_age + 1, _DAYS_PER_WEEK)
        )
        seasonal_factors[row.phase] = row.weighted / weight_sum / total_demand

    days_ahead = col("ahead")
    return (
        history.groupBy("sku")
        .agg(weighted_demand)
        .withColumn("ahead", explode(lit(list(range(days)))))
        .select(
            "sku",
            date_add(lit(first_day), days_ahead).alias("day"),
            (
                col("weighted") * lit(seasonal_factors)[days_ahead % _DAYS_PER_WEEK]
            ).alias("forecast"),
        )
    )


def _rmse(prediction_column: str) -> Column:
    return sqrt(avg((zero_if_null(prediction_column) - col("actual")) ** 2))

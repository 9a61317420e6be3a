"""Data quality checks for orders with inconsistent event histories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    when,
)

from shopstrata.functions.shop import is_valid_transition
from shopstrata.operators.orders import get_status_transitions
from shopstrata.operators.rows import filter_not_null
from shopstrata.operators.skew import busy_keys
from shopstrata.sources.export import Export


def forbidden_steps(order_events: DataFrame) -> DataFrame:
    """Return transitions between consecutive statuses that violate the order lifecycle."""
    skewed_keys = busy_keys("order_id", order_events)
    transitions = filter_not_null(
        get_status_transitions(order_events, skewed_keys), "before"
    ).select(
        "order_id",
        col("before.status").alias("from_status"),
        col("status").alias("to_status"),
        col("before.event_time").alias("from_time"),
        col("event_time").alias("to_time"),
    )
    return transitions.filter(
        ~is_valid_transition(col("from_status"), col("to_status"))
    )


def order_problems(order_events: DataFrame) -> DataFrame:
    """Return one row per order and failed check that makes its reconstructed state unreliable."""

    def has_conflicting_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    checks = {
        "no_placement": count_if(col("status") == "placed") == 0,
        "no_user": count("user_id") == 0,
        "no_amount": count("amount") == 0,
        "conflicting_user": has_conflicting_values("user_id"),
        "conflicting_amount": has_conflicting_values("amount"),
        "conflicting_items": has_conflicting_values("items"),
        "untimed_event": count("event_time") < count("*"),
    }
    problems = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    orders = (
        filter_not_null(order_events, "order_id")
        .groupBy("order_id")
        .agg(
            problems.alias("problems"),
            count("*").alias("event_rows"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    problem = explode(array_compact("problems")).alias("problem")
    return orders.select("order_id", problem, "event_rows", "last_event_time")


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid status transitions in the bronze order events."""
    return forbidden_steps(Export(spark, data_dir).order_events())


def order_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with a missing placement event, conflicting payloads or null event times."""
    return order_problems(Export(spark, data_dir).order_events())

"""Data tests: column-level validation rules, test reports and failing records."""

import logging
import tomllib
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from importlib.resources.abc import Traversable
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from shopstrata.functions.numbers import zero_if_null
from shopstrata.functions.shop import EVENT_TYPES, ORDER_STATUSES
from shopstrata.operators.clicks import distinct_clicks
from shopstrata.operators.orders import order_states
from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.sources.export import Export
from shopstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Rule(ABC):
    """A validation rule for one column, evaluated on its distinct values and their row counts."""

    name: str

    @abstractmethod
    def suspects(self, value: Column) -> Column:
        """Return a predicate for rows that could fail; the rest are filtered out at scan time."""

    @abstractmethod
    def failures(self, n_records: Column) -> Column:
        """Return the failure count for a candidate value that occurs `n_records` times."""


class NotNull(Rule):
    """Require non-null values. Each row with a null counts as one failure."""

    name = "not_null"

    def suspects(self, value: Column) -> Column:
        return value.isNull()

    def failures(self, n_records: Column) -> Column:
        return n_records


class Unique(Rule):
    """Require unique values. Each duplicated value counts as one failure; nulls pass."""

    name = "unique"

    def suspects(self, value: Column) -> Column:
        return value.isNotNull()

    def failures(self, n_records: Column) -> Column:
        return (n_records > 1).cast("bigint")


class AcceptedValues(Rule):
    """Allow only listed values. Each distinct unlisted value counts as one failure; nulls pass."""

    name = "accepted_values"

    def __init__(self, accepted_values: Sequence[str]):
        self.accepted = accepted_values

    def suspects(self, value: Column) -> Column:
        return value.isNotNull() & ~value.isin(*self.accepted)

    def failures(self, n_records: Column) -> Column:
        return lit(1).cast("bigint")


RULE_NAMES = (NotNull.name, Unique.name, AcceptedValues.name)

# Rules by model and column.
Tests = Mapping[str, Mapping[str, Sequence[Rule]]]


@dataclass(frozen=True)
class DataTestResult:
    """The saved report of a test run, and whether every test passed."""

    report: DataFrame
    passed: bool


def rule_from_name(name: str, accepted_values: Sequence[str] = ()) -> Rule:
    """Create the rule for a name in `RULE_NAMES`. Only `AcceptedValues` uses `accepted_values`."""
    rules = {
        rule.name: rule
        for rule in (NotNull(), Unique(), AcceptedValues(accepted_values))
    }
    if name not in rules:
        raise ValueError(f"Unknown rule {name!r}; choose from {', '.join(RULE_NAMES)}.")
    return rules[name]


def load_tests(config_dir: Traversable) -> Tests:
    """Load tests from a directory's tests.toml, which has one `[model.column]` section per column.

    Supported entries are `not_null = true`, `unique = true` and `accepted_values = ["a", "b"]`.
    """
    config = tomllib.loads((config_dir / "tests.toml").read_text(encoding="utf-8"))
    return {
        model: {
            column: [
                rule_from_name(name, value)
                for name, value in rules.items()
                if value is not False
            ]
            for column, rules in columns.items()
        }
        for model, columns in config.items()
    }


def find_failing_values(
    df: DataFrame, column: str, rule: Rule, where: Column | None = None
) -> DataFrame:
    """Return `column` values that violate `rule` in rows matching `where`, with `n_records`."""
    filtered_df = df if where is None else df.filter(where)
    return _count_candidate_values(filtered_df, column, [rule]).filter(
        rule.failures(col("n_records")) > 0
    )


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in `columns`, with `column_name` identifying the column."""
    null_checks = {name: col(name).isNull() for name in columns}
    null_columns = array(
        *(when(is_null, name) for name, is_null in null_checks.items())
    )
    return df.filter(reduce(or_, null_checks.values())).select(
        explode(array_compact(null_columns)).alias("column_name"), "*"
    )


def find_unmatched_values(
    df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return non-null values of `column` that are missing from the same column in `parent_df`.

    Both sides are reduced to distinct join keys first to avoid skew.
    """
    counts = (
        filter_not_null(df, column).groupBy(column).agg(count("*").alias("n_records"))
    )
    return counts.join(parent_df.select(column).distinct(), column, "left_anti")


def count_failures(tables: Mapping[str, DataFrame], tests: Tests) -> DataFrame:
    """Return one row per test with its failure count.

    Each model is scanned once for all its not-null tests, and each column once for its other rules.
    """
    if unknown_models := tests.keys() - tables.keys():
        raise ValueError(
            f"Tests are declared for unknown models: {sorted(unknown_models)}"
        )
    reports = []
    for model, columns in tests.items():
        not_null_columns = []
        for column, rules in columns.items():
            if value_rules := [rule for rule in rules if not isinstance(rule, NotNull)]:
                reports.append(
                    _build_column_report(tables[model], model, column, value_rules)
                )
            if len(value_rules) < len(rules):
                not_null_columns.append(column)
        if not_null_columns:
            reports.append(_build_null_report(tables[model], model, not_null_columns))
    if not reports:
        raise ValueError("No test is declared.")
    return union_by_name(reports).withColumn("passed", col("failures") == 0)


def run_data_tests(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], tests: Tests
) -> DataTestResult:
    """Run the tests, save the report to the warehouse and log any failures."""
    report = warehouse.save("quality.test_report", count_failures(tables, tests))
    failed_tests = (
        report.filter("NOT passed")
        .select("model", "column_name", "rule", "failures")
        .collect()
    )
    for test in failed_tests:
        log.warning("Test %s.%s %s has %d failures", *test)
    return DataTestResult(report, passed=not failed_tests)


def dq_not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return staging rows that fail a not-null test, with columns for tracing them."""
    export = Export(spark, data_dir)
    clicks = distinct_clicks(export.click_events()).select(
        "user_id", "session_id", "event_time"
    )
    orders = order_states(export.order_events()).select(
        "order_id", "current_status", col("last_event_time").alias("event_time")
    )
    failures = {
        "stg_clickstream": find_rows_with_nulls(clicks, ["user_id", "session_id"]),
        "stg_orders": find_rows_with_nulls(orders, ["order_id", "current_status"]),
    }
    all_failures = union_by_name(
        [df.withColumn("model", lit(model)) for model, df in failures.items()]
    )
    report = all_failures.select(
        "model", "column_name", "user_id", "session_id", "order_id", "event_time"
    )
    return Warehouse.scratch(spark).save("quality.not_null_failures", report)


def dq_unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the IDs of orders with more than one `placed` event."""
    events = Export(spark, data_dir).order_events()
    failures = find_failing_values(
        events, "order_id", Unique(), where=col("status") == "placed"
    )
    return Warehouse.scratch(spark).save("quality.unique_failures", failures)


def dq_accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return unrecognized event types and statuses with their row counts."""
    export = Export(spark, data_dir)
    tests = [
        (export.click_events(), "event_type", EVENT_TYPES),
        (export.order_events(), "status", ORDER_STATUSES),
        (order_states(export.order_events()), "current_status", ORDER_STATUSES),
    ]
    failures = [
        find_failing_values(df, column, AcceptedValues(accepted_values)).select(
            lit(column).alias("column_name"),
            col(column).alias("bad_value"),
            "n_records",
        )
        for df, column, accepted_values in tests
    ]
    return Warehouse.scratch(spark).save(
        "quality.accepted_values_failures", union_by_name(failures)
    )


def dq_relationship_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return referential integrity failures.

    These are buyers with no clicks and order event snapshot IDs missing from the snapshot log.
    """
    export = Export(spark, data_dir)
    tests = [
        (order_states(export.order_events()), "user_id", export.click_events()),
        (export.order_events(), "snapshot_id", export.order_snapshots()),
    ]
    failures = [
        find_unmatched_values(df, column, parent_df).select(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("bad_value"),
            "n_records",
        )
        for df, column, parent_df in tests
    ]
    return Warehouse.scratch(spark).save(
        "quality.relationship_failures", union_by_name(failures)
    )


def _count_candidate_values(
    df: DataFrame, column: str, rules: Sequence[Rule]
) -> DataFrame:
    is_candidate = reduce(or_, (rule.suspects(col(column)) for rule in rules))
    return df.filter(is_candidate).groupBy(column).agg(count("*").alias("n_records"))


def _build_null_report(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    null_counts = df.agg(
        *(count_if(col(name).isNull()).alias(name) for name in columns)
    )
    return null_counts.unpivot([], None, "column_name", "failures").select(
        lit(model).alias("model"),
        "column_name",
        lit(NotNull.name).alias("rule"),
        "failures",
    )


def _build_column_report(
    df: DataFrame, model: str, column: str, rules: Sequence[Rule]
) -> DataFrame:
    value = col(column)
    n_records = col("n_records")
    agg_exprs = [
        zero_if_null(F.sum(when(rule.suspects(value), rule.failures(n_records)))).alias(
            rule.name
        )
        for rule in rules
    ]
    report = (
        _count_candidate_values(df, column, rules)
        .agg(*agg_exprs)
        .unpivot([], None, "rule", "failures")
    )
    return report.select(
        lit(model).alias("model"), lit(column).alias("column_name"), "*"
    )

"""Manage the five core tables in a user-specified catalog and table format.

All operations use plain SQL, so the table format controls file layout and commits. Use this module
when the session supports a transactional format or when other tools expect managed tables.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.types import NumericType

from shopstrata.functions.numbers import zero_if_null
from shopstrata.operators.clicks import deduplicate_and_cluster_clicks
from shopstrata.operators.messages import valid_events
from shopstrata.operators.orders import order_states
from shopstrata.operators.rows import union_by_name
from shopstrata.operators.users import summarize_users
from shopstrata.schemas import (
    BRONZE_CLICKS,
    BRONZE_ORDERS,
    CORE_TABLES,
    FEEDS,
    GOLD_USERS,
    SILVER_CLICKS,
    SILVER_ORDERS,
    Columns,
    TableSpec,
    to_ddl,
)
from shopstrata.session import run_concurrently
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import scratch_folder
from shopstrata.sources.tables import quote_sql_string

LAYERS = ("bronze", "silver", "gold")
SESSION_CATALOG = "spark_catalog"


@dataclass(frozen=True)
class CatalogTables:
    """The core tables in `catalog`, which defaults to the current catalog.

    `namespaces` overrides the namespace name for any of the three layers. New namespaces are
    created under `location` if set, and in the catalog's default location otherwise.
    """

    spark: SparkSession
    table_format: str = "parquet"
    catalog: str | None = None
    namespaces: Mapping[str, str] = field(default_factory=dict)
    location: str | None = None

    def __post_init__(self) -> None:
        # Spark would resolve an unknown catalog name as part of the namespace.
        is_plugin = self.catalog not in (None, SESSION_CATALOG)
        if is_plugin and not self.spark.conf.get(
            f"spark.sql.catalog.{self.catalog}", None
        ):
            raise ValueError(f"The session has no catalog {self.catalog}.")
        if unknown_layers := self.namespaces.keys() - LAYERS:
            raise ValueError(f"There are no layers {sorted(unknown_layers)}.")

    def name(self, spec: TableSpec) -> str:
        """Return the qualified SQL name of a core table."""
        layer, table = spec.name.split(".")
        return f"{self._namespace(layer)}.{table}"

    def create(self) -> None:
        """Create any missing namespaces and tables, leaving existing ones unchanged."""
        for layer in LAYERS:
            location_clause = (
                f"LOCATION {quote_sql_string(f'{self.location}/{layer}')}"
                if self.location
                else ""
            )
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self._namespace(layer)} {location_clause}"
            )
        for spec in CORE_TABLES.values():
            definition = (
                f"({to_ddl(_get_public_columns(spec))}) USING {self.table_format}"
            )
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(spec)} {definition}")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a core table's public columns from the catalog."""
        return self.spark.table(self.name(spec)).select(*_get_public_columns(spec))

    def append(self, click_events: DataFrame, order_events: DataFrame) -> None:
        """Append events to the bronze tables."""
        run_concurrently(
            self.spark,
            lambda: self._insert("INTO", BRONZE_CLICKS, click_events),
            lambda: self._insert("INTO", BRONZE_ORDERS, order_events),
        )

    def refresh(self) -> None:
        """Fully refresh silver from bronze, then gold from silver."""
        clicks = self.read(BRONZE_CLICKS)
        orders = self.read(BRONZE_ORDERS)
        if (
            self.spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower()
            != "static"
        ):
            raise ValueError(
                "A dynamic partition overwrite would leave old partitions behind."
            )
        run_concurrently(
            self.spark,
            lambda: self._insert(
                "OVERWRITE", SILVER_CLICKS, deduplicate_and_cluster_clicks(clicks)
            ),
            lambda: self._insert("OVERWRITE", SILVER_ORDERS, order_states(orders)),
        )
        summary = summarize_users(self.read(SILVER_CLICKS), self.read(SILVER_ORDERS))
        self._insert("OVERWRITE", GOLD_USERS, summary)

    def describe(self) -> DataFrame:
        """Profile each table's columns: format, type, rows, nulls, and sum or distinct count."""
        return union_by_name([self._describe(spec) for spec in CORE_TABLES.values()])

    def _namespace(self, layer: str) -> str:
        return ".".join(filter(None, [self.catalog, self.namespaces.get(layer, layer)]))

    def _insert(self, mode: str, spec: TableSpec, df: DataFrame) -> None:
        """Insert by column name, so user-created tables can have reordered or extra columns."""
        column_list = ", ".join(f"`{name}`" for name in _get_public_columns(spec))
        statement = f"INSERT {mode} {self.name(spec)} ({column_list}) SELECT {column_list} FROM {{rows}}"
        self.spark.sql(statement, rows=df)

    def _describe(self, spec: TableSpec) -> DataFrame:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(spec)}").collect()
        provider = next(row.data_type for row in details if row.col_name == "Provider")
        df, profiles = self.read(spec), []
        for column in df.schema:
            value = col(column.name)
            null_value = lit(None)
            is_numeric = isinstance(column.dataType, NumericType)
            stats = {
                "table_name": lit(spec.name),
                "column_name": lit(column.name),
                "table_format": lit(provider.lower()),
                "data_type": lit(column.dataType.simpleString()),
                "row_count": count("*"),
                "null_count": count_if(value.isNull()),
                "distinct_count": (
                    null_value if is_numeric else count_distinct(value)
                ).cast("long"),
                "total": (
                    zero_if_null(F.sum(value)) if is_numeric else null_value
                ).cast("double"),
            }
            # Aggregate separately: each extra distinct count would copy every row at full width.
            profiles.append(df.agg(*(expr.alias(name) for name, expr in stats.items())))
        return union_by_name(profiles)


def load_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ORC tables from bronze, then from the topics, and return their column profiles."""
    export = Export(spark, data_dir)
    run_id = f"run_{uuid4().hex[:12]}"
    namespaces = {layer: f"{run_id}_{layer}" for layer in LAYERS}
    tables = CatalogTables(
        spark, "orc", None, namespaces, scratch_folder(spark, "catalog")
    )
    tables.create()
    tables.append(export.click_events(), export.order_events())
    tables.refresh()
    tables.append(*(valid_events(export.topic(feed).read(), feed) for feed in FEEDS))
    tables.refresh()
    return tables.describe()


def _get_public_columns(spec: TableSpec) -> Columns:
    """Return a core table's columns except `origin`, which is only needed for upserts."""
    return {
        name: data_type for name, data_type in spec.columns.items() if name != "origin"
    }

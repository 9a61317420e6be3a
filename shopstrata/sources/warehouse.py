"""A warehouse: one directory with a shop's tables, streaming checkpoints and fitted models."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopstrata.schemas import CORE_TABLES, TableSpec, to_ddl
from shopstrata.session import enable_skew_join_optimization
from shopstrata.sources import files
from shopstrata.sources.scratch import scratch_folder
from shopstrata.sources.tables import Table, quote_sql_string


class Warehouse:
    """The tables under `root`, which may be any Hadoop-compatible path.

    Tables are registered in the session catalog as `<prefix><namespace>.<table>`. Warehouses
    that share a catalog need different prefixes. `file_format` must be a self-describing Spark
    file format, such as parquet or orc.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        file_format: str = "parquet",
    ):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self.file_format = file_format
        self._tables: dict[str, Table] = {}
        self._namespaces: set[str] = set()
        self._attached: dict[str, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(
            spark, scratch_folder(spark, "warehouse"), f"run_{uuid4().hex[:12]}_"
        )

    def catalog_name(self, name: str) -> str:
        """Return the prefixed catalog identifier of a table or namespace."""
        return f"{self.prefix}{name}"

    def locate(self, spec: TableSpec) -> Table:
        """Return a handle to a table's files without accessing the catalog."""
        table = self._tables.get(spec.name)
        if table is None or table.spec != spec:
            name = self.catalog_name(spec.name)
            location = self._location(spec.name)
            table = Table(self.spark, spec, name, location, self.file_format)
            self._tables[spec.name] = table
        return table

    def table(self, spec: TableSpec) -> Table:
        """Return a writable table, creating it if needed and committing any pending rewrites."""
        table = self._writable(spec)
        table.sync()
        table.finish_rewrites()
        return table

    def declare_stored_tables(self, specs: Mapping[str, TableSpec]) -> None:
        """Register every stored table in the catalog, as required by sessions without a metastore.

        Tables not in `specs` are treated as saved results, with schemas inferred from their files.
        """
        for namespace in files.children(self.spark, self.root):
            for table_name in files.children(self.spark, f"{self.root}/{namespace}"):
                name = f"{namespace}.{table_name}"
                table = self.locate(
                    specs.get(name, TableSpec(name, {}, is_result=True))
                )
                if table.is_stored():
                    self._writable(
                        table.spec if name in specs else _infer_spec_from_files(table)
                    ).sync()

    def attach(self, spec: TableSpec, catalog_table: str) -> None:
        """Redirect reads of `spec` to an external catalog table of any format."""
        self._attached[spec.name] = catalog_table

    def attach_files(self, spec: TableSpec, path: str) -> None:
        """Register external Parquet files under a table's name without copying them."""
        self._create_namespace(spec)
        self.spark.sql(
            f"CREATE TABLE {self.catalog_name(spec.name)} ({to_ddl(spec.columns)}) "
            f"USING parquet LOCATION {quote_sql_string(files.qualify_path(self.spark, path))}"
        )
        self.attach(spec, self.catalog_name(spec.name))

    def is_attached(self, spec: TableSpec) -> bool:
        """Return whether a table is external, and therefore has no loads in this warehouse."""
        return spec.name in self._attached

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a warehouse-owned or attached table through the catalog."""
        if self.is_attached(spec):
            return self.spark.table(self._attached[spec.name]).select(*spec.columns)
        return self._writable(spec).read().select(*spec.columns)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save `df` as the table `name`, overwriting any existing data, and read it back.

        Core tables keep their layout, so downstream jobs can build on a SQL model's output.
        """
        spec = CORE_TABLES.get(name, TableSpec(name, {}, is_result=True))
        table = self._writable(replace(spec, columns=dict(df.dtypes)))
        table.replace(df)
        return table.read()

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint directory for a stream's progress and state."""
        return f"{self.root}/checkpoints/{stream_name}"

    def new_model_folder(self, model_name: str) -> str:
        """Return a new path for a fitted model. Each model's paths sort chronologically."""
        return f"{self.root}/models/{model_name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"

    def _location(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/', 1)}"

    def _writable(self, spec: TableSpec) -> Table:
        if self.is_attached(spec):
            raise ValueError(
                f"{spec.name} is attached from outside and can only be read."
            )
        self._create_namespace(spec)
        return self.locate(spec)

    def _create_namespace(self, spec: TableSpec) -> None:
        namespace = spec.name.partition(".")[0]
        if namespace not in self._namespaces:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.catalog_name(namespace)} "
                f"LOCATION {quote_sql_string(f'{self.root}/{namespace}')}"
            )
            self._namespaces.add(namespace)


def _infer_spec_from_files(table: Table) -> TableSpec:
    df = table.spark.read.load(files.glob_escape(table.folder), table.file_format)
    return replace(table.spec, columns=dict(df.dtypes))

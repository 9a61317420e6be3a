"""Read an export: a directory of a shop's topics, bronze tables and logs as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopstrata import schemas
from shopstrata.schemas import CLICKS, FEEDS, ORDERS, Columns, Feed, to_ddl
from shopstrata.session import enable_skew_join_optimization, run_concurrently
from shopstrata.sources import files
from shopstrata.sources.topics import FolderTopic
from shopstrata.sources.warehouse import Warehouse

# Maps each feed to the name of its bronze table in an export.
BRONZE_NAMES = {CLICKS.name: "bronze_clickstream", ORDERS.name: "bronze_order_events"}


@dataclass(frozen=True)
class Export:
    """Read-only access to the export in `folder`. Each table is a file or a directory of files."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        enable_skew_join_optimization(self.spark)

    def topic(self, feed: Feed) -> FolderTopic:
        """Return the topic containing a feed's retained messages."""
        return FolderTopic(self.spark, self._path(feed.topic))

    def click_events(self) -> DataFrame:
        """Read the bronze click events, including duplicates and malformed records."""
        return self._read(BRONZE_NAMES[CLICKS.name], schemas.CLICK_COLUMNS)

    def order_events(self) -> DataFrame:
        """Read the bronze order events, each with the snapshot_id of the commit that added it."""
        columns = {**schemas.ORDER_EVENT_COLUMNS, "snapshot_id": "bigint"}
        return self._read(BRONZE_NAMES[ORDERS.name], columns)

    def order_snapshots(self) -> DataFrame:
        """Read the commit history of the order events table."""
        return self._read("order_snapshots", schemas.SNAPSHOT_COLUMNS)

    def consumer_offsets(self) -> DataFrame:
        """Read the topic offset ranges consumed in each micro-batch."""
        return self._read("consumer_offsets", schemas.OFFSET_COLUMNS)

    def as_warehouse(self) -> Warehouse:
        """Create a scratch warehouse with this export's files attached as its bronze tables."""
        warehouse = Warehouse.scratch(self.spark)
        for feed in FEEDS:
            warehouse.attach_files(feed.bronze, self._path(BRONZE_NAMES[feed.name]))
        return warehouse

    def copied_warehouse(self) -> Warehouse:
        """Create a scratch warehouse with writable copies of this export's bronze tables."""
        warehouse = Warehouse.scratch(self.spark)
        clicks_table, orders_table = (warehouse.table(feed.bronze) for feed in FEEDS)
        run_concurrently(
            self.spark,
            lambda: clicks_table.copy_from(self.click_events()),
            lambda: orders_table.copy_from(self.order_events()),
        )
        return warehouse

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, columns: Columns) -> DataFrame:
        return files.read_parquet(self.spark, to_ddl(columns), self._path(name))

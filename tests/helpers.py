"""Shared test helpers."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame

from shopstrata.schemas import Feed, TableSpec, to_ddl
from shopstrata.sources.tables import Table
from shopstrata.sources.topics import FolderTopic
from shopstrata.sources.warehouse import Warehouse
from tests import awkward_shop

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after midnight UTC on the synthetic topics' first day."""
    return datetime(2026, 5, 10, tzinfo=UTC) + timedelta(minutes=minutes)


def make_events_df(spark, feed: Feed, *events: dict) -> DataFrame:
    """Build a DataFrame with the feed's bronze schema. Missing fields are null."""
    values = [tuple(map(event.get, feed.bronze.columns)) for event in events]
    return spark.createDataFrame(values, to_ddl(feed.bronze.columns)).coalesce(1)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse without its in-memory state to simulate a job restart."""
    return Warehouse(
        warehouse.spark, warehouse.root, warehouse.prefix, warehouse.file_format
    )


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


@contextmanager
def run_ahead(request, run: Callable[..., object]) -> Iterator[dict[str, Future]]:
    """Call `run` with the parameters of each selected test that uses the requesting fixture.

    Calls run concurrently because a single small job leaves most cores idle. Yields futures
    keyed by test name.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(7)
    try:
        yield {test.name: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


class FaultInjectingWarehouse(Warehouse):
    """A reopened warehouse that injects a failure at a chosen write.

    It fails just before the first write to table `before`, or during write number `after`: once
    the output is renamed, but before the partition swap, catalog update or checkpoint commit.
    """

    def __init__(
        self, warehouse: Warehouse, after: int = 0, before: TableSpec | None = None
    ):
        super().__init__(warehouse.spark, warehouse.root, warehouse.prefix)
        self.after = after
        self.before = before
        self.writes = count(1)

    def locate(self, spec: TableSpec) -> Table:
        table = super().locate(spec)

        @contextmanager
        def write_or_fail(df, layout):
            if spec == self.before:
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)
            with Table._written(table, df, layout) as output_dir:
                yield output_dir
            if next(self.writes) == self.after:
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        table._written = write_or_fail
        return table


class FakeBroker:
    """A file-backed broker that adds one Parquet file to the topic directory per delivery."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0

    def topic(self, feed: Feed) -> FolderTopic:
        path = self.folder / feed.topic
        path.mkdir(parents=True, exist_ok=True)
        return FolderTopic(self.spark, str(path))

    def deliver(self, feed: Feed, messages: list[dict]) -> None:
        self.deliveries += 1
        path = self.folder / feed.topic / f"{self.deliveries}.parquet"
        awkward_shop.write_table(path, feed.topic, messages)

    def send(self, feed: Feed, *events: dict) -> None:
        """Publish events as JSON messages at new offsets."""
        base_offset = 100 * self.deliveries
        self.deliver(
            feed,
            [awkward_shop.message(base_offset + n, e) for n, e in enumerate(events)],
        )

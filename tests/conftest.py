import os
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from shopstrata.schemas import BRONZE_CLICKS, BRONZE_ORDERS
from shopstrata.sources.export import Export
from shopstrata.sources.warehouse import Warehouse
from tests import awkward_shop

# Tuned for thousands of tiny jobs, where code compilation and file creation dominate the runtime.
TEST_SPARK_CONF = {
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn256m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        **TEST_SPARK_CONF,
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a half-hour offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    if not SparkConf().contains("spark.checkpoint.dir"):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def exports() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the exports.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_shop.write_export(
        tmp_path_factory.mktemp("awkward"), awkward_shop.generate_tables()
    )


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Export:
    return Export(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "ware house"), prefix=f"test_{uuid4().hex[:8]}_"
    )


@pytest.fixture
def filled(warehouse, awkward) -> Warehouse:
    """Return the test warehouse with the edge-case dataset loaded into its bronze tables."""
    warehouse.table(BRONZE_CLICKS).append(awkward.click_events())
    warehouse.table(BRONZE_ORDERS).append(awkward.order_events())
    return warehouse

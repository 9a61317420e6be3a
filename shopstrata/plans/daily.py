"""End-to-end jobs for a scheduler: build the tables, then run data tests."""

from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from shopstrata.plans.incremental import catch_up_with_bronze
from shopstrata.plans.maintenance import migrate_bronze
from shopstrata.plans.sql_models import BUILT_IN_MODELS, build_models, load_models
from shopstrata.quality.data_tests import DataTestResult, run_data_tests, load_tests
from shopstrata.schemas import CLICKS, GOLD_USERS, ORDERS, SILVER_CLICKS, SILVER_ORDERS
from shopstrata.sources.export import Export
from shopstrata.sources.topics import Topic
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.ingest import start_validated_ingest


def build_and_test(
    warehouse: Warehouse, models_dir: Traversable = BUILT_IN_MODELS
) -> DataTestResult:
    """Build the SQL models and, if all succeed, run their tests. Tables are kept on failure."""
    models = load_models(models_dir)
    tests = load_tests(models_dir)
    return run_data_tests(warehouse, build_models(warehouse, models), tests)


def run_from_topics(
    warehouse: Warehouse, click_topic: Topic, order_topic: Topic
) -> DataTestResult:
    """Ingest new messages from both topics, update silver and gold, and run data tests.

    The first run does a full refresh; later runs apply only the new messages.
    """
    start_validated_ingest(warehouse, click_topic, order_topic).awaitTermination()
    catch_up_with_bronze(warehouse)
    tables = {
        "stg_clickstream": warehouse.read(SILVER_CLICKS),
        "stg_orders": warehouse.read(SILVER_ORDERS),
        "user_summary": warehouse.read(GOLD_USERS),
    }
    return run_data_tests(warehouse, tables, load_tests(BUILT_IN_MODELS))


def daily_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SQL models and return the data test report."""
    return build_and_test(Export(spark, data_dir).as_warehouse()).report


def topics_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new warehouse from the topics only and return its gold user summary."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_from_topics(warehouse, export.topic(CLICKS), export.topic(ORDERS))
    return warehouse.read(GOLD_USERS)


def incremental_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold user summary after an incremental run on a warehouse with historical data.

    The export's bronze tables seed the warehouse. The run itself applies only the topic messages.
    """
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    migrate_bronze(
        export.click_events(), export.order_events().drop("snapshot_id"), warehouse
    )
    catch_up_with_bronze(warehouse)
    run_from_topics(warehouse, export.topic(CLICKS), export.topic(ORDERS))
    return warehouse.read(GOLD_USERS)

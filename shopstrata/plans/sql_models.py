"""Tables defined by SQL files, for people who would rather write SQL than Python.

A model is a file `<namespace>/<name>.sql` with one SELECT. It references its inputs in braces: the
sources `{bronze_clicks}` and `{bronze_orders}`, or other models. Double a brace to escape it.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter
from importlib import resources
from importlib.resources.abc import Traversable
from string import Formatter

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shopstrata.schemas import BRONZE_CLICKS, BRONZE_ORDERS
from shopstrata.session import run_concurrently
from shopstrata.sources.export import Export
from shopstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SOURCES = {"bronze_clicks": BRONZE_CLICKS, "bronze_orders": BRONZE_ORDERS}
BUILT_IN_MODELS = resources.files(__package__) / "models"


@dataclass(frozen=True)
class Model:
    """A SELECT query materialized as the table `namespace.name`."""

    name: str
    sql: str
    namespace: str = "default"

    @property
    def inputs(self) -> set[str]:
        """The sources and models referenced in the SQL."""
        return {name for _, name, _, _ in Formatter().parse(self.sql) if name}


class BuildError(Exception):
    """Raised when models fail; records the failures and the skipped downstream models."""

    def __init__(self, failed: Mapping[str, Exception], skipped: Sequence[str]):
        super().__init__(f"Models failed: {sorted(failed)}; skipped: {sorted(skipped)}")
        self.failed = failed
        self.skipped = skipped


def load_models(models_dir: Traversable = BUILT_IN_MODELS) -> list[Model]:
    """Load models from a directory with one subdirectory per namespace."""
    return [
        Model(
            file.name.removesuffix(".sql"),
            file.read_text(encoding="utf-8"),
            namespace_dir.name,
        )
        for namespace_dir in models_dir.iterdir()
        if namespace_dir.is_dir()
        for file in namespace_dir.iterdir()
        if file.name.endswith(".sql")
    ]


def build_models(warehouse: Warehouse, models: Sequence[Model]) -> dict[str, DataFrame]:
    """Materialize models in dependency order and return the tables by model name.

    Independent models are built concurrently. A failed model keeps its existing table, and only
    its downstream models are skipped. `BuildError` is raised once all other models are built.
    """
    tables = {name: warehouse.read(spec) for name, spec in SOURCES.items()}
    failed, skipped = {}, []

    def build_model(model: Model) -> None:
        if not model.inputs <= tables.keys():
            skipped.append(model.name)
            return
        try:
            df = warehouse.spark.sql(model.sql, **tables)
            tables[model.name] = warehouse.save(f"{model.namespace}.{model.name}", df)
            log.info("Built model %s", model.name)
        except (PySparkException, Py4JJavaError) as error:
            log.error("Model %s failed: %s", model.name, error)
            failed[model.name] = error

    for level in _dependency_levels(models):
        run_concurrently(
            warehouse.spark, *(partial(build_model, model) for model in level)
        )
    if failed:
        raise BuildError(failed, skipped) from next(iter(failed.values()))
    return {model.name: tables[model.name] for model in models}


def sql_models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the built-in SQL models and return the user summary mart."""
    return build_models(Export(spark, data_dir).as_warehouse(), load_models())[
        "user_summary"
    ]


def _dependency_levels(models: Sequence[Model]) -> Iterator[list[Model]]:
    """Yield models in topological levels, each depending only on sources and earlier levels."""
    models_by_name = {model.name: model for model in models}
    if len(models_by_name) < len(models) or models_by_name.keys() & SOURCES.keys():
        raise ValueError("Every model needs a name that no other model or source has.")
    for model in models:
        if unknown_inputs := model.inputs - models_by_name.keys() - SOURCES.keys():
            raise ValueError(
                f"Model {model.name} names unknown inputs: {sorted(unknown_inputs)}"
            )
    graph = TopologicalSorter(
        {model.name: model.inputs - SOURCES.keys() for model in models}
    )
    graph.prepare()
    while ready := graph.get_ready():
        yield [models_by_name[name] for name in ready]
        graph.done(*ready)

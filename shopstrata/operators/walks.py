"""Random walks over DataFrames of nodes (`node`) and edges (`source`, `target`, `weight`).

Edges are indexed, partitioned and cached once, so each iteration shuffles only the propagated
values. The values are periodically checkpointed to a scratch table, which truncates lineage and
limits recomputation after an executor failure.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
)

from shopstrata.functions.numbers import zero_if_null
from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.session import partition_per_core_defaults, temporary_defaults
from shopstrata.sources.scratch import materialize

EDGES_PER_SALT_BUCKET = 500_000
_CHECKPOINT_INTERVAL = 5


def compute_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute each node's PageRank as `value`. A node's outgoing edge weights must sum to 1.

    Dangling nodes redistribute their rank to all nodes through a virtual node with a null name.
    It receives everything they receive, so it always holds their total rank and no iteration
    needs a separate aggregation.
    """
    uniform_prob = lit(1 / max(nodes.count(), 1))
    virtual_node = lit(None).cast("string")
    all_targets = nodes.select(col("node").alias("target"))
    source_nodes = edges.select(col("source").alias("target")).distinct()
    dangling_nodes = materialize(all_targets.join(source_nodes, "target", "left_anti"))

    direct_edges = union_by_name(
        [
            edges,
            all_targets.withColumns({"source": virtual_node, "weight": uniform_prob}),
        ]
    )
    edges_to_virtual = (
        direct_edges.join(dangling_nodes, "target", "left_semi")
        .groupBy("source")
        .agg(virtual_node.alias("target"), F.sum("weight").alias("weight"))
    )
    damped_edges = union_by_name([direct_edges, edges_to_virtual]).withColumn(
        "weight", damping * col("weight")
    )
    initial_ranks = union_by_name(
        [nodes.select("node"), dangling_nodes.select(virtual_node.alias("node"))]
    ).withColumns({"value": uniform_prob, "base": (1 - damping) * uniform_prob})
    return filter_not_null(
        propagate(initial_ranks, damped_edges, iterations, edges_per_lane), "node"
    )


def compute_reach_probability(
    nodes: DataFrame, edges: DataFrame, goal: str, max_steps: int
) -> DataFrame:
    """Compute the probability (`value`) of reaching `goal` from each node within `max_steps`.

    Edge weights are transition probabilities. If a node's outgoing weights sum to less than 1,
    the remainder is the probability that the walk terminates there.
    """
    goal_indicator = (col("node") == goal).cast("double")
    initial_values = nodes.select(
        "node", goal_indicator.alias("value"), goal_indicator.alias("base")
    )
    reversed_edges = edges.filter(col("source") != goal).selectExpr(
        "target AS source", "source AS target", "weight"
    )
    return propagate(initial_values, reversed_edges, max_steps)


def propagate(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    edges_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Iteratively set each node's `value` to its `base` plus the weighted sum of incoming values.

    Multiple rows for the same node are summed. A high-degree node's outgoing edges are salted into
    buckets of about `edges_per_lane` edges, and its value is replicated to each bucket.
    """
    indexed_nodes = _index_nodes(nodes, edges, edges_per_lane)
    key = ["id"] if indexed_nodes.filter("lanes > 1").isEmpty() else ["id", "lane"]
    with _cache_partitioned_by(
        _index_edges(indexed_nodes, edges), key
    ) as indexed_edges:
        values = indexed_nodes
        for iteration in range(1, iterations + 1):
            values = _propagate_step(values, indexed_edges, key)
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                values = materialize(values)
    return (
        indexed_nodes.select("id", "node")
        .join(values.select("id", "value"), "id")
        .drop("id")
    )


def _index_nodes(nodes: DataFrame, edges: DataFrame, edges_per_lane: int) -> DataFrame:
    """Return one row per node with a salt bucket count (`lanes`) and a cheaper-to-shuffle `id`."""
    node_totals = (
        union_by_name([nodes, edges.selectExpr("source AS node", "weight")])
        .groupBy("node")
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in ("value", "base")),
            (floor(count("weight") / edges_per_lane) + 1).alias("lanes"),
        )
    )
    return materialize(node_totals.withColumn("id", monotonically_increasing_id()))


def _index_edges(indexed_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each edge to its source `id`, salt bucket (`lane`) and target id (`receiver`).

    An unweighted self-loop supplies each node's base and salt bucket count in every iteration.
    """
    source_nodes = indexed_nodes.selectExpr("node AS sender_name", "id", "lanes")
    target_nodes = indexed_nodes.selectExpr("node AS receiver_name", "id AS receiver")
    salted_edges = (
        edges.join(source_nodes, expr("source <=> sender_name"))
        .join(target_nodes, expr("target <=> receiver_name"))
        .selectExpr(
            "id", "pmod(xxhash64(receiver), lanes) AS lane", "receiver", "weight"
        )
    )
    self_loops = indexed_nodes.selectExpr(
        "id", "0 AS lane", "id AS receiver", "base", "lanes"
    )
    return union_by_name([salted_edges, self_loops])


@contextmanager
def _cache_partitioned_by(rows: DataFrame, key: list[str]) -> Iterator[DataFrame]:
    """Cache `rows` partitioned and sorted for joins on `key`, and unpersist on exit."""
    with temporary_defaults(
        rows.sparkSession, partition_per_core_defaults(rows.sparkSession)
    ):
        cached_df = rows.repartition(*key).sortWithinPartitions(*key).persist()
        try:
            # Spark uses the cached partitioning only after the cache is materialized.
            cached_df.count()
            yield cached_df
        finally:
            cached_df.unpersist()


def _propagate_step(
    values: DataFrame, indexed_edges: DataFrame, key: list[str]
) -> DataFrame:
    replicated_df = values.selectExpr(
        "id", "value", "explode(sequence(0, lanes - 1)) AS lane"
    )
    return (
        indexed_edges.join(replicated_df.hint("merge"), key)
        .groupBy(col("receiver").alias("id"))
        .agg(
            expr("sum(coalesce(base, weight * value)) AS value"),
            expr("max(lanes) AS lanes"),
        )
    )

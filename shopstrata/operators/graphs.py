"""Graph reachability over node DataFrames (`node`) and edge DataFrames (`source`, `target`).

Each iteration is materialized to a scratch table. This keeps query plans short, limits
recomputation after executor loss to the current iteration, and lets Spark see both sides of each
join as plain scans of known size, so it can broadcast a small side or split a skewed one.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shopstrata.operators.rows import union_by_name
from shopstrata.sources.scratch import materialize

_MIN_PARTITIONS = 16
_MERGE_FAN_IN = 8


def breadth_first_search(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes reachable from `roots`, with their depth and smallest parent as `via`.

    Edges are partitioned by source once. Each level reads only the partitions that contain its
    frontier, and writes only newly discovered nodes.
    """
    num_partitions = max(
        _MIN_PARTITIONS, edges.sparkSession.sparkContext.defaultParallelism
    )

    def get_partition_id(node_column: str) -> Column:
        return pmod(F.hash(node_column), lit(num_partitions)).alias("part")

    partitioned_edges = edges.select(
        "source", "target", get_partition_id("source")
    ).hint("rebalance", "part")
    partitioned_edges = materialize(
        partitioned_edges.sortWithinPartitions("part", "source"), "part"
    )
    new_nodes = roots.select(
        "node", lit(0).alias("depth"), lit(None).cast("string").alias("via")
    )
    level_tables: list[tuple[int, DataFrame]] = []
    for depth in count(1):
        observation = Observation()
        frontier = materialize(
            new_nodes.observe(
                observation, collect_set(get_partition_id("node")).alias("parts")
            )
        )
        _add_level(level_tables, frontier)
        visited = union_by_name([table for _, table in level_tables])
        if not observation.get["parts"]:
            break
        new_nodes = (
            partitioned_edges.filter(col("part").isin(observation.get["parts"]))
            .join(frontier.select(col("node").alias("source")), "source", "left_semi")
            .groupBy(col("target").alias("node"))
            .agg(lit(depth).alias("depth"), F.min("source").alias("via"))
            .join(visited, "node", "left_anti")
        )
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge to another node with its `component`, the id of one member.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the member
    of its neighbourhood with the lowest hash, until no edges remain. Each iteration shrinks the
    graph by a constant factor, so even a long chain needs only O(log n) iterations.
    """
    remaining_edges, edge_count = _materialize_and_count(_to_undirected(edges))
    mappings = []
    while edge_count:
        mapping = materialize(
            _find_min_hash_neighbours(remaining_edges, seed=len(mappings))
        )
        mappings.append(mapping)
        contracted_edges = _relabel(
            _relabel(remaining_edges, "source", mapping), "target", mapping
        )
        remaining_edges, edge_count = _materialize_and_count(
            _to_undirected(contracted_edges)
        )

    labels = mappings.pop() if mappings else remaining_edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels.select("node", "component")


def _add_level(level_tables: list[tuple[int, DataFrame]], level: DataFrame) -> None:
    """Append a BFS level, compacting tables with equal level counts to limit the number of tables."""
    level_tables.append((1, level))
    while (
        len(level_tables) >= _MERGE_FAN_IN
        and level_tables[-_MERGE_FAN_IN][0] == level_tables[-1][0]
    ):
        level_counts, tables = zip(*level_tables[-_MERGE_FAN_IN:], strict=True)
        level_tables[-_MERGE_FAN_IN:] = [
            (sum(level_counts), materialize(union_by_name(tables).hint("rebalance")))
        ]


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("count")))
    return materialized_df, observation.get["count"]


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's `component` to the node with the lowest hash among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), column), col(column).alias("id"))
        for column in edges.columns
    ]
    return (
        edges.select(
            explode(array(*edges.columns)).alias("node"),
            least(*hashed_endpoints).alias("low"),
        )
        .groupBy("node")
        .agg(F.min("low")["id"].alias("component"))
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    canonical_edges = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return canonical_edges.filter(col("source") != col("target")).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, if it has one."""
    lookup_df = labels.select(
        col("node").alias(column), col("component").alias("label")
    )
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("label", column)).drop("label")

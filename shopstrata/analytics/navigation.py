"""Graph analysis of site navigation, with pages as nodes and page transitions as edges."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopstrata.functions.numbers import zero_if_null
from shopstrata.functions.shop import CHECKOUT_PAGE, HOME_PAGE
from shopstrata.operators.clicks import page_steps
from shopstrata.operators.graphs import breadth_first_search
from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.operators.skew import per_key, shuffles_sized_for
from shopstrata.operators.walks import compute_pagerank, compute_reach_probability
from shopstrata.session import partition_per_core_defaults, temporary_defaults
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import materialize

# Edge rows are narrower than clicks, and fewer tasks improve each iteration's map-side aggregation.
MOVES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class PageGraph:
    """Directed graph of page transitions.

    `pages` holds the nodes (node, click_count, moves_in, moves_out) and `moves` holds the edges
    (source, target, count).
    """

    pages: DataFrame
    moves: DataFrame

    @classmethod
    def of(cls, click_events: DataFrame) -> "PageGraph":
        """Build the graph by counting transitions between consecutive clicks in each session."""
        edge_columns = [col("before.page").alias("source"), col("page").alias("target")]
        steps = per_key(click_events, "session_id", page_steps)
        with shuffles_sized_for(click_events):
            step_counts = materialize(steps.groupBy(*edge_columns).count())
        edges = filter_not_null(step_counts, "source")
        node_counts = union_by_name(
            [
                step_counts.selectExpr("target AS node", "count AS click_count"),
                edges.selectExpr("target AS node", "count AS moves_in"),
                edges.selectExpr("source AS node", "count AS moves_out"),
            ]
        )
        totals = [
            zero_if_null(F.sum(name)).alias(name)
            for name in node_counts.columns
            if name != "node"
        ]
        with shuffles_sized_for(step_counts, MOVES_PER_TASK):
            return cls(materialize(node_counts.groupBy("node").agg(*totals)), edges)

    @contextmanager
    def sized_shuffles(self) -> Iterator[None]:
        """Temporarily scale partition counts for joins, sorts and caching to the edge count."""
        spark = self.moves.sparkSession
        with (
            temporary_defaults(spark, partition_per_core_defaults(spark)),
            shuffles_sized_for(self.moves, MOVES_PER_TASK),
        ):
            yield

    def moves_per(self, total: str) -> DataFrame:
        """Return edges weighted by their count divided by the source page's `total` column."""
        source_totals = self.pages.select(col("node").alias("source"), total)
        weight = (col("count") / col(total)).alias("weight")
        return self.moves.join(source_totals, "source").select(
            "source", "target", weight
        )


def page_importance(
    click_events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each page's frequency-weighted PageRank score and inbound transition count."""
    graph = PageGraph.of(click_events)
    with graph.sized_shuffles():
        scores = compute_pagerank(
            graph.pages, graph.moves_per("moves_out"), iterations, damping
        )
    return scores.join(graph.pages, "node").selectExpr(
        "node AS page", "value AS score", "moves_in"
    )


def chance_to_reach(
    click_events: DataFrame, goal: str = CHECKOUT_PAGE, clicks: int = 10
) -> DataFrame:
    """Compute the probability of reaching `goal` from each page within `clicks` steps."""
    graph = PageGraph.of(click_events)
    with graph.sized_shuffles():
        probabilities = compute_reach_probability(
            graph.pages, graph.moves_per("click_count"), goal, clicks
        )
    columns = ["node AS page", "click_count", "value AS probability"]
    return probabilities.join(graph.pages, "node").selectExpr(*columns)


def page_depths(click_events: DataFrame, start: str = HOME_PAGE) -> DataFrame:
    """Return each page's shortest-path depth from `start` and predecessor; null if unreachable."""
    graph = PageGraph.of(click_events)
    with graph.sized_shuffles():
        depths = breadth_first_search(
            graph.pages.filter(col("node") == start), graph.moves
        )
    columns = ["node AS page", "depth", "via AS via_page"]
    return graph.pages.join(depths, "node", "left").selectExpr(*columns)


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's PageRank score after 20 iterations."""
    return page_importance(Export(spark, data_dir).click_events())


def checkout_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of reaching checkout from each page within ten clicks."""
    return chance_to_reach(Export(spark, data_dir).click_events())


def page_depth_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of clicks from the home page to each page."""
    return page_depths(Export(spark, data_dir).click_events())

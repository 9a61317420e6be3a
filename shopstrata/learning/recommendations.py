"""Item-to-item product recommendations based on consecutive purchases.

The model links each product to those bought immediately before or after it by the same user.
This needs one link per purchase, whereas pairing all of a user's products, or scoring all products
for all users, would be quadratic. A candidate's score for a user is its strongest link from a
product they bought, plus a small popularity term based on its share of all purchases.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    floor,
    lit,
    log2,
    row_number,
    sequence,
    sign,
    spark_partition_id,
)

from shopstrata.functions.times import timestamp_literal
from shopstrata.learning.classifier import PredictionResult, reported
from shopstrata.operators.ordered import (
    with_window_columns,
    with_time_ordered_window_columns,
    lag_struct,
    running_sum,
)
from shopstrata.operators.rows import filter_not_null, union_by_name
from shopstrata.operators.skew import busy_keys
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import materialize, staged
from shopstrata.sources.warehouse import Warehouse

_PURCHASE = ["user_id", "sku"]
# Link counts this low are mostly noise, so link strength is shrunk for products with few links.
_SHRINKAGE = 20
_POPULARITY_WEIGHT = 0.3


def recommend_products(
    warehouse: Warehouse, order_events: DataFrame, cutoff: datetime, count: int = 10
) -> PredictionResult:
    """Save the top `count` unpurchased products per buyer, trained on purchases before `cutoff`.

    Falls back to bestsellers when links yield too few candidates. Reports the hit rate of the model
    and of a bestseller baseline: among existing buyers who bought something new after the cutoff,
    the share who bought a recommended product.
    """
    with staged(get_first_purchases(order_events)) as purchases:
        is_before_cutoff = col("bought_at") < timestamp_literal(cutoff)
        train_df = purchases.filter(is_before_cutoff)
        test_df = purchases.filter(~is_before_cutoff)
        bestsellers = warehouse.save("ml.bestsellers", rank_bestsellers(train_df))
        links = warehouse.save("ml.product_links", product_links(train_df, bestsellers))

        link_candidates = _prune_candidate_links(train_df, links, count)
        baseline = materialize(
            _select_top_unpurchased(
                _get_bestseller_candidates(train_df, bestsellers, count),
                train_df,
                count,
            )
        )
        top_candidates = _select_top_unpurchased(
            union_by_name([link_candidates, baseline]), train_df, count
        )
        recommendations = warehouse.save("ml.recommendations", top_candidates)

        eval_df = test_df.join(train_df, "user_id", "left_semi")
        return reported(
            "recommendations",
            recommendations,
            **_compute_hit_rates(eval_df, recommendations, baseline)
        )


def get_first_purchases(order_events: DataFrame) -> DataFrame:
    """Return the first purchase time for each user and SKU."""
    line_items = filter_not_null(order_events, "user_id", "event_time").withColumn(
        "sku", explode("items")
    )
    return (
        filter_not_null(line_items, "sku")
        .groupBy(*_PURCHASE)
        .agg(F.min("event_time").alias("bought_at"))
    )


def product_links(purchases: DataFrame, bestsellers: DataFrame) -> DataFrame:
    """Link each SKU to every `other` SKU bought just before or after it, with `score` and `rank`."""
    hot_keys = busy_keys("user_id", purchases)
    with_previous = with_time_ordered_window_columns(
        purchases, "user_id", ["bought_at", "sku"], hot_keys, before=lag_struct("sku")
    )
    symmetric_pairs = filter_not_null(with_previous, "before").selectExpr(
        "stack(2, sku, before.sku, before.sku, sku) AS (sku, other)"
    )
    pair_counts = materialize(symmetric_pairs.groupBy("sku", "other").count())
    totals = pair_counts.groupBy("sku").agg(
        (F.sum("count") + _SHRINKAGE).alias("total")
    )
    scored = (
        pair_counts.join(totals, "sku")
        .join(bestsellers.selectExpr("sku AS other", "popularity"), "other")
        .selectExpr("sku", "other", "popularity + count / total AS score")
    )
    return _rank_within_groups(scored, ["sku"], [-col("score"), col("other")])


def rank_bestsellers(purchases: DataFrame) -> DataFrame:
    """Rank SKUs by distinct buyers, breaking ties by SKU, and compute their `popularity` score."""
    ranked = _rank_within_groups(
        purchases.groupBy("sku").count(), [], [-col("count"), col("sku")]
    )
    popularity = _POPULARITY_WEIGHT * col("count") / max(purchases.count(), 1)
    return ranked.select("sku", "rank", popularity.alias("popularity"))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 4, 27, tzinfo=UTC),
) -> DataFrame:
    """Save and return the top ten unpurchased products to recommend to each buyer."""
    order_events = Export(spark, data_dir).order_events()
    return recommend_products(Warehouse.scratch(spark), order_events, cutoff).rows


def _rank_within_groups(
    df: DataFrame, keys: list[str], sort_columns: list[Column]
) -> DataFrame:
    """Number the rows in each group. Most rows tie, so chunks use sampled range partitioning."""
    partitioned = df.repartitionByRange(*keys, *sort_columns).withColumn(
        "range", spark_partition_id()
    )
    ranked = with_window_columns(
        materialize(partitioned),
        keys,
        sort_columns,
        col("range"),
        rank=running_sum(lit(1)),
    )
    return ranked.drop("range")


def _prune_candidate_links(
    purchases: DataFrame, links: DataFrame, count: int
) -> DataFrame:
    """Return candidates linked to each user's purchases, pruning links that cannot affect the result.

    Once a link's rank exceeds `count` plus the user's number of purchased products, at least
    `count` links to unpurchased products outrank it. The join key includes a log2 bucket of the
    rank, so buyers of a product with a million links are joined to only the first few.
    """
    rank_limits = purchases.groupBy("user_id").agg(
        (F.count("*") + count).alias("reach")
    )
    rank_buckets = explode(sequence(lit(0), floor(log2("reach"))))
    return (
        purchases.join(rank_limits, "user_id")
        .withColumn("octave", rank_buckets)
        .join(links.withColumn("octave", floor(log2("rank"))), ["sku", "octave"])
        .filter("rank <= reach")
        .selectExpr("user_id", "other AS sku", "score")
    )


def _get_bestseller_candidates(
    purchases: DataFrame, bestsellers: DataFrame, count: int
) -> DataFrame:
    """Return enough bestsellers per user to leave `count` after excluding their purchases."""
    ranks = explode(sequence(lit(1), col("count") + count)).alias("rank")
    user_ranks = purchases.groupBy("user_id").count().select("user_id", ranks)
    return user_ranks.join(bestsellers, "rank").select(
        *_PURCHASE, col("popularity").alias("score")
    )


def _select_top_unpurchased(
    candidates: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return the `count` highest-scoring SKUs that each user has not purchased."""
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "sku")
    )
    return (
        candidates.groupBy(*_PURCHASE)
        .agg(F.max("score").alias("score"))
        .join(purchases, _PURCHASE, "left_anti")
        .select("user_id", rank.alias("place"), "sku", "score")
        .filter(col("place") <= count)
    )


def _compute_hit_rates(
    new_purchases: DataFrame, recommendations: DataFrame, baseline: DataFrame
) -> dict[str, float | None]:
    recs_by_metric = {"hit_rate": recommendations, "bestseller_hit_rate": baseline}
    joined = new_purchases
    for name, recs in recs_by_metric.items():
        ranks = recs.select(*_PURCHASE, col("place").alias(name))
        joined = joined.join(ranks, _PURCHASE, "left")
    hits = joined.groupBy("user_id").agg(
        *(sign(F.count(name)).alias(name) for name in recs_by_metric)
    )
    return (
        hits.agg(*(avg(name).alias(name) for name in recs_by_metric)).first().asDict()
    )

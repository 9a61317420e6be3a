"""Prune near-duplicate candidates in large buckets by counting shingles, not comparing pairs.

Pages generated from the same template share buckets without being near duplicates, and comparing
all pairs would take quadratic time. However, a shingle unique to one label cannot contribute to an
intersection across labels. Counting the remaining shingles takes linear time and gives an upper
bound on each text's similarity to texts with other labels in its bucket. Candidates whose bound is
below the threshold can be pruned without losing any matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
)

from shopstrata.llm.groups import aggregate_groups, join_groups
from shopstrata.llm.shingles import SimilarityConfig, hash_shingles
from shopstrata.llm.tasks import add_columns, broadcast_if_small
from shopstrata.sources.scratch import materialize, staged


def find_unlinkable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the id and bucket of members that cannot match any other label in that bucket.

    `members` is a materialized table of id, label and bucket; `texts` holds the texts for each id.
    """
    labels = broadcast_if_small(materialize(members.select("id", "label").distinct()))
    shingle_counts = _count_shared_shingles(
        texts.join(labels, "id"), similarity.shingle_words
    )
    members_with_counts = materialize(
        members.join(broadcast_if_small(shingle_counts), "id")
    )
    min_sizes = aggregate_groups(
        members_with_counts, "bucket", F.min("n_shingles").alias("smallest")
    )
    # The best-case match contains every shared shingle and as few others as its size allows.
    min_union = col("n_shingles") + greatest(col("smallest") - col("shared"), lit(0))
    return (
        join_groups(members_with_counts, min_sizes, "bucket")
        .groupBy("id", "bucket")
        .agg(bool_or(similarity.is_reached(col("shared"), min_union)).alias("may_link"))
        .filter("NOT may_link")
        .select("id", "bucket")
    )


def _count_shared_shingles(labelled_texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return id, `n_shingles` and the count `shared` with other labels for each text with words."""
    shingled = add_columns(
        labelled_texts,
        "shingles array<bigint>",
        lambda batch: [hash_shingles(batch, shingle_words)],
        col("text"),
    )
    # An id may have several texts, so add a surrogate key and stage it to keep its values stable.
    with staged(
        shingled.drop("text").withColumn("row", monotonically_increasing_id())
    ) as staged_df:
        exploded = staged_df.select(
            "id", "row", "label", explode("shingles").alias("shingle")
        )
        is_shared = (F.min("label") < F.max("label")).alias("is_shared")
        shared_shingles = aggregate_groups(
            exploded, "shingle", is_shared, having="is_shared"
        )
        shared_counts = (
            join_groups(exploded, shared_shingles, "shingle").groupBy("row").count()
        )
        sizes = staged_df.select(
            "id", "row", size("shingles").cast("bigint").alias("n_shingles")
        )
        counts = sizes.filter("n_shingles > 0").join(shared_counts, "row", "left")
        return materialize(
            counts.selectExpr("id", "n_shingles", "coalesce(count, 0) AS shared")
        )

"""Mine association rules from itemsets of size two and three, using level-wise search (Apriori).

MLlib's FP-growth cannot limit the itemset size: three orders with the same forty products would
make it enumerate all 2^40 subsets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from shopstrata.operators.rows import union_by_name, sum_by
from shopstrata.sources.scratch import materialize

# Baskets with more items than this are probed for candidate itemsets rather than fully enumerated.
LARGE_BASKET_THRESHOLD = 100


def mine_association_rules(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return one rule per item of each pair or triple that occurs in at least `min_baskets` baskets.

    `baskets` has a unique basket_id and an array of items; null and duplicate items are ignored.
    The result has if_1 < if_2 (null for a pair), consequent, baskets, confidence and lift.
    """
    items = array_distinct(array_compact("items"))
    non_empty_baskets = materialize(
        baskets.select("basket_id", items.alias("items")).filter("size(items) > 0")
    )

    basket_items = non_empty_baskets.select(
        "basket_id", size("items").alias("size"), explode("items").alias("a")
    )
    basket_items = basket_items.withColumn(
        "is_long", col("size") > LARGE_BASKET_THRESHOLD
    )
    frequent_items = _filter_by_min_support(
        basket_items.groupBy("a").agg(count("*").alias("baskets")), min_baskets
    )
    basket_items = basket_items.filter("size > 1").join(
        frequent_items, "a", "left_semi"
    )
    large_basket_items = materialize(
        basket_items.filter("is_long").select("basket_id", "a")
    )
    # An itemset absent from all small baskets is frequent only if each item is frequent in the large ones.
    frequent_in_large = (
        large_basket_items.groupBy("a").count().filter(col("count") >= min_baskets)
    )
    candidate_items = union_by_name(
        [
            basket_items.filter("NOT is_long"),
            basket_items.filter("is_long").join(frequent_in_large, "a", "semi"),
        ]
    )

    candidate_pairs = materialize(_generate_candidates(candidate_items, ["a"], "b"))
    frequent_pairs = _filter_by_min_support(
        _count_itemsets(candidate_pairs, ["a", "b"], large_basket_items), min_baskets
    )
    candidate_triples = _generate_candidates(
        candidate_pairs.join(frequent_pairs, ["a", "b"], "left_semi"), ["a", "b"], "c"
    )
    frequent_triples = _filter_by_min_support(
        _count_itemsets(candidate_triples, ["a", "b", "c"], large_basket_items),
        min_baskets,
    )

    pair_rules = frequent_pairs.select("baskets", _explode_rules("ab", "ba")).join(
        frequent_items.toDF("if_1", "given"), "if_1"
    )
    triple_rules = frequent_triples.select(
        "baskets", _explode_rules("abc", "acb", "bca")
    ).join(frequent_pairs.toDF("if_1", "if_2", "given"), ["if_1", "if_2"])
    confidence = col("baskets") / col("given")
    return (
        union_by_name([pair_rules, triple_rules])
        .join(frequent_items.toDF("consequent", "anyway"), "consequent")
        .select(
            "if_1",
            "if_2",
            "consequent",
            "baskets",
            confidence.alias("confidence"),
            (confidence * non_empty_baskets.count() / col("anyway")).alias("lift"),
        )
    )


def _filter_by_min_support(counts: DataFrame, min_baskets: int) -> DataFrame:
    return materialize(counts.filter(col("baskets") >= min_baskets))


def _count_itemsets(
    candidates: DataFrame, item_columns: list[str], large_basket_items: DataFrame
) -> DataFrame:
    """Count each itemset's support directly in small baskets, and in large ones via its rarest item."""
    counts = candidates.groupBy(*item_columns).agg(
        count_if(~col("is_long")).alias("baskets")
    )
    if large_basket_items.isEmpty():
        return counts
    counts = materialize(counts)
    inverted_index = large_basket_items.toDF("basket_id", "item")
    matches = (
        counts.withColumn("item", explode(array(*item_columns)))
        .join(inverted_index.groupBy("item").count(), "item", "left")
        .groupBy(*item_columns)
        .agg(F.min(struct("count", "item"))["item"].alias("item"))
        .join(inverted_index, "item")
    )
    for column in item_columns:
        matches = matches.join(
            large_basket_items.toDF("basket_id", column),
            ["basket_id", column],
            "left_semi",
        )
    return sum_by(
        [counts, matches.select(*item_columns, lit(1).alias("baskets"))], *item_columns
    )


def _generate_candidates(
    basket_itemsets: DataFrame, item_columns: list[str], new_item_column: str
) -> DataFrame:
    """Generate candidates per basket by merging frequent itemsets that differ only in their last item.

    Group size is bounded by one basket, which already fit in a single input row. Repartitioning
    between the two explodes spreads the work for a very large basket across all tasks.
    """
    *prefix_columns, last_column = item_columns
    suffixes = sort_array(collect_list(last_column)).alias("endings")
    prefixes_df = (
        basket_itemsets.groupBy("basket_id", "is_long", *prefix_columns)
        .agg(suffixes)
        .select("*", posexplode("endings").alias("at", last_column))
        .filter(col("at") + 1 < size("endings"))
        .withColumn("endings", F.slice("endings", col("at") + 2, size("endings")))
    )
    repartitioned_df = prefixes_df.repartition("basket_id", *item_columns)
    return repartitioned_df.select(
        "basket_id", "is_long", *item_columns, explode("endings").alias(new_item_column)
    )


def _explode_rules(*permutations: str) -> Column:
    """Emit one rule per permutation of item columns, with the last column as the consequent."""

    def build_rule(permutation: str) -> Column:
        *antecedents, consequent = permutation
        antecedent_columns = [
            col(name).alias(f"if_{n}") for n, name in enumerate(antecedents, start=1)
        ]
        return struct(*antecedent_columns, col(consequent).alias("consequent"))

    return inline(array(*map(build_rule, permutations)))

"""Exact Jaccard self-join that avoids generating candidate pairs from the most frequent members."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from shopstrata.functions.numbers import zero_if_null
from shopstrata.operators.rows import union_by_name
from shopstrata.sources.scratch import materialize

SETS_PER_LANE = 500
# Set sizes within a band differ by less than this factor.
_BAND_FACTOR = 3.0


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Find all pairs of sets with at least `min_size` members and similarity >= `threshold`.

    `memberships` has set_id and member; the result has set_a < set_b, shared and similarity.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each set is split into a prefix of
    rare members and the longest suffix of frequent members that cannot, on its own, meet the
    threshold against a set of equal or greater size. Only the prefix is used to find such sets,
    so a member of every set generates no candidate pairs. Suffix members are looked up only for
    candidates that could still meet the threshold.
    """
    members = _with_prefix_filter_columns(
        materialize(memberships.distinct()), threshold, min_size
    )
    rare = members.filter("NOT is_aside").select("member", "set_id", "size", "aside")
    suffix_members = members.filter("is_aside").select("set_id", "member")
    partners = members.selectExpr("member", "set_id AS partner", "size AS partner_size")

    pair_cols = ["set_id", "partner", "size", "partner_size"]
    size = col("size")
    partner_size = col("partner_size")
    is_canonical_pair = (size < partner_size) | (
        (size == partner_size) & expr("set_id < partner")
    )
    candidates = materialize(
        _meetings(rare, partners, threshold)
        .filter(is_canonical_pair & (size / partner_size >= threshold))
        .groupBy(*pair_cols, "aside")
        .agg(count("*").alias("shared"))
        .filter(_jaccard(col("shared") + col("aside"), size, partner_size) >= threshold)
    )
    suffix_matches = (
        candidates.join(suffix_members, "set_id")
        .join(partners, ["partner", "member"], "left_semi")
        .withColumn("shared", lit(1))
    )
    return (
        union_by_name([candidates, suffix_matches])
        .groupBy(*pair_cols)
        .agg(F.sum("shared").alias("shared"))
        .select(
            least("set_id", "partner").alias("set_a"),
            greatest("set_id", "partner").alias("set_b"),
            "shared",
            _jaccard(col("shared"), size, partner_size).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _meetings(rare: DataFrame, partners: DataFrame, threshold: float) -> DataFrame:
    """Generate candidates by joining on member and size band, skipping sets far too large to match.

    Members that appear in many prefixes are salted. Spark detects skew from a join's input size,
    so it would otherwise generate all pairs for such a member in a single task.
    """
    candidate_bands = sequence(
        _size_band(col("size")), _size_band(col("size") / threshold + 1)
    )
    rare = rare.withColumn("band", explode(candidate_bands))
    partners = partners.withColumn("band", _size_band(col("partner_size")))
    join_keys = ["member", "band"]
    bucket_count_expr = ceil(count("*") / SETS_PER_LANE).alias("lanes")
    hot_keys = materialize(
        rare.groupBy(join_keys).agg(bucket_count_expr).filter("lanes > 1")
    )
    num_buckets = coalesce("lanes", lit(1))
    salted_df = rare.join(hot_keys, join_keys, "left").select(
        *rare.columns, pmod(xxhash64("set_id"), num_buckets).alias("lane")
    )
    replicated_df = partners.join(hot_keys, join_keys, "left").select(
        *partners.columns, explode(sequence(lit(0), num_buckets - 1)).alias("lane")
    )
    return salted_df.join(replicated_df, [*join_keys, "lane"])


def _size_band(size: Column) -> Column:
    return floor(log(_BAND_FACTOR, size))


def _jaccard(overlap: Column, size: Column, other_size: Column) -> Column:
    return try_divide(overlap, size + other_size - overlap)


def _with_prefix_filter_columns(
    memberships: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Add each set's `size`, its suffix length (`aside`) and a suffix member flag (`is_aside`)."""
    frequencies = materialize(
        memberships.groupBy("member").agg(count("*").alias("spread"))
    )
    members = memberships.join(frequencies, "member")

    # Equally frequent members are grouped, so the window sorts only a few rows per set.
    set_window = Window.partitionBy("set_id")
    frequency_groups = (
        members.groupBy("set_id", "spread")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn("so_far", F.sum("count").over(set_window.orderBy(desc("spread"))))
    )
    is_below_threshold = _jaccard(col("so_far"), col("size"), col("size")) < threshold
    set_stats = (
        frequency_groups.filter(col("size") >= min_size)
        .groupBy("set_id", "size")
        .agg(
            zero_if_null(F.max(when(is_below_threshold, col("so_far")))).alias("aside"),
            F.max(when(~is_below_threshold, col("spread"))).alias("widest_kept"),
        )
    )
    is_suffix = (col("spread") > col("widest_kept")).alias("is_aside")
    joined_df = members.join(materialize(set_stats), "set_id")
    return materialize(joined_df.select("set_id", "member", "size", "aside", is_suffix))

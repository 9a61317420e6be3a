"""Deduplicate similar documents using locality-sensitive hashing (LSH) over SetSketch bands.

1. Sketch every text, and collapse texts with identical shingle sets into one representative.
2. Bucket texts that match on a band of registers. Only texts that share a bucket are read again.
3. Compare each candidate with its anchor, the most central text in its buckets. This resolves
   most of a duplicate group with one comparison per text, regardless of group size.
4. In buckets that still contain several clusters, compare texts outside the largest cluster with
   all others, so no link within a bucket is missed. Comparisons run in bounded-size tiles rather
   than one row per pair. In large buckets, shingle counts first prune texts that cannot link.
5. Compute connected components over the resulting links.

Each comparison computes a maximum-likelihood similarity estimate from the two sketches, then
verifies it on the full shingle sets unless the estimate rules out a link.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from shopstrata.llm import ragged
from shopstrata.llm.crowds import find_unlinkable_members
from shopstrata.llm.groups import aggregate_groups, join_groups
from shopstrata.llm.shingles import PairVerifier, SimilarityConfig, sketch_texts
from shopstrata.llm.tasks import (
    BATCH_BYTES,
    add_columns,
    broadcast_if_small,
    text_bytes,
)
from shopstrata.operators.graphs import connected_components
from shopstrata.sources.scratch import materialize

# Approximate limits on the text bytes and number of texts on each side of a tile.
TILE_BYTES = 2**20
MAX_TEXTS_PER_TILE = 256
# Prune a bucket if more than this many texts are outside its largest cluster.
CROWD = 256


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the integer id, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and that document is kept. Words
    are split on ASCII whitespace with A-Z lowercased; a text with too few words is one shingle.
    Null and blank texts are never linked. Rows that share an id are treated as one document, linked
    through any of its texts. Rows with a null id are excluded from matching: they have a null
    component and are kept. Other columns are ignored.
    """
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"), text_bytes(text_column).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, similarity, tile_bytes))
    valid_sketches = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    distinct_sketches = materialize(_deduplicate_sketches(valid_sketches))
    links = _find_verified_links(
        texts,
        _find_candidate_buckets(distinct_sketches, similarity),
        similarity,
        tile_bytes,
    )
    representatives = distinct_sketches.filter("size > 1").select(
        "digest", "size", col("id").alias("original")
    )
    exact_links = join_groups(valid_sketches, representatives, "digest").select(
        "id", "original"
    )

    labels = materialize(
        connected_components(links.union(exact_links)).toDF("id", "component")
    )
    min_ids = aggregate_groups(labels, "component", F.min("id").alias("smallest"))
    components = join_groups(labels, min_ids, "component")
    component_id = coalesce("smallest", "id")
    return sketches.join(components, "id", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` keeps, unchanged and deduplicated by id.

    Among rows that share an id, the one with the longest text is kept. All rows with a null id
    are preserved, as are null and blank texts.
    """
    groups = find_duplicate_groups(docs, similarity, id_column, text_column).dropna(
        subset=id_column
    )
    id_counts = groups.groupBy(id_column, "kept").count()
    duplicate_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(col(id_column).alias("listed")))
        return docs.join(ids, docs[id_column] == ids.listed, how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    sort_key = struct(octet_length(text_bytes(text_column)), text_bytes(text_column))
    longest_row = max_by(struct("*"), sort_key).alias("chosen")
    deduplicated = (
        filter_by_ids(repeated_ids, "left_semi").groupBy(id_column).agg(longest_row)
    )
    return unique_docs.union(deduplicated.select("chosen.*"))


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Compute each text's sketch and `load`, the clamped byte size used for sizing tiles."""
    effective_bytes = greatest(
        octet_length("text"), lit(-(-tile_bytes // MAX_TEXTS_PER_TILE))
    )
    return add_columns(
        texts.withColumn("load", least(effective_bytes, lit(tile_bytes))),
        "n_shingles bigint, digest binary, registers binary",
        lambda batch: sketch_texts(batch, similarity.shingle_words),
        col("text"),
    ).drop("text")


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("digest", "registers").agg(
        F.min("id").alias("id"), F.max("load").alias("load"), count("*").alias("size")
    )


def _find_candidate_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of all non-singleton LSH buckets, each with its bucket's `size`."""
    band_bytes = 2 * similarity.band_registers
    bucket_keys = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    members = sketches.select(
        "id", "load", explode(array(*bucket_keys)).alias("bucket")
    )
    bucket_sizes = aggregate_groups(members, "bucket", having="size > 1")
    return materialize(join_groups(members, bucket_sizes, "bucket"))


def _find_verified_links(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Return enough verified links to give the same components as all within-bucket links."""
    anchored = materialize(_select_anchors(members))
    candidate_ids = broadcast_if_small(anchored.select("id"))
    texts = materialize(texts.join(candidate_ids, "id", "left_semi").distinct())

    def compare_blocks(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
        tiles = _build_tiles(build_side, probe_side, texts, tile_bytes)
        links = tiles.mapInArrow(
            lambda batches: _verify_tiles(batches, similarity),
            "source bigint, target bigint",
        )
        return materialize(links)

    singletons = anchored.withColumns({"block": col("anchor"), "label": col("id")})
    probe_side = singletons.filter("id != anchor")
    anchor_links = compare_blocks(singletons.withColumn("block", col("id")), probe_side)

    assignments = materialize(
        _assign_labels_and_blocks(anchored, anchor_links, tile_bytes)
    )
    unsettled = _prune_large_buckets(
        _find_unresolved_members(members, assignments), texts, similarity
    )
    return anchor_links.union(
        compare_blocks(assignments, materialize(_visits(unsettled)))
    )


def _select_anchors(members: DataFrame) -> DataFrame:
    """Select each member's anchor: the most central text in any of its buckets.

    A text's centrality is the sum of the sizes of its own buckets.
    """
    centralities = materialize(
        members.groupBy("id").agg(F.sum("size").alias("centrality"))
    )
    scored_members = members.join(broadcast_if_small(centralities), "id")
    most_central = F.max(struct("centrality", "id")).alias("best")
    return (
        join_groups(
            members.drop("size"),
            aggregate_groups(scored_members, "bucket", most_central),
            "bucket",
        )
        .groupBy("id")
        .agg(F.max("best")["id"].alias("anchor"), F.max("load").alias("load"))
    )


def _assign_labels_and_blocks(
    anchored: DataFrame, anchor_links: DataFrame, tile_bytes: int
) -> DataFrame:
    """Assign each text a `block` and a cluster `label`, shared only by texts known to be connected.

    Texts with the same anchor are hash-partitioned into tile-sized blocks. `standing` is a sort
    key for the labels that puts larger clusters first.
    """
    anchor_labels = anchor_links.selectExpr(
        "target AS id", "source AS label"
    ).distinct()
    labeled = anchored.join(anchor_labels, "id", "left").withColumn(
        "label", coalesce("label", "id")
    )
    labeled = materialize(labeled)
    anchor_stats = aggregate_groups(
        labeled,
        "anchor",
        ceil(F.sum("load") / tile_bytes).alias("blocks"),
        count_if(col("label") == col("anchor")).alias("class_size"),
    )
    cluster_size = when(col("label") == col("anchor"), col("class_size")).otherwise(0)
    return join_groups(labeled, anchor_stats, "anchor").select(
        "id",
        "load",
        "label",
        xxhash64("anchor", _hash_partition_id("blocks")).alias("block"),
        struct((-cluster_size).alias("smallness"), "label").alias("standing"),
    )


def _find_unresolved_members(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return members of multi-label buckets, with each bucket's minimum `standing` as `best`."""
    assigned_members = members.select("id", "bucket").join(
        broadcast_if_small(assignments), "id"
    )
    best_rank = F.min("standing").alias("best")
    is_mixed = F.min("label") < F.max("label")
    mixed_buckets = aggregate_groups(
        assigned_members,
        "bucket",
        best_rank,
        is_mixed.alias("is_mixed"),
        having="is_mixed",
    )
    return materialize(
        join_groups(assigned_members, mixed_buckets, "bucket").drop("size", "is_mixed")
    )


def _prune_large_buckets(
    unsettled: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of large buckets that provably cannot form a new link in that bucket."""
    outside_count = count_if(col("standing") > col("best")).alias("outside")
    large_buckets = aggregate_groups(
        unsettled, "bucket", outside_count, having=f"outside > {CROWD}"
    )
    if large_buckets.isEmpty():
        return unsettled
    members = materialize(
        join_groups(unsettled, large_buckets, "bucket").select("id", "label", "bucket")
    )
    unlinkable = find_unlinkable_members(members, texts, similarity)
    return materialize(unsettled.join(unlinkable, ["id", "bucket"], "left_anti"))


def _visits(unsettled: DataFrame) -> DataFrame:
    """Return the blocks each text must probe: those with a same-bucket text of lower `standing`."""
    blocks = unsettled.groupBy("bucket", "block").agg(
        F.min("standing").alias("best_there")
    )
    return (
        unsettled.filter("standing > best")
        .drop("block")
        .join(materialize(blocks), "bucket")
        .filter("standing > best_there")
        .select("block", "id", "label", "load")
        .distinct()
    )


def _build_tiles(
    build_side: DataFrame, probe_side: DataFrame, texts: DataFrame, tile_bytes: int
) -> DataFrame:
    """Return one row per tile: a block's build side and a tile-sized partition of its probe side."""
    partition_counts = aggregate_groups(
        probe_side, "block", ceil(F.sum("load") / tile_bytes).alias("parties")
    )
    all_partition_ids = explode(sequence(lit(0), col("parties") - 1))
    partitioned_sides = [
        join_groups(side, partition_counts, "block").select(
            "block",
            partition_id.alias("party"),
            lit(is_probe).alias("is_guest"),
            "id",
            "label",
        )
        for side, partition_id, is_probe in (
            (build_side, all_partition_ids, False),
            (probe_side, _hash_partition_id("parties"), True),
        )
    ]
    return (
        partitioned_sides[0]
        .union(partitioned_sides[1])
        .join(texts, "id")
        .groupBy("block", "party")
        .agg(collect_list(struct("is_guest", "id", "label", "text")).alias("seats"))
        .select("seats")
    )


def _hash_partition_id(partition_count_column: str) -> Column:
    return pmod(xxhash64("id"), col(partition_count_column))


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch["seats"]
        _, text_offsets = ragged.from_binary(tiles.flatten().field("text"))
        tile_offsets = text_offsets[
            ragged.lengths_to_offsets(tiles.value_lengths().to_numpy())
        ]
        for chunk in ragged.slices(tile_offsets, BATCH_BYTES):
            links = np.array(
                list(_find_spanning_links(tiles[chunk], similarity)), np.int64
            )
            yield pa.record_batch(list(links.reshape(-1, 2).T), ["source", "target"])


def _find_spanning_links(
    tiles: pa.Array, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield build-to-probe links, using union-find to skip labels already connected in the tile."""
    *metadata_columns, texts = tiles.flatten().flatten()
    is_probe, ids, labels = (
        column.to_numpy(zero_copy_only=False) for column in metadata_columns
    )
    tile_ids = ragged.segment_ids(
        ragged.lengths_to_offsets(tiles.value_lengths().to_numpy())
    )
    verifier = PairVerifier(texts, similarity)
    clusters = list(zip(tile_ids.tolist(), labels.tolist()))
    parents = {label: label for label in clusters}

    def find_root(label: tuple[int, int]) -> tuple[int, int]:
        while parents[label] != label:
            parents[label] = label = parents[parents[label]]
        return label

    build_rows = np.flatnonzero(~is_probe)
    probe_rows = np.flatnonzero(is_probe)
    build_starts, build_ends = np.searchsorted(
        tile_ids[build_rows], [tile_ids[probe_rows], tile_ids[probe_rows] + 1]
    )
    build_counts = build_ends - build_starts
    for chunk in ragged.slices(
        ragged.lengths_to_offsets(build_counts), MAX_TEXTS_PER_TILE**2
    ):
        left = build_rows[
            ragged.concat_ranges(build_starts[chunk], build_counts[chunk])
        ]
        right = np.repeat(probe_rows[chunk], build_counts[chunk])
        labels_differ = labels[left] != labels[right]
        for build_row, probe_row in verifier.plausible(
            left[labels_differ], right[labels_differ]
        ):
            build_root = find_root(clusters[build_row])
            probe_root = find_root(clusters[probe_row])
            if build_root != probe_root and verifier.is_link(build_row, probe_row):
                parents[probe_root] = build_root
                yield ids[build_row], ids[probe_row]

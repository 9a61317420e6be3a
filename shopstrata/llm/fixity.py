"""Audit replicas of a WARC collection with Merkle trees.

Each file has a tree over its byte offsets. The leaves are records, followed by ranges of 64 KiB,
1 MiB, 16 MiB and 256 MiB, each hashing its children in order, and finally the file's root. Range
boundaries are fixed, so the trees of two replicas stay aligned however either one has changed.

Each site builds and stores its own trees, so only the trees need to be transferred. An audit starts
at the roots and descends only into mismatched nodes, so its cost scales with the corruption.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from shopstrata.llm.tasks import broadcast_if_small
from shopstrata.llm.warc import digest_records
from shopstrata.sources import files
from shopstrata.sources.scratch import materialize

# A node at level n covers offsets that differ only in their lowest n bits.
RECORD, ROOT = 0, 63
LEVELS = (RECORD, 16, 20, 24, 28, ROOT)

_NODE_SCHEMA = "file string, node bigint, digest binary, length bigint, records bigint, url string, level int"


def write_merkle_trees(spark: SparkSession, archive: str, folder: str) -> DataFrame:
    """Write Merkle trees for all WARC files under `archive` to a new `folder` and return them."""
    leaves = digest_records(spark, archive).withColumnRenamed("offset", "node")
    levels = [materialize(leaves.withColumn("records", lit(1).cast("bigint")))]
    levels.append(materialize(_build_parent_nodes(levels[0], *LEVELS[:2])))
    # Each file has few enough 64 KiB nodes that one shuffle by file serves all higher levels.
    upper_nodes = levels[1].repartition("file")
    for level, parent_level in zip(LEVELS[1:], LEVELS[2:]):
        upper_nodes = _build_parent_nodes(upper_nodes, level, parent_level)
        levels.append(upper_nodes)
    level_dfs = [
        nodes.withColumn("level", lit(level)) for nodes, level in zip(levels, LEVELS)
    ]
    files.write_parquet(
        reduce(DataFrame.unionByName, level_dfs).drop("file_size"), folder, "level"
    )
    return read_merkle_trees(spark, folder)


def read_merkle_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Read stored trees: the digest, total length and record count per file, level and node."""
    return files.read_parquet(spark, _NODE_SCHEMA, folder)


def audit(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Compare a replica's trees (`found`) with trusted ones and return one `finding` per row.

    File-level findings are `intact`, `missing file`, `unexpected file`, or `resized` if only the
    stored size differs. In all other files, each mismatched record is `moved` if the same bytes
    exist at another offset (the lowest, if several), otherwise `altered` if a new record replaced
    it, `missing` or `unexpected`. Rows include the `file`, `url`, number of `records`, and the
    offset and length in each replica (null where absent). Two empty collections produce no rows.
    """
    all_nodes = expected.withColumn("is_found", lit(False)).unionByName(
        found.withColumn("is_found", lit(True))
    )
    roots = materialize(_align_tree_nodes(all_nodes.filter(col("level") == ROOT)))
    mismatches = roots.filter(col("expected.digest") != col("found.digest"))
    for parent_level, level in zip(LEVELS[::-1], LEVELS[-2::-1]):
        parents = broadcast_if_small(
            mismatches.select("file", col("node").alias("parent"))
        )
        nodes = all_nodes.filter(col("level") == level)
        nodes = nodes.withColumn("parent", shiftright("node", parent_level - level))
        aligned = _align_tree_nodes(
            nodes.join(parents, ["file", "parent"], "left_semi")
        )
        mismatches = materialize(aligned.filter("NOT expected.digest <=> found.digest"))

    whole_files = roots.join(mismatches.select("file").distinct(), "file", "left_anti")
    finding = (
        when(col("found").isNull(), "missing file")
        .when(col("expected").isNull(), "unexpected file")
        .when(col("expected.digest") == col("found.digest"), "intact")
        .otherwise("resized")
    )
    return _format_findings(whole_files, finding).union(
        _classify_record_mismatches(mismatches)
    )


def _build_parent_nodes(nodes: DataFrame, level: int, parent_level: int) -> DataFrame:
    children = sort_array(collect_list(struct("node", "digest")))
    serialized = transform(
        children, lambda child: concat_ws(":", child.node, F.hex(child.digest))
    )
    header = (
        [lit(parent_level), F.max("file_size")]
        if parent_level == ROOT
        else [lit(parent_level)]
    )
    return nodes.groupBy(
        "file", shiftright("node", parent_level - level).alias("node")
    ).agg(
        unhex(sha2(concat_ws(" ", *header, serialized), 256)).alias("digest"),
        F.sum("length").alias("length"),
        F.sum("records").alias("records"),
        F.max("file_size").alias("file_size"),
        lit(None).cast("string").alias("url"),
    )


def _align_tree_nodes(nodes: DataFrame) -> DataFrame:
    """Pivot to one row per file and node, with its `expected` and `found` entries as structs."""
    entry = struct(col("node").alias("offset"), "length", "records", "digest", "url")
    return nodes.groupBy("file", "node").agg(
        F.max(when(~col("is_found"), entry)).alias("expected"),
        F.max(when(col("is_found"), entry)).alias("found"),
    )


def _classify_record_mismatches(mismatches: DataFrame) -> DataFrame:
    """Classify mismatched records by joining on digest, then joining the remainder on offset."""
    expected, found = (
        mismatches.select("file", "node", side, f"{side}.digest").dropna()
        for side in ("expected", "found")
    )
    join_keys = ["file", "digest"]
    moved = expected.join(
        found.groupBy(join_keys).agg(F.min("found").alias("found")), join_keys
    )
    expected_only = expected.join(
        found.select(join_keys).distinct(), join_keys, "left_anti"
    )
    found_only = found.join(
        expected.select(join_keys).distinct(), join_keys, "left_anti"
    )
    finding = (
        when(col("found").isNull(), "missing")
        .when(col("expected").isNull(), "unexpected")
        .otherwise("altered")
    )
    unmatched = expected_only.join(found_only, ["file", "node"], "full")
    return _format_findings(moved, lit("moved")).union(
        _format_findings(unmatched, finding)
    )


def _format_findings(pairs: DataFrame, finding: Column) -> DataFrame:
    return pairs.select(
        "file",
        finding.alias("finding"),
        coalesce("expected.url", "found.url").alias("url"),
        coalesce("expected.records", "found.records").alias("records"),
        *(
            col(f"{side}.{field}").alias(f"{side}_{field}")
            for side in ("expected", "found")
            for field in ("offset", "length")
        ),
    )

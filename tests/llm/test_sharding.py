"""Tests for sharding by extendible hashing, checked against recursive bucket splitting."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lpad, xxhash64

from shopstrata.llm.sharding import assign_shards, build_directory, write_shards
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted,
    with_conflicting_columns,
)

TEXTS = ["x" * (n * 37 % 90) for n in range(300)] + ["y" * 700] * 12 + ["z" * 5000]


def expected_shards(rows: list[tuple], limit: int, prefix: str = "") -> dict[int, str]:
    """Map each doc_id to its expected shard, given (doc_id, hash bits, size) rows."""
    rows = [row for row in rows if row[1].startswith(prefix)]
    if len(rows) < 2 or sum(size for _, _, size in rows) <= limit:
        return {doc_id: f"h{prefix}" for doc_id, _, _ in rows}
    left, right = (expected_shards(rows, limit, prefix + bit) for bit in "01")
    return left | right


def test_only_oversized_buckets_split_and_new_data_preserves_shard_prefixes(spark):
    docs = with_conflicting_columns(
        documents(spark, TEXTS), "shard", "slot", "hash", "bucket"
    )
    hash_bits = lpad(F.bin(xxhash64(col("doc_id").cast("string"))), 64, "0")
    rows = docs.select("doc_id", hash_bits, length("text") + 1).collect()
    directory = build_directory(docs, limit=1000)
    shards = collect_sorted(assign_shards(docs, directory), "shard")
    assert dict(enumerate(shards)) == expected_shards(rows, 1000)
    assert len(directory.levels) > 1
    assert {row.shard: row.rows for row in directory.buckets().collect()} == Counter(
        shards
    )

    subset_df = documents(spark, TEXTS[:100])
    subset_shards = collect_sorted(
        assign_shards(subset_df, build_directory(subset_df, limit=1000)), "shard"
    )
    assert all(
        full_shard.startswith(prefix)
        for prefix, full_shard in zip(subset_shards, shards)
    )


def test_write_shards_preserves_rows_and_respects_limit_with_hot_and_null_keys(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + TEXTS[:100]),
        *[(5, "hot row")] * 400,
        *[(None, None)] * 900,
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "row", "part", "page"
    )
    written_rows = write_shards(docs, str(tmp_path / "shards"), limit=800).collect()
    assert Counter(row[:2] for row in written_rows) == Counter(rows)
    shard_bytes = Counter()
    row_counts = Counter(row.shard for row in written_rows)
    for row in written_rows:
        shard_bytes[row.shard] += len((row.text or "").encode()) + 1
    assert all(
        size <= 800 or row_counts[shard] == 1 for shard, size in shard_bytes.items()
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(shard_bytes)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).collect() == []


def test_uniform_rows_are_written_with_one_task_per_shard(spark, tmp_path):
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('a', 9) AS text")
    write_shards(docs, str(tmp_path / "shards"), limit=1300)
    task_ids = [
        file.name.split("-")[1] for file in tmp_path.glob("shards/shard=*/part-*")
    ]
    assert len(set(task_ids)) == len(task_ids) > 32

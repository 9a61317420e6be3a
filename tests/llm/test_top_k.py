"""Tests for threshold-based top-k search, checked against brute-force scoring of all pairs."""

import math
import random

import pytest
from pyspark.sql.functions import col

from shopstrata.llm import top_k
from shopstrata.llm.top_k import quantize, find_top_k_matches
from tests.llm.samples import make_df, collect_sorted, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    matches = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        matches += [
            (query_id, n + 1, vec_id, -neg_score)
            for n, (neg_score, vec_id) in enumerate(scored[:k])
        ]
    return sorted(matches)


def search(
    spark, queries: list[tuple], candidates: list[tuple], **options
) -> list[tuple]:
    input_dfs = (
        with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA), "score")
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, find_top_k_matches(*input_dfs, **options).collect()))


@pytest.mark.parametrize(("slices", "block_bytes"), [(1, 10**6), (2, 10**6), (3, 600)])
def test_matches_brute_force_with_ties_duplicates_and_mixed_dimensions(
    spark, monkeypatch, slices, block_bytes
):
    monkeypatch.setattr(top_k, "_SCORES_AT_ONCE", 2000)
    rng = random.Random(slices)
    rows = [
        (n, rng.choices(range(-4, 4), k=rng.choice([7, 7, 7, 3, 0])))
        for n in range(600)
    ]
    rows += [(n, [3] * 7) for n in range(-300, 0)] + [
        (1000, [1] * 5000),
        rows[1],
        rows[1],
    ]
    queries = rows[:900:50]
    invalid_rows = [(None, [9] * 7), (2000, None), (2001, [9, None])]
    options = {"slices": slices, "block_bytes": block_bytes}
    actual = search(spark, queries * 2 + invalid_rows, rows + invalid_rows, **options)
    assert actual == brute_force(queries, rows, 10)


def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(spark):
    rows = [
        (0, [2**30 + 1, 1]),
        (1, [2**30 + 1, 0]),
        (2, [2**30 + 1, 1]),
        (3, [-(2**30), 5]),
    ]
    assert search(spark, rows[:1], rows) == brute_force(rows[:1], rows, 10)


def test_scores_saturate_on_int64_overflow(spark):
    rows = [(0, [2**62] * 2), (1, [2**62] * 2), (2, [-(2**62)] * 2)]
    assert search(spark, rows[:1], rows) == [(0, 1, 1, 2**62), (0, 2, 2, -(2**62))]


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert search(spark, [], [(1, [1])]) == search(spark, [(1, [1])], []) == []


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], [1e30], None, [1.0, None], [math.nan], [-math.inf]]
    df = make_df(spark, list(enumerate(vectors)), "doc_id bigint, raw array<float>")
    actual = collect_sorted(df.withColumn("vector", quantize(col("raw"))), "vector")
    assert actual == [[512, -1], [], [2**63 - 1], None, None, None, None]

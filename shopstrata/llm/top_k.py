"""Exact top-k search by inner product, with the three-phase uniform threshold (Cao and Wang, 2004).

Vector dimensions are split into m slices. A query has one list of partial scores per slice, and a
candidate's score is the sum of its partial scores.

1. Each task reports the top entries of each of its lists. The k-th highest score among those is
   the cutoff, a lower bound on the true k-th highest score.
2. The cutoff is broadcast. A candidate that meets it must have a partial score of at least
   cutoff / m, so tasks collect only those and prune candidates whose upper bound is below the cutoff.
3. The remaining candidates are scored exactly, and the top k are ranked.

Candidates are never shuffled: each task holds all slices of its candidates and emits at most k rows
per query. Queries are broadcast in blocks of bounded size, with two candidate scans per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from shopstrata.llm import ragged
from shopstrata.llm.tasks import map_partitions, share
from shopstrata.sources import files
from shopstrata.sources.scratch import scratch_folder, staged

BLOCK_BYTES = 32 * 2**20

_MATCH_SCHEMA = "query int, vec_id bigint, score bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_SCORES_AT_ONCE = 2**21
_SCORE_LIMIT = 2**62


@dataclass(frozen=True)
class _Cutoffs:
    """Per-query lower bounds: the score and id of a match that at least k matches equal or outrank."""

    scores: np.ndarray
    ids: np.ndarray


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component x to the integer floor(scale * x), so that all scores are exact.

    A vector with a null or non-finite component becomes null. Components saturate at 64 bits.
    """
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    slices: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top `k` candidates per query as query_id, rank (1-based), vec_id and score.

    Both inputs have a `vec_id` and an integer `vector`; other columns are ignored. Rows with a
    null id, vector or component are dropped, and a query never matches a candidate with the same
    id. Ties go to the smaller id. Shorter vectors are zero-padded. Queries are deduplicated by id,
    keeping the greatest vector, but duplicate candidate rows are ranked separately. Scores are
    exact up to a magnitude of 2**62 / `slices` per slice, at which they saturate.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be at least 1.")
    spark = candidates.sparkSession
    candidates = _filter_valid_vectors(candidates)
    output_dir = scratch_folder(spark, "matches")
    with staged(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    ) as unique_queries:
        query_count, max_length = unique_queries.agg(
            count("*"), F.max(size("vector"))
        ).first()
        num_blocks = ceil(8 * query_count * (1 + (max_length or 0)) / block_bytes)
        output_paths = []
        for block in range(num_blocks):
            query_block = unique_queries.filter(
                pmod(xxhash64("vec_id"), lit(num_blocks)) == block
            ).toArrow()
            if query_block.num_rows:
                ids, vectors = (column.combine_chunks() for column in query_block)
                queries_bc = share(
                    spark, (ids.to_numpy(), _slice_vectors(vectors, slices, max_length))
                )
                output_paths.append(f"{output_dir}/{block}")
                _search_block(queries_bc, candidates, k, output_paths[-1])
                queries_bc.destroy()
    return files.read_parquet(spark, _RESULT_SCHEMA, *output_paths)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed_df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _search_block(
    queries_bc: Broadcast, candidates: DataFrame, k: int, output_path: str
) -> None:
    spark = candidates.sparkSession
    query_ids = queries_bc.value[0]
    initial_top_k = _rank_top_k(
        _find_partition_top_k(
            candidates, queries_bc, k, lambda scores, _: _select_top_entries(scores, k)
        ),
        k,
    )
    kth_matches = initial_top_k.filter(col("rank") == k).toArrow()
    cutoffs = _Cutoffs(
        np.full(len(query_ids), -_SCORE_LIMIT - 1), np.zeros_like(query_ids)
    )
    cutoffs.scores[kth_matches["query"].to_numpy()] = kth_matches["score"].to_numpy()
    cutoffs.ids[kth_matches["query"].to_numpy()] = kth_matches["vec_id"].to_numpy()

    cutoffs_bc = share(spark, cutoffs)
    matches = _find_partition_top_k(
        candidates,
        queries_bc,
        k,
        lambda scores, ids: _select_by_cutoff(scores, ids, cutoffs_bc.value),
    )
    query_id_lookup = spark.createDataFrame(
        pa.table({"query": np.arange(len(query_ids)), "query_id": query_ids})
    )
    top_k = _rank_top_k(matches, k).join(broadcast(query_id_lookup), "query")
    files.write_parquet(
        top_k.select("query_id", "rank", "vec_id", "score"), output_path
    )
    cutoffs_bc.destroy()


def _select_top_entries(
    partial_scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate indices of each list's top k + 1 entries; one may be a self-match."""
    num_excluded = max(partial_scores.shape[2] - k - 1, 0)
    is_top = np.zeros(partial_scores.shape[1:], bool)
    for slice_scores in partial_scores:
        np.put_along_axis(
            is_top,
            np.argpartition(slice_scores, num_excluded)[:, num_excluded:],
            True,
            axis=1,
        )
    return np.nonzero(is_top)


def _select_by_cutoff(
    partial_scores: np.ndarray, ids: np.ndarray, cutoffs: _Cutoffs
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate indices of the pairs whose scores meet the cutoff."""
    threshold = -(-cutoffs.scores // len(partial_scores))
    query_idx, row_idx = np.nonzero((partial_scores >= threshold[:, None]).any(axis=0))
    entries = partial_scores[:, query_idx, row_idx]
    # An uncollected entry is below the threshold and no higher than its list's maximum.
    entry_bound = np.minimum(threshold - 1, partial_scores.max(axis=2))[:, query_idx]
    upper_bound = np.where(entries >= threshold[query_idx], entries, entry_bound).sum(
        axis=0
    )
    may_qualify = upper_bound >= cutoffs.scores[query_idx]

    query_idx = query_idx[may_qualify]
    row_idx = row_idx[may_qualify]
    score = entries[:, may_qualify].sum(axis=0)
    cutoff = cutoffs.scores[query_idx]
    meets_cutoff = (score > cutoff) | (
        (score == cutoff) & (ids[row_idx] <= cutoffs.ids[query_idx])
    )
    return query_idx[meets_cutoff], row_idx[meets_cutoff]


def _find_partition_top_k(
    candidates: DataFrame, queries_bc: Broadcast, k: int, selector: Callable
) -> DataFrame:
    """Return the top k per partition and query, among the candidates chosen by `selector`."""

    def search_partition(batches: Iterator[list[pa.Array]]) -> Iterator[np.ndarray]:
        query_ids, query_slices = queries_bc.value
        slices, query_count, width = query_slices.shape
        chunk_size = max(1, _SCORES_AT_ONCE // (slices * max(query_count, width)))
        match_buffer = [np.empty((3, 0), np.int64)]
        for batch_ids, vectors in batches:
            for start in range(0, len(batch_ids), chunk_size):
                ids = batch_ids[start : start + chunk_size].to_numpy()
                candidate_slices = _slice_vectors(
                    vectors[start : start + chunk_size], slices, slices * width
                )
                partial_scores = _compute_partial_scores(query_slices, candidate_slices)
                query_idx, row_idx = selector(partial_scores, ids)
                matches = np.stack(
                    [
                        query_idx,
                        ids[row_idx],
                        partial_scores[:, query_idx, row_idx].sum(axis=0),
                    ]
                )
                match_buffer.append(matches[:, query_ids[query_idx] != ids[row_idx]])
                if sum(chunk.shape[1] for chunk in match_buffer) > 8 * k * query_count:
                    match_buffer = [_select_top_k(np.hstack(match_buffer), k)]
        yield _select_top_k(np.hstack(match_buffer), k)

    return map_partitions(candidates, _MATCH_SCHEMA, search_partition)


def _select_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    query_idx, vec_id, score = matches
    sorted_matches = matches[:, np.lexsort((vec_id, -score, query_idx))]
    return sorted_matches[:, ragged.concat_ranges(0, np.bincount(query_idx)) < k]


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _slice_vectors(vectors: pa.Array, slices: int, length: int) -> np.ndarray:
    """Split the first `length` components into one matrix per slice, with one row per vector."""
    width = max(1, ceil(length / slices))
    vector_lengths = vectors.value_lengths().to_numpy()
    row_idx = np.repeat(np.arange(len(vectors)), vector_lengths)
    col_idx = ragged.concat_ranges(0, vector_lengths)
    matrix = np.zeros((len(vectors), slices * width), np.int64)
    in_bounds = col_idx < slices * width
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix.reshape(len(vectors), slices, width).transpose(1, 0, 2)


def _compute_partial_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products per slice, query and candidate, using doubles when lossless."""
    left = queries.astype(float)
    right = candidates.astype(float)
    if np.abs(left).max() * np.abs(right).max() * left.shape[2] < 2**52:
        return (left @ right.transpose(0, 2, 1)).astype(np.int64)
    limit = _SCORE_LIMIT // len(queries)
    products = queries.astype(object) @ candidates.astype(object).transpose(0, 2, 1)
    return np.clip(products, -limit, limit).astype(np.int64)

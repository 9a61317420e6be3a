"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shopstrata.llm import bpe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(" \n\t\x1c\x85\u00a0'slaeé1日.=\U0001f600", max_size=80), min_size=1
    )
)
def test_token_ids_match_tiktoken(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


@pytest.mark.parametrize("few_trees", [0, 16, 10**6])
def test_batched_and_per_tree_merges_match_tiktoken(
    encoder, library, monkeypatch, few_trees
):
    monkeypatch.setattr(bpe, "_FEW_TREES", few_trees)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaeeinrstß日", k=rng.randint(1, 200))) for _ in range(400)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


@pytest.mark.parametrize("signs", ["a", "=-", " ", "acgt", "日本語中文"])
def test_very_long_chunk_matches_tiktoken(encoder, library, signs):
    text = "".join(random.Random(0).choices(signs, k=20_000))
    assert encoder.encode(pa.array([text])).to_pylist() == [
        library.encode_ordinary(text)
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, library):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    )
    actual = collect_sorted(
        bpe.decode(bpe.encode(docs, ranks), ranks), "token_ids", "decoded"
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert actual == [(library.encode_ordinary(text), text.encode()) for text in texts]
    assert (
        collect_sorted(bpe.encode_and_decode(docs, ranks), "token_ids", "decoded")
        == actual
    )
    verified = collect_sorted(
        bpe.encode_verified(docs, ranks), "token_ids", "round_trips"
    )
    assert verified == [(ids, True) for ids, _ in actual]


def test_tied_pairs_merge_leftmost_first_and_in_vocabulary_chunks_skip_merging():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    encoded = bpe.Encoder(ranks).encode(pa.array(["aaa", "xyz", "xyzx"]))
    assert encoded.to_pylist() == [[256, 97], [257], [120, 121, 122, 120]]


def test_minimum_trees_reflect_point_updates():
    trees = bpe.MinimumTrees(np.array([5, 3, 3, 9, 7, 7, 8, 1]), height=2)
    tree_ids = np.arange(2)
    assert np.array_equal(trees.leftmost_minimum(tree_ids), [[3, 1], [1, 7]])
    trees.update(np.array([1, 7]), np.array([6, 9]))
    assert np.array_equal(trees.leftmost_minimum(tree_ids), [[3, 7], [2, 4]])
    trees.update_one(4, 8)
    assert [next(trees.minima(tree_id)) for tree_id in range(2)] == [(3, 2), (7, 5)]


def test_unknown_ids_decode_to_null_and_null_array_to_empty_bytes(spark, ranks):
    id_lists = [[ranks[b"a"]], None, [], [ranks[b"a"], 10**10], [-1], [None]]
    df = make_df(
        spark, list(enumerate(id_lists)), "doc_id bigint, token_ids array<bigint>"
    )
    assert collect_sorted(bpe.decode(df, ranks), "decoded") == [
        b"a",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_invalid_utf8_becomes_replacement_character(spark, ranks):
    invalid_df = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(invalid_df, ranks), ranks).first().decoded
        == "a\ufffd".encode()
    )
    assert not bpe.encode_verified(invalid_df, ranks).first().round_trips


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []

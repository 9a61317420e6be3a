"""Tests for the helpers shared by all operators."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shopstrata.llm import tasks
from shopstrata.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    split_words,
)
from tests.llm.samples import documents, collect_sorted, with_conflicting_columns

WORD_PATTERNS = {
    WHITESPACE_TRANSLATION: rb"[^\x20\x09-\x0D]+",
    PUNCTUATION_TRANSLATION: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@given(st.lists(st.none() | st.text()), st.sampled_from(list(WORD_PATTERNS)))
def test_split_words_matches_reference_regex(texts, table):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], table)
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        re.findall(WORD_PATTERNS[table], (t or "").encode().lower()) for t in texts
    ]


def test_long_words_are_split_without_losing_bytes():
    words = split_words(
        pa.array(["abcdefg hi", "jkl"]), WHITESPACE_TRANSLATION, longest=3
    )
    assert words.values.to_pylist() == [b"abc", b"def", b"g", b"hi", b"jkl"]
    assert words.counts.tolist() == [4, 1]


def test_udf_batches_respect_byte_limit_and_isolate_oversized_rows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "BATCH_BYTES", 10)
    docs = documents(spark, ["abcd"] * 3 + ["x" * 30, None]).coalesce(1)
    batch_sizes_df = tasks.add_columns(
        docs, "n int", lambda batch: [[len(batch)] * len(batch)], col("text")
    )
    assert collect_sorted(batch_sizes_df, "n") == [2, 2, 1, 1, 1]


def test_filter_on_added_columns_does_not_evaluate_udf_twice(spark):
    docs = with_conflicting_columns(documents(spark, ["a"]), "N")
    filtered_df = tasks.add_columns(
        docs, "n int", lambda batch: [[1] * len(batch)], col("text")
    ).filter("n > 0")
    assert filtered_df.columns == ["doc_id", "text", "odd.name", "n"]
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_SHARED_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        tasks.share(spark, bytes(200))

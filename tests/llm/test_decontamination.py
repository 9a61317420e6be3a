"""Tests for benchmark overlap detection, checked against a brute-force scan."""

import random
import re

import pytest

from shopstrata.llm import groups
from shopstrata.llm.decontamination import BLOCK_BYTES, decontaminate, find_overlaps
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(ngram_size, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words) if item else 0):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 90])
def test_overlaps_match_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    rng = random.Random(0)

    def make_random_text(max_words: int) -> str:
        return "".join(
            rng.choices(["a ", "B, ", "c\n", "é-", "7 "], k=rng.randint(2, max_words))
        )

    items = [(n, make_random_text(7)) for n in range(5, 17)]
    items += [
        items[0],
        (5, "the same"),
        (None, "twice"),
        (1, None),
        (2, "..."),
        (3, items[1][1]),
    ]
    texts = EDGE_CASE_TEXTS + [make_random_text(40) for _ in range(80)]
    docs = with_conflicting_columns(
        documents(spark, texts), "n_hit", "spans", "item_id"
    )
    overlaps_df = find_overlaps(
        docs, make_df(spark, items, ITEMS_SCHEMA), 4, block_bytes=block_bytes
    )
    columns = ("n_words", "n_hit", "item_ids", "contaminated")
    assert collect_sorted(overlaps_df, *columns) == [
        brute_force(text, items, 4) for text in texts
    ]


def test_large_duplicate_groups_keep_overlaps_from_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_SALT", 5)
    items = [(n, generate_text(n, 13, "south")) for n in range(3)]
    texts = [f"{items[0][1]} {items[2][1]}", "clean", None] * 30 + [items[1][1]]
    docs = with_conflicting_columns(documents(spark, texts), "size", "salt")
    overlaps_df = find_overlaps(
        docs, make_df(spark, items, ITEMS_SCHEMA), block_bytes=200
    )
    columns = ("n_words", "n_hit", "item_ids", "contaminated")
    assert collect_sorted(overlaps_df, *columns) == [
        brute_force(text, items, 13) for text in texts
    ]


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["one two", "three four"]).coalesce(1)
    overlaps_df = find_overlaps(docs, make_df(spark, [(1, "two three")], ITEMS_SCHEMA))
    assert collect_sorted(overlaps_df, "n_hit") == [0, 0]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = generate_text(1, 13, "south")
    texts = [
        f"{generate_text(2, 247)} {passage}",
        f"{generate_text(2, 248)} {passage}",
        None,
        "",
        "clean",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "contaminated")
    clean_df = decontaminate(docs, make_df(spark, [(1, passage)], ITEMS_SCHEMA))
    assert clean_df.collect() == docs.collect()[1:]


def test_cut_spans_removes_matching_text_instead_of_dropping_documents(spark):
    texts = ["Für uns: The Secret, answer! Und the secret answer", "the secret", None]
    items_df = make_df(spark, [(1, "the secret answer")], ITEMS_SCHEMA)
    clean_df = decontaminate(
        documents(spark, texts), items_df, one_word_in=None, cut_spans=True
    )
    assert collect_sorted(clean_df, "text") == ["Für uns: ! Und ", "the secret", None]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    overlaps_df = find_overlaps(
        documents(spark, ["two words"]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted(
        overlaps_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]
    assert (
        find_overlaps(
            documents(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )

"""Tests for SetSketch guarantees, and for near-duplicate groups against an all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from shopstrata.llm import near_duplicates, ragged, set_sketch, tasks
from shopstrata.llm.crowds import find_unlinkable_members
from shopstrata.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from shopstrata.llm.shingles import SimilarityConfig
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)


def build_sketches(*sets: range) -> np.ndarray:
    elements = set_sketch.mix64(np.fromiter(itertools.chain(*sets), np.uint64))
    return set_sketch.sketch_sets(
        elements, ragged.lengths_to_offsets([len(members) for members in sets])
    )


def brute_force(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    groups = list(range(len(texts)))
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [(len(shingle_sets[n]), group, group == n) for n, group in enumerate(groups)]


def test_merged_sketches_equal_sketch_of_union():
    first, second, union, empty = build_sketches(
        range(900), range(600, 5000), range(5000), range(0)
    )
    assert np.array_equal(set_sketch.merge(np.stack([first, second, empty])), union)
    assert not empty.any()


@pytest.mark.parametrize(("size", "shift"), [(10, 1), (1000, 100), (1000, 600)])
def test_register_match_rate_and_estimates_approximate_jaccard_similarity(size, shift):
    starts = range(0, 10**6, 5000)
    sizes = np.full(200, size)
    left = build_sketches(*(range(start, start + size) for start in starts))
    right = build_sketches(
        *(range(start + shift, start + shift + size) for start in starts)
    )
    similarity = (size - shift) / (size + shift)
    estimate = set_sketch.JointEstimate(left, right, sizes, sizes)
    assert (left == right).mean() == pytest.approx(similarity, abs=0.01)
    assert estimate.likeliest().mean() == pytest.approx(similarity, abs=0.01)
    assert estimate.may_reach(similarity, 1e-5).all()
    assert not estimate.may_reach(0.99, 1e-5).any()


@pytest.mark.parametrize("crowd", [3, near_duplicates.CROWD])
def test_groups_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(tasks, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("shopstrata.llm.groups.ROWS_PER_SALT", 10)
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    rng = random.Random(0)
    base_words = generate_text(1, 120).split()

    def make_variant(n_edits: int) -> str:
        positions = rng.sample(range(0, 120, 8), n_edits)
        return " ".join(
            "x" if i in positions else word for i, word in enumerate(base_words)
        )

    # Cover many pairs near the threshold, a transitive chain with disjoint ends, and exact duplicates.
    variants = [make_variant(rng.randint(1, 9)) for _ in range(150)]
    chain = [
        " ".join(generate_text(2, 400).split()[i : i + 100]) for i in range(0, 300, 6)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *chain,
        f"{EDGE_CASE_TEXTS[-1]} more",
        "A b",
        "a\nB",
        "a",
        "",
        None,
    ]
    texts += [generate_text(3, 30)] * 100
    rng.shuffle(texts)
    docs = with_conflicting_columns(documents(spark, texts), "id", "kept", "bucket")
    groups_df = find_duplicate_groups(
        docs, SimilarityConfig(3, 0.85), tile_bytes=20_000
    )
    assert collect_sorted(
        groups_df, "n_shingles", "component_id", "kept"
    ) == brute_force(texts, 3, 85)


def test_templated_pages_are_grouped_without_all_pairs_comparison(spark, monkeypatch):
    pages = [
        f"{generate_text(0, 100)} {generate_text(n, 14 + n % 10)}"
        for n in range(1, 800)
    ]
    texts = [*pages, *(f"{page} more" for page in pages[:20])]
    captured_dfs = []
    original_visits = near_duplicates._visits

    def spy_visits(unresolved_df):
        captured_dfs.append(original_visits(unresolved_df))
        return captured_dfs[-1]

    monkeypatch.setattr(near_duplicates, "CROWD", 0)
    monkeypatch.setattr(near_duplicates, "_visits", spy_visits)
    groups_df = find_duplicate_groups(
        documents(spark, texts), SimilarityConfig(3, 0.85)
    )
    assert collect_sorted(
        groups_df, "n_shingles", "component_id", "kept"
    ) == brute_force(texts, 3, 85)
    assert captured_dfs[0].select("id").distinct().count() <= 40


def test_member_is_pruned_only_if_none_of_its_texts_can_reach_threshold(spark):
    texts = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h own1 own2"),
        (3, "a b c d e f g h own3 own4 own5"),
        (4, "a b c d e f g own6"),
        *[(5, "own7 own8"), (5, "a b c d e f g"), (5, "")],
        *[(6, "k l m n"), (7, "k l m n")],
    ]
    # Texts 6 and 7 are already in the same component. Text 2 is exactly at the threshold, and
    # text 4 could only match a text with fewer words than any in bucket 0.
    members = [(n, n, 0) for n in range(1, 5)] + [
        (n, min(n, 6), 1) for n in range(4, 8)
    ]
    unlinkable_df = find_unlinkable_members(
        make_df(spark, members, "id bigint, label bigint, bucket bigint"),
        make_df(spark, texts, "id bigint, text string"),
        SimilarityConfig(1, 0.8),
    )
    assert sorted(map(tuple, unlinkable_df.collect())) == [
        (3, 0),
        (4, 0),
        (6, 1),
        (7, 1),
    ]


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    words = generate_text(4, 104).split()
    rows = [
        (7, " ".join(words)),
        (3, " ".join(words[:84])),
        (9, " ".join(words[21:])),
        *[(5, "a repeated row")] * 3,
        (6, "short"),
        (6, "the longer of two"),
        *[(None, " ".join(words))] * 2,
        (10, None),
        (11, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "kept", "listed", "count"
    )
    deduplicated_df = drop_near_duplicates(docs)
    # Document 3 shares exactly 80 of document 7's 100 shingles, while document 9 shares only 79.
    expected = [rows[i] for i in (1, 2, 3, 7, 8, 9, 10, 11)]
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []

"""Tests for language ID: segmentation probabilities against brute force, and held-out predictions."""

import numpy as np
import pyarrow as pa
import pytest

from shopstrata.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from shopstrata.llm.segmentations import PieceTrie
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
PIECES = [b"a", b"b", b"ab", b"ba", b"aab", b"abab"]


def segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
        for rest in segmentations(word[len(piece) :])
    ]


@pytest.fixture(scope="module")
def model(spark, ranks):
    rows = [
        (n, generate_text(n, 40, language), language)
        for n, language in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (None, "Skorvik", "north"),
        (90, None, "ghost"),
        (91, "123", "ghost"),
        (92, "a", None),
    ]
    labelled_df = with_conflicting_columns(
        make_df(spark, rows + rows[:3], LABELLED_SCHEMA), "count", "word", "language"
    )
    return fit_language_model(labelled_df, ranks, docs_per_language=15)


def test_forward_algorithm_sums_over_all_segmentations():
    words = [b"a", b"abab", b"aababab", b"bbb"]
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), size=2).T
    lattice = PieceTrie(PIECES).lattice(pa.array(words))
    likelihoods = [
        sum(probs[path].prod(axis=0) for path in segmentations(word)) for word in words
    ]
    assert np.allclose(lattice.log_likelihoods(np.log(probs)), np.log(likelihoods))


def test_expected_piece_counts_match_weighted_average_over_segmentations():
    probs = np.array([0.3, 0.2, 0.2, 0.1, 0.1, 0.1])
    paths = segmentations(b"aababab")
    piece_counts = [np.bincount(path, minlength=len(PIECES)) for path in paths]
    expected = np.average(
        piece_counts, axis=0, weights=[probs[path].prod() for path in paths]
    )
    lattice = PieceTrie(PIECES).lattice(pa.array([b"aababab"]))
    posteriors = lattice.edge_posteriors(np.log(probs)[lattice.piece])
    assert np.allclose(np.bincount(lattice.piece, posteriors), expected)


def test_identifies_held_out_texts_case_insensitively(spark, model):
    languages = [*SYLLABLES] * 10
    texts = [
        generate_text(500 + n, 4, language) for n, language in enumerate(languages)
    ]
    predictions_df = identify_languages(
        documents(spark, texts + [t.upper() for t in texts]), model
    )
    assert collect_sorted(predictions_df, "lang_pred") == languages * 2
    assert model.languages == sorted(SYLLABLES)


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 3000, 'north')} {generate_text(2, 20_000, 'south')}"
    assert collect_sorted(
        identify_languages(documents(spark, [text]), model), "lang_pred"
    ) == ["south"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "lang_pred", "score"
    )
    predictions = collect_sorted(identify_languages(docs, model), "lang_pred", "score")
    assert predictions[:4] == [("und", 0.0)] * 4
    assert all(
        language in SYLLABLES and 1 / 3 <= score <= 1
        for language, score in predictions[4:]
    )
    assert predictions[5] == predictions[6]


def test_filter_keeps_rows_in_selected_languages_unchanged(spark, model):
    texts = [generate_text(1, 9, "north"), generate_text(2, 9, "south"), None, "42"]
    docs = with_conflicting_columns(documents(spark, texts), "score")
    assert filter_by_language(docs, model).collect() == docs.collect()[:2]
    assert collect_sorted(filter_by_language(docs, model, ["south"]), "text") == [
        texts[1]
    ]


def test_language_ties_break_alphabetically(spark, ranks):
    tied_model = fit_language_model(
        make_df(spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA), ranks
    )
    predictions = collect_sorted(
        identify_languages(documents(spark, ["same"]), tied_model), "lang_pred", "score"
    )
    assert predictions == [("a", 0.5)]


def test_handles_empty_training_set_and_empty_input(spark, ranks, model):
    empty_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA), ranks)
    docs = documents(spark, ["word", "1"])
    assert collect_sorted(identify_languages(docs, empty_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_sorted(filter_by_language(docs, empty_model), "text") == ["word"]
    assert identify_languages(documents(spark, []), model).collect() == []

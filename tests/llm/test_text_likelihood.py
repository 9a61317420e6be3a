"""Tests for HMM recursions against path enumeration, and corpus scores against unigram counts."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from shopstrata.llm import ragged
from shopstrata.llm.hidden_markov import HiddenMarkovModel
from shopstrata.llm.text_likelihood import (
    END_SYMBOL,
    TextModelConfig,
    fit_text_model,
    score_texts,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_df,
    collect_sorted,
    generate_text,
    table,
    with_conflicting_columns,
)

# Keep the broadcast vocabulary small so that most word counts must come from the join.
SMALL_SETTINGS = TextModelConfig(
    states=4, iterations=5, own_symbols=40, shared_words=150
)
TRAINING_TEXTS = [
    generate_text(n, 300, language) for n, language in enumerate([*SYLLABLES] * 20)
] + [None, ""]
SEQUENCES = [[0, 2, 1, 1], [2], [1, 0, 0, 2, 2], [0, 1]]
HMM = HiddenMarkovModel.random(
    np.array([3.0, 2.0, 1.0]), states=3, seed=1, persistence=0.5
)
FLAT_SEQUENCES = np.concatenate(SEQUENCES), ragged.lengths_to_offsets(
    [len(symbols) for symbols in SEQUENCES]
)


def path_probabilities(
    hmm: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: hmm.initial[path[0]]
        * math.prod(
            hmm.transitions[transition] for transition in itertools.pairwise(path)
        )
        * hmm.emissions[symbols, path].prod()
        for path in itertools.product(range(len(hmm.initial)), repeat=len(symbols))
    }


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def model(spark):
    return fit_text_model(
        with_conflicting_columns(documents(spark, TRAINING_TEXTS), "word", "uses"),
        SMALL_SETTINGS,
    )


def test_likelihood_sums_over_all_state_paths():
    likelihoods = [
        sum(path_probabilities(HMM, symbols).values()) for symbols in SEQUENCES
    ]
    assert np.allclose(HMM.log_likelihoods(*FLAT_SEQUENCES), np.log(likelihoods))


def test_expected_counts_match_weighted_sum_over_state_paths():
    expected = np.zeros((1 + 3 + 3, 3))
    for symbols in SEQUENCES:
        probs = path_probabilities(HMM, symbols)
        for path, prob in probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(expected, (row_indices, path * 2), prob / sum(probs.values()))
    assert np.allclose(HMM.expected_counts(*FLAT_SEQUENCES), expected)


def test_counts_and_base_scores_are_exact_for_edge_case_texts(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    texts = EDGE_CASE_TEXTS + TRAINING_TEXTS[:3]
    docs = with_conflicting_columns(
        documents(spark, texts), "id", "row", "words", "score"
    )
    actual = collect_sorted(
        score_texts(docs, model), "n_tokens", "n_known", "base_score", "score"
    )
    assert model.tokens == counts.total()
    for text, (n_tokens, n_known, base_score, score) in zip(texts, actual, strict=True):
        token_counts = [counts[token] for token in tokens(text)]
        assert (n_tokens, n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        )
        assert -math.inf < score < 0


def test_score_is_log_product_of_symbol_and_word_probabilities(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text)[:-1])
    words = [counts.most_common()[0][0], counts.most_common()[-1][0], b"unseen"]
    symbols, _ = model.frequent.look_up(
        table([(w,) for w in words], "w binary")["w"].chunk(0)
    )
    conditional_prob = math.prod(
        (counts[w] + 1) / model.masses[s] for w, s in zip(words, symbols)
    )
    likelihood = conditional_prob * sum(
        path_probabilities(model.chain, [*symbols, END_SYMBOL]).values()
    )
    scored_df = score_texts(documents(spark, [b" ".join(words).decode()]), model)
    assert scored_df.first().score == pytest.approx(math.log10(likelihood))


def test_held_out_text_outscores_unigram_baseline_and_interleaved_text(spark, model):
    north = generate_text(900, 100, "north").split()
    south = generate_text(901, 100, "south").split()
    texts = [" ".join(north + south), " ".join(itertools.chain(*zip(north, south)))]
    ordered, interleaved = collect_sorted(
        score_texts(documents(spark, texts), model), "score", "base_score"
    )
    assert ordered[1] == pytest.approx(interleaved[1])
    assert ordered[0] > ordered[1] + 10 and ordered[0] > interleaved[0] + 10


def test_preserves_rows_with_null_and_duplicate_ids(spark, model):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d e f")]
    scored = score_texts(
        make_df(spark, rows, "doc_id bigint, text string"), model
    ).collect()
    assert Counter(row[:3] for row in scored) == {
        (1, 3, 1): 2,
        (1, 2, 1): 1,
        (None, 4, 1): 1,
    }


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = fit_text_model(documents(spark, []), TextModelConfig(iterations=1))
    (row,) = score_texts(documents(spark, ["two words"]), empty_model).collect()
    assert (empty_model.tokens, row.n_tokens, row.n_known, row.base_score) == (
        0,
        3,
        0,
        0.0,
    )
    assert row.score == pytest.approx(-3 * math.log10(END_SYMBOL + 1))
    assert score_texts(documents(spark, []), empty_model).collect() == []

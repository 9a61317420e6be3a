"""Tests for fuzzy matching, context-aware toxicity scoring, and lexicon learning.

The insults and the sentences containing them are synthetic test data.
"""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm.edit_automaton import EditAutomaton, max_edit_distance
from shopstrata.llm.lexicon import Lexicon, learn_lexicon
from shopstrata.llm.toxicity import drop_toxic, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

LEXICON = Lexicon(
    {"nitwit": 0.95, "blockhead": 0.95, "dunce": 0.9, "meh": 0.4}, ["dance"]
)
LABELLED_SCHEMA = "text string, toxic int"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def distance_to_term(word: str, term: str) -> int:
    if term.endswith("*"):
        return min(edit_distance(word[:end], term[:-1]) for end in range(len(word)))
    return edit_distance(word, term)


def scores(spark, *texts: str) -> list[float]:
    return collect_sorted(
        score_toxicity(documents(spark, texts).coalesce(1), LEXICON), "score"
    )


@settings(deadline=None)
@given(
    st.lists(st.from_regex(r"[aé]{1,9}\*?", fullmatch=True), max_size=6),
    st.lists(st.text("aéz", min_size=1, max_size=11), max_size=8),
)
def test_automaton_matches_reference_edit_distance(terms, words):
    automaton = EditAutomaton(terms)
    for word in words:
        distances = {term: distance_to_term(word, term) for term in terms}
        expected = {
            term: edits
            for term, edits in distances.items()
            if edits <= max_edit_distance(term)
        }
        assert automaton.matches(word) == expected


def test_flags_misspelled_terms_but_not_similar_benign_words(spark):
    texts = [
        "a NITWIT!",
        "a n1tw1t",
        "a nitwitt",
        "a blokhed—truly",
        "a dance",
        "a kitten",
    ]
    scored_df = score_toxicity(documents(spark, texts), LEXICON)
    assert collect_sorted(
        scored_df.filter("score >= 0.5"), "worst_term", "worst_edits"
    ) == [
        ("nitwit", 0),
        ("nitwit", 0),
        ("nitwit", 1),
        ("blockhead", 2),
    ]
    assert collect_sorted(scored_df, "n_hits")[4:] == [0, 0]


def test_quoted_and_reported_terms_score_lower_than_direct_abuse(spark):
    targeted, neutral, reported, quoted, reported_and_quoted = scores(
        spark,
        "you nitwit",
        "what a nitwit",
        "someone called the clerk a nitwit",
        "the sign read “you nitwit, you blockhead” all day",
        'someone said "nitwit" twice',
    )
    assert targeted > neutral > 0.5 > reported > quoted > reported_and_quoted > 0


def test_terms_outside_valid_quotes_are_not_discounted(spark):
    texts = [
        '"fine" nitwit "fine"',
        'an "open nitwit',
        'closed later" nitwit',
        'one " line\nnitwit " another',
        f'"{generate_text(1, 80)} nitwit"',
    ]
    assert min(scores(spark, *texts)) > 0.5


def test_low_weight_matches_accumulate_only_within_window(spark):
    single, nearby, distant = scores(
        spark, "meh", "meh and meh", f"meh {generate_text(1, 500)} meh"
    )
    assert nearby > 0.5 > single == distant


def test_edge_case_texts_score_zero_and_trailing_insult_is_detected(spark):
    texts = [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} nitwit"]
    docs = with_conflicting_columns(documents(spark, texts), "score", "n_hits")
    *clean_rows, toxic_row = collect_sorted(
        score_toxicity(docs, LEXICON), "score", "worst_word"
    )
    assert clean_rows == [(0.0, None)] * len(EDGE_CASE_TEXTS)
    assert toxic_row == (pytest.approx(0.9 * 0.95), "nitwit")
    assert drop_toxic(docs, LEXICON).collect() == docs.collect()[:-1]


def test_learned_lexicon_classifies_held_out_texts(spark):
    rng = random.Random(0)
    insults = ["gloopa", "gloopen", "gloopix", "zarg", "wumpus"]

    def make_example(seed: int) -> tuple[str, int]:
        is_toxic = int(seed % 5 == 0)
        return (
            " ".join([generate_text(seed, 50), *rng.choices(insults, k=3 * is_toxic)]),
            is_toxic,
        )

    # Near-duplicates of one toxic text; the rare word "bystander" must not be learned as a term.
    near_duplicates = [
        (f"zarg gloopa wumpus zarg gloopen bystander {n}", 1) for n in range(12)
    ]
    rows = [
        *map(make_example, range(300)),
        *near_duplicates,
        near_duplicates[0],
        (None, 1),
        ("zarg", None),
        ("", 0),
    ]
    lexicon = learn_lexicon(
        with_conflicting_columns(
            make_df(spark, rows, LABELLED_SCHEMA), "word", "example"
        )
    )
    assert set(lexicon.weights) == {"gloop*", "zarg", "wumpus"}
    texts, labels = zip(*map(make_example, range(1000, 1100)))
    held_out_scores = collect_sorted(
        score_toxicity(documents(spark, texts), lexicon), "score"
    )
    assert tuple(score >= 0.5 for score in held_out_scores) == labels


def test_unseen_variants_need_multiple_matches_to_exceed_threshold(spark):
    toxic_rows = [
        (f"{generate_text(n, 30)} gloopa gloopa gloop{suffix}", 1)
        for n, suffix in enumerate("bcdefg")
    ]
    clean_rows = [(generate_text(n, 30), 0) for n in range(100)]
    clean_rows += [(f"{generate_text(n, 30)} gloopberry", 0) for n in range(2)]
    lexicon = learn_lexicon(make_df(spark, toxic_rows + clean_rows, LABELLED_SCHEMA))
    assert set(lexicon.weights) == {"gloop*"}
    docs = documents(spark, ["gloopish gloopster, gloopling", "a gloopberry tart"])
    toxic_score, clean_score = collect_sorted(score_toxicity(docs, lexicon), "score")
    assert toxic_score > 0.5 > clean_score


@pytest.mark.parametrize("rows", [[], [("fine words", 0)]])
def test_lexicon_learned_without_toxic_examples_scores_zero(spark, rows):
    lexicon = learn_lexicon(make_df(spark, rows, LABELLED_SCHEMA))
    assert collect_sorted(
        score_toxicity(documents(spark, ["nitwit"]), lexicon), "score"
    ) == [0.0]
    assert score_toxicity(documents(spark, []), lexicon).collect() == []

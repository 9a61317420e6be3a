"""Score texts for toxicity by fuzzy-matching lexicon terms and weighting each hit by its context.

A hit's score combines its own weight with those of the other hits in its word window, and is
lowered if the term is quoted or reported rather than aimed at someone. A text takes its maximum
window score, so length does not dilute an insult and many harmless mentions do not add up to one.
Scoring is a single pass with no shuffle; the automaton runs once per distinct word in a batch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopstrata.llm import ragged
from shopstrata.llm.lexicon import Lexicon, tokenize_for_lexicon, normalize_texts
from shopstrata.llm.tasks import add_columns, share, temp_column_name, sanitize_text
from shopstrata.llm.words import WordBatch

# Cue words for reported or discussed speech and for direct address, in English, German, French
# and Spanish.
REPORTING_WORDS = (
    "said says wrote writes called quoted word term",
    "sagte schrieb nannte zitiert wort begriff",
    "dit écrit traité cité mot terme",
    "dijo escribió llamó citó palabra término",
)
SECOND_PERSON_WORDS = (
    "you your yourself",
    "du dich dir ihr euch",
    "tu toi vous",
    "tú eres usted vosotros",
)
_RESULT_SCHEMA = (
    "score double, n_hits int, worst_word string, worst_term string, worst_edits int"
)


@dataclass(frozen=True)
class ContextConfig:
    """Context window sizes, in words on each side of a hit, and score multipliers per context.

    Other hits count within `window`. A hit is quoted if double quotes enclose it within its line
    and `quote_window`. Within `cue_window`, reporting words count before the hit, and second-person
    words count on both sides unless the hit is quoted or reported.
    """

    window: int = 200
    quote_window: int = 50
    cue_window: int = 4
    addressed: float = 1.0
    neutral: float = 0.9
    reported: float = 0.45
    quoted: float = 0.35


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    context: ContextConfig = ContextConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add the columns `score` (0 to 1), `n_hits`, `worst_word`, `worst_term` and `worst_edits`.

    A text without hits, such as a null or empty one, scores 0 and has no worst word. Ties go to
    the first hit. All rows are kept, including duplicates, and existing columns with these names
    are replaced.
    """
    lexicon_bc = share(docs.sparkSession, lexicon)
    return add_columns(
        docs,
        _RESULT_SCHEMA,
        lambda texts: _score_batch(texts, lexicon_bc.value, context),
        sanitize_text(text_column),
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = 0.5,
    context: ContextConfig = ContextConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold` unchanged, including null and empty texts."""
    lexicon_bc = share(docs.sparkSession, lexicon)
    score_column = temp_column_name()
    scored_docs = add_columns(
        docs,
        f"{score_column} double",
        lambda texts: _score_batch(texts, lexicon_bc.value, context)[:1],
        sanitize_text(text_column),
    )
    return scored_docs.filter(col(score_column) < threshold).drop(score_column)


def _score_batch(texts: pa.Array, lexicon: Lexicon, context: ContextConfig) -> list:
    texts = normalize_texts(texts)
    words = tokenize_for_lexicon(texts)
    vocab, word_ids = words.distinct()
    vocab_strings = vocab.cast(pa.string()).to_numpy(zero_copy_only=False)
    matches = [lexicon.best_match(word) for word in vocab_strings]
    weights = np.array([match[0] if match else 0.0 for match in matches])[word_ids]
    hits = np.flatnonzero(weights)

    def has_cue(cues: tuple[str, ...], after: int) -> np.ndarray:
        is_cue = pc.is_in(vocab, pa.array(" ".join(cues).split(), vocab.type))
        cue_positions = np.flatnonzero(is_cue.to_numpy(zero_copy_only=False)[word_ids])
        start, end = np.searchsorted(
            cue_positions, _get_context_windows(words, hits, context.cue_window, after)
        )
        return end > start

    quoted = _is_quoted(texts, words, hits, context.quote_window)
    reported = has_cue(REPORTING_WORDS, after=0)
    addressed = has_cue(SECOND_PERSON_WORDS, after=context.cue_window)
    multiplier = np.select(
        [quoted & reported, quoted, reported, addressed],
        [
            context.quoted * context.reported,
            context.quoted,
            context.reported,
            context.addressed,
        ],
        context.neutral,
    )
    neighbour_ranges = np.searchsorted(
        hits, _get_context_windows(words, hits, context.window, context.window)
    )
    scores = multiplier * _combine_hit_probabilities(
        weights[hits], ~(quoted | reported), neighbour_ranges
    )

    hit_offsets = np.searchsorted(hits, words.bounds)
    text_scores = np.zeros(len(texts))
    worst_matches = np.full((3, len(texts)), None)
    for text_idx in np.flatnonzero(np.diff(hit_offsets)):
        hit_idx = (
            hit_offsets[text_idx]
            + scores[hit_offsets[text_idx] : hit_offsets[text_idx + 1]].argmax()
        )
        word_id = word_ids[hits[hit_idx]]
        text_scores[text_idx], worst_matches[:, text_idx] = scores[hit_idx], (
            vocab_strings[word_id],
            *matches[word_id][1:],
        )
    return [text_scores, np.diff(hit_offsets), *worst_matches]


def _get_context_windows(
    words: WordBatch, hits: np.ndarray, before: int, after: int
) -> np.ndarray:
    """Return the [start, end) word range around each hit, clipped to the hit's text."""
    text_idx = ragged.segment_ids_at(words.bounds, hits)
    return np.clip(
        [hits - before, hits + after + 1],
        words.bounds[text_idx],
        words.bounds[text_idx + 1],
    )


def _combine_hit_probabilities(
    weights: np.ndarray, is_direct: np.ndarray, neighbour_ranges: np.ndarray
) -> np.ndarray:
    """Return the noisy-OR probability that a hit, or any direct hit in its range, is abusive."""
    # Use fixed-point integers so that rounding in the cumulative sum can't carry over between texts.
    surprisal = np.rint(-np.log1p(-np.minimum(weights, 0.9999)) * 2**32).astype(
        np.int64
    )
    start_sum, end_sum = ragged.lengths_to_offsets(surprisal * is_direct)[
        neighbour_ranges
    ]
    return -np.expm1(-(end_sum - start_sum + surprisal * ~is_direct) / 2**32)


def _is_quoted(
    texts: pa.Array, words: WordBatch, hits: np.ndarray, quote_window: int
) -> np.ndarray:
    content, text_starts = ragged.from_binary(texts)
    line_offsets = np.union1d(np.flatnonzero(content == ord("\n")), text_starts)
    quote_offsets = np.concatenate(
        [[-1], np.flatnonzero(content == ord('"')), [len(content)]]
    )
    line_idx = ragged.segment_ids_at(line_offsets, words.starts[hits])
    next_quote_idx = np.searchsorted(quote_offsets, words.starts[hits])
    has_opening_quote = (
        next_quote_idx - np.searchsorted(quote_offsets, line_offsets[line_idx])
    ) % 2 == 1
    has_closing_quote = quote_offsets[next_quote_idx] < line_offsets[line_idx + 1]
    start, end = np.searchsorted(
        words.starts, [quote_offsets[next_quote_idx - 1], quote_offsets[next_quote_idx]]
    )
    return (
        has_opening_quote
        & has_closing_quote
        & (start >= hits - quote_window)
        & (end <= hits + quote_window + 1)
    )

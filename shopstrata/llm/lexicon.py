"""A weighted lexicon of abusive terms, learned from labeled documents."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    left,
    lit,
    pmod,
    when,
    xxhash64,
)

from shopstrata.llm import ragged
from shopstrata.llm.edit_automaton import STEM_WILDCARD, EditAutomaton
from shopstrata.llm.tasks import map_batches, share, sanitize_text
from shopstrata.llm.words import PUNCTUATION_TRANSLATION, WordBatch, split_words
from shopstrata.sources.scratch import staged

# Map leetspeak digits to the letters they resemble.
_LEETSPEAK_TRANSLATION = PUNCTUATION_TRANSLATION.translate(
    bytes.maketrans(b"013457", b"oieast")
)
_CURLY_QUOTE_PATTERN = "[“”„«»]"
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
# Multiplier applied to a term's weight for each edit in a fuzzy match.
_DECAY_PER_EDIT = 0.8
# Minimum margin of toxic documents a term covers over clean documents that contain it.
_MIN_GAIN = 1.5
_FIT_ITERATIONS = 300


class Lexicon:
    """Lowercase terms, each weighted by the probability that one occurrence makes a text toxic.

    `harmless` is an allowlist of ordinary words excluded from fuzzy matching. The more allowlisted
    words resemble a term, the lower the weight of that term's fuzzy matches.
    """

    def __init__(self, weights: Mapping[str, float], harmless: Iterable[str] = ()):
        self.weights = dict(weights)
        self.harmless = frozenset(harmless)
        self._automaton = EditAutomaton(self.weights)
        find_matches = EditAutomaton(self.weights).matches
        self._lookalikes = Counter(
            term for word in self.harmless for term in find_matches(word)
        )

    def best_match(self, word: str) -> tuple[float, str, int] | None:
        """Return the weight, term and edit distance of the highest-weighted match, or None."""
        matches = self._automaton.matches(word)
        if not matches:
            return None
        return max(
            (
                (self._weight(term, edits), term, edits)
                for term, edits in matches.items()
                if not edits or word not in self.harmless
            ),
            default=None,
        )

    def _weight(self, term: str, edits: int) -> float:
        ambiguity_penalty = 1 + self._lookalikes[term] if edits else 1
        return self.weights[term] * _DECAY_PER_EDIT**edits / ambiguity_penalty


@dataclass(frozen=True)
class _Candidate:
    """A candidate term with its clean example count and its frequency in each toxic example."""

    term: str
    clean: int
    examples: np.ndarray
    uses: np.ndarray

    @property
    def surplus(self) -> int:
        """The number of occurrences in toxic examples minus the clean example count."""
        return int(self.uses.sum()) - self.clean

    @property
    def stems(self) -> list[str]:
        """The shorter wildcard stems that match everything this term matches."""
        base_term = self.term.removesuffix(STEM_WILDCARD)
        return [
            base_term[:length] + STEM_WILDCARD
            for length in _STEM_LENGTHS
            if length < len(base_term)
        ]

    def overlaps(self, other: "_Candidate") -> bool:
        """Return whether either term is a stem of the other."""
        return self.term in other.stems or other.term in self.stems


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, normalize double quotes and replace other non-ASCII symbols with spaces."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _CURLY_QUOTE_PATTERN, '"'
    )
    return pc.replace_substring_regex(normalized, _NON_ASCII_SYMBOL_PATTERN, " ")


def tokenize_for_lexicon(normalized_texts: pa.Array) -> WordBatch:
    """Split the output of `normalize_texts` into words for matching against lexicon terms."""
    return split_words(normalized_texts, _LEETSPEAK_TRANSLATION)


def learn_lexicon(
    labeled_docs: DataFrame, max_examples: int = 40_000, max_candidates: int = 20_000
) -> Lexicon:
    """Learn the words and stems in `text` that distinguish rows with `toxic` 1 from those with 0.

    Inputs with more than `max_examples` rows are downsampled to about that many by hashing the
    text. Spark counts their words and ranks the top `max_candidates` terms, from which the lexicon
    is selected. Rows with a null text or label are ignored, and duplicate texts count once, with
    their majority label. The lexicon is empty if there are no toxic rows.
    """
    with staged(
        _count_word_occurrences(_sample_examples(labeled_docs, max_examples))
    ) as word_counts:
        candidates = _find_candidate_terms(word_counts, max_candidates)
        weights = _fit_term_weights(
            _generalize_to_stems(list(_select_terms_greedily(candidates)), candidates)
        )
        return Lexicon(weights, _find_fuzzy_false_positives(word_counts, weights))


def _sample_examples(labeled_docs: DataFrame, max_examples: int) -> DataFrame:
    valid_docs = labeled_docs.filter(col("toxic").isNotNull())
    hash_bucket = pmod(xxhash64("text"), lit(max(valid_docs.count(), 1)))
    return (
        valid_docs.filter(col("text").isNotNull() & (hash_bucket < max_examples))
        .groupBy(sanitize_text("text").alias("text"))
        .agg((avg(col("toxic").cast("int")) >= 0.5).alias("toxic"))
        .select(xxhash64("text"), "toxic", "text")
    )


def _count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Count each word's occurrences per toxic example and its document frequency in clean ones.

    The rows with clean document frequencies have a null `example`.
    """

    def count_batch(ids: pa.Array, labels: pa.Array, texts: pa.Array) -> list:
        words = tokenize_for_lexicon(normalize_texts(texts))
        distinct_words, word_indices = words.distinct()
        pairs, counts = np.unique(
            ragged.segment_ids(words.bounds) << 32 | word_indices, return_counts=True
        )
        pair_texts = pairs >> 32
        pair_words = pairs & 0xFFFFFFFF
        is_toxic = labels.to_numpy(zero_copy_only=False)[pair_texts]
        clean_indices, clean_counts = np.unique(
            pair_words[~is_toxic], return_counts=True
        )
        return [
            distinct_words.take(np.concatenate([pair_words[is_toxic], clean_indices])),
            pa.concat_arrays(
                [ids.take(pair_texts[is_toxic]), pa.nulls(len(clean_indices), ids.type)]
            ),
            np.concatenate([counts[is_toxic], clean_counts]),
        ]

    return (
        map_batches(examples, "word string, example bigint, uses bigint", count_batch)
        .filter(F.length("word") <= _MAX_TERM_LENGTH)
        .groupBy("word", "example")
        .agg(F.sum("uses").alias("uses"))
    )


def _find_candidate_terms(
    word_counts: DataFrame, max_candidates: int
) -> list[_Candidate]:
    """Return the top words and stems, ranked by toxic minus clean example count."""
    word = col("word")
    stems = [
        when(
            F.length(word) > length, concat(left(word, lit(length)), lit(STEM_WILDCARD))
        )
        for length in _STEM_LENGTHS
    ]
    term_counts = word_counts.withColumn("term", explode(array(word, *stems))).dropna(
        subset="term"
    )
    clean_count = F.sum(when(col("example").isNull(), col("uses")).otherwise(0))
    top_terms = (
        term_counts.groupBy("term")
        .agg(clean_count.alias("clean"), (count("example") - clean_count).alias("lead"))
        .filter(col("lead") >= _MIN_GAIN)
        .orderBy(desc("lead"), "term")
        .limit(max_candidates)
    )
    terms, clean_counts, examples, frequencies = (
        term_counts.filter(col("example").isNotNull())
        .join(broadcast(top_terms), "term")
        .groupBy("term", "clean", "example")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("term", "clean")
        .agg(collect_list("example"), collect_list("uses"))
        .toArrow()
    )
    split_points = np.cumsum(pc.list_value_length(examples))
    example_indices = np.unique(pc.list_flatten(examples), return_inverse=True)[1]
    per_term = np.split(example_indices, split_points), np.split(
        pc.list_flatten(frequencies).to_numpy(), split_points
    )
    return list(map(_Candidate, terms.to_pylist(), clean_counts.to_pylist(), *per_term))


def _select_terms_greedily(candidates: list[_Candidate]) -> Iterator[_Candidate]:
    """Select terms greedily by their marginal gain in coverage of the toxic examples.

    Each occurrence of a selected term halves its example's residual weight. This leaves too little
    gain for words that appear only incidentally in toxic documents, or in many near-duplicates of
    one. Ties resolve to the most specific term.
    """
    heap = [
        (-np.inf, c.term.endswith(STEM_WILDCARD), -len(c.term), c.term, c)
        for c in candidates
    ]
    heapq.heapify(heap)
    residuals = np.ones(1 + max((c.examples.max() for c in candidates), default=0))
    selected: list[_Candidate] = []
    while heap:
        neg_cached_gain, *tie_breakers, candidate = heapq.heappop(heap)
        margin = len(candidate.examples) - candidate.clean
        gain = round(margin * residuals[candidate.examples].mean(), 9)
        if gain < _MIN_GAIN:
            continue
        if gain < -neg_cached_gain:
            heapq.heappush(heap, (-gain, *tie_breakers, candidate))
        elif not any(map(candidate.overlaps, selected)):
            residuals[candidate.examples] *= 0.5**candidate.uses
            selected.append(candidate)
            yield candidate


def _generalize_to_stems(
    selected: list[_Candidate], candidates: list[_Candidate]
) -> list[_Candidate]:
    """Replace selected terms with their stem if the other words it matches are also toxic.

    A few forms of a word may cover all its training examples, but unseen texts will contain other
    forms. If several stems cover the same selected terms, the longest is used.
    """
    by_term = {c.term: c for c in candidates}
    terms_by_stem = defaultdict(list)
    for candidate in selected:
        for stem in by_term.keys() & candidate.stems:
            terms_by_stem[stem].append(candidate.term)
    longest_stems = {
        tuple(terms): stem
        for stem, terms in sorted(terms_by_stem.items(), key=lambda item: len(item[0]))
        if by_term[stem].surplus - sum(by_term[term].surplus for term in terms)
        >= _MIN_GAIN
    }
    terms = {*longest_stems.values(), *(candidate.term for candidate in selected)}
    return [
        by_term[term] for term in sorted(terms) if terms.isdisjoint(by_term[term].stems)
    ]


def _fit_term_weights(terms: list[_Candidate]) -> dict[str, float]:
    """Fit maximum-likelihood term weights under a noisy-OR model.

    Each occurrence independently makes a text toxic with probability equal to its term's weight,
    so a term that also appears alone in clean texts needs other matches to flag a text. For
    smoothing, each term gets one toxic and one clean pseudo-example containing only that term.
    """
    if not terms:
        return {}
    term_indices = ragged.segment_ids(
        ragged.lengths_to_offsets([len(term.examples) for term in terms])
    )
    examples = np.concatenate([term.examples for term in terms])
    frequencies = np.concatenate([term.uses for term in terms])
    clean_counts = np.array([term.clean + 1 for term in terms])
    hazards = np.full(len(terms), np.log(2))
    for _ in range(_FIT_ITERATIONS):
        total_hazards = np.minimum(
            np.bincount(examples, frequencies * hazards[term_indices]), 50
        )
        support = np.bincount(
            term_indices, frequencies / np.expm1(total_hazards[examples])
        ) + 1 / np.expm1(hazards)
        hazards *= np.clip(support / clean_counts, 0.5, 2) ** 0.2
    return {
        term.term: round(weight, 6) for term, weight in zip(terms, -np.expm1(-hazards))
    }


def _find_fuzzy_false_positives(
    word_counts: DataFrame, terms: Iterable[str]
) -> list[str]:
    """Return the words in clean examples that have a fuzzy match but no exact match in `terms`."""
    automaton = share(word_counts.sparkSession, EditAutomaton(terms))

    def filter_fuzzy_matches(words: pa.Array) -> list[list[str]]:
        find_matches = automaton.value.matches
        return [
            [
                word
                for word in words.to_pylist()
                if min(find_matches(word).values(), default=0)
            ]
        ]

    clean_words = word_counts.filter(col("example").isNull()).select("word")
    return (
        map_batches(clean_words, "word string", filter_fuzzy_matches)
        .toArrow()["word"]
        .to_pylist()
    )

"""Language identification using unigram models marginalized over all segmentations of a text.

Each language has its own distribution over the subword pieces of a fixed, public vocabulary. The
distributions are fitted by expectation maximization (EM), since the true segmentation is latent.
Texts are tokenized into lowercase, space-prefixed words; digits and ASCII symbols act only as
delimiters. Pieces never cross word boundaries, so a text's likelihood is the product of its word
likelihoods, and a task scores each distinct word once.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, lit, pmod, xxhash64

from shopstrata.llm import ragged
from shopstrata.llm.segmentations import Lattice, PieceTrie
from shopstrata.llm.tasks import (
    add_columns,
    map_batches,
    map_partitions,
    share,
    temp_column_name,
    sanitize_text,
)
from shopstrata.llm.words import SPACE, WordBatch, make_translation_table, split_words
from shopstrata.sources.scratch import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_NON_LETTER_TRANSLATION = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)
# Text in scripts without spaces is split into chunks of this many bytes for vectorized processing.
_MAX_WORD_BYTES = 768
# Smoothing weights: the probability mass given to the cross-language mean and to a uniform
# distribution, which covers unseen pieces.
_BORROWED, _UNSEEN = 1e-3, 1e-4
# Approximate size limit for one lattice batch, in bytes times languages.
_MAX_LATTICE_CELLS = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log probabilities, with one row per vocabulary piece."""

    languages: list[str]
    priors: np.ndarray
    piece_scores: np.ndarray
    trie: PieceTrie

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text's words under each language."""
        words = _tokenize(texts)
        distinct_words, word_indices = words.distinct()
        word_scores = np.empty((len(distinct_words), len(self.languages)))
        for chunk, lattice in _iter_lattices(
            self.trie, distinct_words, len(self.languages)
        ):
            word_scores[chunk] = lattice.log_likelihoods(self.piece_scores)
        return np.stack(
            [
                ragged.segment_sums(column[word_indices], words.bounds)
                for column in word_scores.T
            ],
            1,
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        log_joint = self.log_likelihoods(texts) + self.priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predicted = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        has_letter = _has_letter(texts)
        return np.where(has_letter, predicted, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def fit_language_model(
    labeled_docs: DataFrame,
    pieces: Collection[bytes],
    docs_per_language: int = 5000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a language model on a DataFrame with `doc_id`, `text` and `lang` columns.

    Languages with more than `docs_per_language` rows are downsampled to about that many by hashing
    doc_id; priors use the counts before sampling. Rows without text or language are ignored, and
    if none remain the model has no languages. The sample is aggregated to word counts once, and
    each EM iteration is a Spark job over those counts.
    """
    labeled_docs = labeled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    language_counts = dict(
        sorted(labeled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    trie = PieceTrie(list(pieces))
    scores = np.full(
        (trie.piece_count, len(language_counts)), -np.log(trie.piece_count), np.float32
    )
    if not language_counts:
        return LanguageModel([], np.empty(0), scores, trie)

    with staged(
        _count_words(
            _sample_per_language(labeled_docs, language_counts, docs_per_language)
        )
    ) as word_counts:
        for _ in range(iterations):
            scores = _compute_smoothed_scores(
                _expected_piece_counts(word_counts, trie, scores)
            )
    doc_counts = np.array(list(language_counts.values()))
    return LanguageModel(
        list(language_counts), np.log(doc_counts / doc_counts.sum()), scores, trie
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its posterior `score`, predicted from each row's full text only.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties resolve to the first language in sort order. All rows are preserved,
    including duplicates, and existing columns with either name are overwritten.
    """
    broadcast_model = share(docs.sparkSession, model)
    return add_columns(
        docs,
        "lang_pred string, score double",
        lambda texts: broadcast_model.value.predict(texts),
        sanitize_text(text_column),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    allowed_languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows in `allowed_languages` (default: any) scoring at least `min_score`, unchanged.

    Null texts and texts without letters are dropped. A model with no languages drops only those.
    """
    broadcast_model = share(docs.sparkSession, model)
    filter_column = temp_column_name()
    allowed_languages = list(
        model.languages if allowed_languages is None else allowed_languages
    )

    def compute_mask(texts: pa.Array) -> list[np.ndarray]:
        if not broadcast_model.value.languages:
            return [_has_letter(texts)]
        languages, scores = broadcast_model.value.predict(texts)
        return [
            np.isin(languages, allowed_languages) & (scores >= min_score) & (scores > 0)
        ]

    flagged_docs = add_columns(
        docs, f"{filter_column} boolean", compute_mask, sanitize_text(text_column)
    )
    return flagged_docs.filter(filter_column).drop(filter_column)


def _sample_per_language(
    labeled_docs: DataFrame, language_counts: dict[str, int], docs_per_language: int
) -> DataFrame:
    language_position = array_position(lit(list(language_counts)), col("lang")).cast(
        "int"
    )
    hash_bucket = pmod(
        xxhash64("doc_id"),
        element_at(lit(list(language_counts.values())), language_position),
    )
    return labeled_docs.filter(hash_bucket < docs_per_language).select(
        language_position - 1, sanitize_text("text")
    )


def _count_words(examples: DataFrame) -> DataFrame:
    def count_batch(languages: pa.Array, texts: pa.Array) -> list[pa.Array]:
        words = _tokenize(texts)
        pairs = pa.table(
            {"language": np.repeat(languages, words.counts), "word": words.values}
        )
        grouped = pairs.group_by(pairs.column_names, use_threads=False)
        return [
            column.combine_chunks() for column in grouped.aggregate([([], "count_all")])
        ]

    batch_counts = map_batches(
        examples, "language int, word binary, uses bigint", count_batch
    )
    return batch_counts.groupBy("language", "word").agg(F.sum("uses").alias("uses"))


def _expected_piece_counts(
    word_counts: DataFrame, trie: PieceTrie, scores: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language under the current `scores` (the E-step)."""
    broadcast_params = share(word_counts.sparkSession, (trie, scores))

    def accumulate_counts(
        batches: Iterator[list[pa.Array]],
    ) -> Iterator[list[np.ndarray]]:
        trie, scores = broadcast_params.value
        totals = np.zeros(scores.size)
        for languages, words, frequencies in batches:
            for chunk, lattice in _iter_lattices(trie, words, 1):
                flat_indices = (
                    lattice.piece * scores.shape[1]
                    + languages[chunk].to_numpy()[lattice.word]
                )
                posteriors = lattice.edge_posteriors(scores.ravel()[flat_indices])
                np.add.at(
                    totals,
                    flat_indices,
                    posteriors * frequencies[chunk].to_numpy()[lattice.word],
                )
        yield [np.flatnonzero(totals), totals[totals != 0]]

    partition_counts = map_partitions(
        word_counts, "cell bigint, expected double", accumulate_counts
    )
    flat_indices, expected = (
        partition_counts.groupBy("cell").sum("expected").toArrow().columns
    )
    broadcast_params.destroy()
    counts = np.zeros(scores.size)
    counts[flat_indices.to_numpy()] = expected.to_numpy()
    return counts.reshape(scores.shape)


def _compute_smoothed_scores(counts: np.ndarray) -> np.ndarray:
    """Return log probabilities smoothed with a shared floor, so foreign words favor no language."""
    probs = counts / np.maximum(counts.sum(axis=0), 1.0)
    floor = _BORROWED * probs.mean(axis=1, keepdims=True) + _UNSEEN / len(counts)
    return np.log((1 - _BORROWED - _UNSEEN) * probs + floor).astype(np.float32)


def _iter_lattices(
    trie: PieceTrie, words: pa.Array, n_models: int
) -> Iterator[tuple[slice, Lattice]]:
    data, offsets = ragged.from_binary(words)
    prefixed_offsets = offsets + np.arange(len(offsets))
    prefixed_words = ragged.to_binary(
        np.insert(data, offsets[:-1], SPACE), prefixed_offsets
    )
    for chunk in ragged.slices(prefixed_offsets, _MAX_LATTICE_CELLS // n_models):
        yield chunk, trie.lattice(prefixed_words[chunk])


def _tokenize(texts: pa.Array) -> WordBatch:
    return split_words(pc.utf8_lower(texts), _NON_LETTER_TRANSLATION, _MAX_WORD_BYTES)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)

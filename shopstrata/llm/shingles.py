"""Word shingling and pairwise verification of near-duplicate texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from shopstrata.llm import ragged
from shopstrata.llm.set_sketch import REGISTERS, JointEstimate, mix64, sketch_sets
from shopstrata.llm.words import WHITESPACE_TRANSLATION, WordBatch, split_words

_PAIR_BATCH_SIZE = 2**13
_Counts = TypeVar("_Counts", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold`. `risk` bounds the LSH false negative rate for a pair exactly at the
    threshold; the rate drops sharply for more similar pairs. There are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    risk: float = 1e-5
    _fraction: Fraction = field(init=False, repr=False)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and the threshold must be in (0, 1]."
            )
        object.__setattr__(
            self, "_fraction", Fraction(self.threshold).limit_denominator()
        )

    @property
    def band_registers(self) -> int:
        """The most registers per LSH band that `risk` allows, which minimizes false candidates."""
        valid_widths = [
            width
            for width in range(1, REGISTERS + 1)
            if (1 - self.threshold**width) ** (REGISTERS // width) <= self.risk
        ]
        return max(valid_widths, default=1)

    @property
    def bands(self) -> int:
        """The number of LSH bands in a sketch."""
        return REGISTERS // self.band_registers

    def is_reached(self, count: _Counts, total: _Counts) -> _Counts:
        """Check whether `count` / `total` meets the threshold, using integer arithmetic."""
        return count * self._fraction.denominator >= total * self._fraction.numerator


def hash_shingles(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's distinct shingles as a list of 64-bit hashes."""
    hashes, offsets = _hash_shingle_sets(
        split_words(texts, WHITESPACE_TRANSLATION), shingle_words
    )
    return ragged.to_lists(hashes.view(np.int64), offsets)


def sketch_texts(texts: pa.Array, shingle_words: int) -> list:
    """Return the cardinality, 128-bit digest and sketch registers of each text's shingle set."""
    hashes, offsets = _hash_shingle_sets(
        split_words(texts, WHITESPACE_TRANSLATION), shingle_words
    )
    digests = [
        xxhash.xxh3_128_digest(members) for members in np.split(hashes, offsets[1:-1])
    ]
    registers = [row.tobytes() for row in sketch_sets(hashes, offsets)]
    return [np.diff(offsets), digests, registers]


class PairVerifier:
    """Verifies near-duplicate pairs in a bounded batch of texts, each with at least one word."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig):
        words = split_words(texts, WHITESPACE_TRANSLATION)
        self._similarity = config
        self._registers = sketch_sets(*_hash_shingle_sets(words, config.shingle_words))
        banded = self._registers[:, : config.bands * config.band_registers]
        self._bands = np.zeros((len(texts), config.bands), np.uint64)
        for position in range(config.band_registers):
            self._bands = mix64(
                self._bands + banded[:, position :: config.band_registers]
            )
        shingle_ids, offsets = _encode_shingle_sets(words, config.shingle_words)
        self._sets = np.split(shingle_ids, offsets[1:-1])
        self._sizes = np.diff(offsets)
        self._marked = np.zeros(shingle_ids.max(initial=0) + 1, bool)

    def plausible(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate pairs that match in an LSH band and pass the size and sketch filters."""
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            pairs = np.stack(
                [side[start : start + _PAIR_BATCH_SIZE] for side in (left, right)]
            )
            min_sizes, max_sizes = np.sort(self._sizes[pairs], axis=0)
            pairs = pairs[:, self._similarity.is_reached(min_sizes, max_sizes)]
            pairs = pairs[:, np.equal(*self._bands[pairs]).any(axis=1)]
            estimate = JointEstimate(*self._registers[pairs], *self._sizes[pairs])
            is_candidate = estimate.may_reach(
                self._similarity.threshold, self._similarity.risk
            )
            yield from zip(*pairs[:, is_candidate].tolist())

    def is_link(self, left: int, right: int) -> bool:
        """Check whether the exact Jaccard similarity of two texts meets the threshold."""
        self._marked[self._sets[left]] = True
        overlap = np.count_nonzero(self._marked[self._sets[right]])
        self._marked[self._sets[left]] = False
        return self._similarity.is_reached(
            overlap, self._sizes[left] + self._sizes[right] - overlap
        )


def _hash_shingle_sets(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode shingles as 64-bit hashes that are consistent across tasks."""
    distinct_words, indices = words.distinct()
    vocabulary = distinct_words.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return _sets(
        hashes[indices], words.bounds, width, lambda acc, code: mix64(acc) + code
    )


def _encode_shingle_sets(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode shingles as collision-free integer IDs, comparable only within one batch."""
    codes = words.distinct()[1].astype(np.int64) + 1
    return _sets(
        codes, words.bounds, width, lambda acc, code: pd.factorize(acc << 32 | code)[0]
    )


def _sets(
    codes: np.ndarray, offsets: np.ndarray, width: int, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles, zero-padding short non-empty texts."""
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    codes = np.insert(codes, np.repeat(offsets[1:], padding), 0)
    shingles = codes
    for position in range(1, width):
        shingles = combine(shingles[:-1], codes[position:])

    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    shingles = shingles[
        ragged.concat_ranges(
            ragged.lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
        )
    ]
    offsets = ragged.lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

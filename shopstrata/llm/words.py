"""Tokenize a batch of texts into words without creating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shopstrata.llm import ragged

SPACE = ord(" ")


def make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps `separators` to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


# Split on ASCII whitespace, or on any non-alphanumeric ASCII character.
WHITESPACE_TRANSLATION = make_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, in order; the words of text `i` begin at index `bounds[i]`.

    `starts` and `ends` are byte offsets into the concatenated texts, where text `i` begins at
    `text_starts[i]`.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(
    texts: pa.Array, translation_table: bytes, longest: int | None = None
) -> WordBatch:
    """Apply `translation_table` to each text and split it on spaces. A null text has no words.

    A word of more than `longest` bytes is split into several words.
    """
    content, text_starts = ragged.from_binary(texts)
    normalized = np.frombuffer(content.tobytes().translate(translation_table), np.uint8)
    is_word_byte = normalized != SPACE
    is_boundary = np.ones(len(normalized) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text_starts] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    if longest and np.any(ends - starts > longest):
        chunk_counts = -((starts - ends) // longest)
        starts = np.repeat(starts, chunk_counts) + longest * ragged.concat_ranges(
            0, chunk_counts
        )
        ends = np.minimum(starts + longest, np.repeat(ends, chunk_counts))
    values = ragged.to_binary(
        normalized[is_word_byte], ragged.lengths_to_offsets(ends - starts)
    )
    return WordBatch(
        values, np.searchsorted(starts, text_starts), starts, ends, text_starts
    )

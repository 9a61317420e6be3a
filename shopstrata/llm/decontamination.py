"""Detect benchmark n-grams in training documents and remove the matching spans or documents.

Texts are normalised to alphanumeric words, with A-Z lower-cased. The hashes of all benchmark
n-grams are broadcast as a set. Each task hashes the n-grams in its documents, looks them up and
verifies matches word by word, so the corpus is read once with no shuffle. Benchmarks too large for
a single broadcast are split into blocks, scanned in one pass each, and the results are merged.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from shopstrata.llm import ragged
from shopstrata.llm.groups import look_up
from shopstrata.llm.tasks import add_columns, share, text_bytes, temp_column_name
from shopstrata.llm.words import PUNCTUATION_TRANSLATION, WordBatch, split_words
from shopstrata.sources.scratch import materialize

WINDOW_WORDS = 13
BLOCK_BYTES = 8 * 2**20

# Zero-based, half-open ranges within a text: [first, end) in words and [start, stop) in bytes.
_SPAN_TYPE = "struct<first:int,end:int,start:int,stop:int>"
_OVERLAP_TYPE = (
    f"struct<n_words:bigint,spans:array<{_SPAN_TYPE}>,item_ids:array<string>>"
)


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    one_word_in: int = 20,
    block_bytes: int = BLOCK_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_hit`, the matched `spans`, their sorted `item_ids`, and `contaminated`.

    `items` has item_id and text columns. An item shorter than `ngram_size` words counts as a single
    n-gram, and items with no words are ignored. A word is matched if any matching n-gram covers it,
    and a text is contaminated if at least 1 / `one_word_in` of its words are matched. Null or empty
    texts have no words. Item ids are deduplicated; items with a null id still match but are not
    listed. All rows are preserved, including duplicates, and existing columns with the same names
    as the five outputs are overwritten.
    """
    overlap_col = temp_column_name()
    overlap = col(overlap_col)
    scanned = _add_overlap_column(
        docs, overlap_col, items, ngram_size, block_bytes, text_column
    )
    output_columns = {
        "n_words": overlap.n_words,
        "n_hit": _count_matched_words(overlap),
        "spans": overlap.spans,
        "item_ids": overlap.item_ids,
        "contaminated": _is_contaminated(overlap, one_word_in),
    }
    return scanned.drop(*output_columns).withColumns(output_columns).drop(overlap_col)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    one_word_in: int | None = 20,
    cut_spans: bool = False,
    block_bytes: int = BLOCK_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of `docs` that `find_overlaps` flags as contaminated.

    With `cut_spans`, matched spans are also removed from the remaining texts. `one_word_in=None`
    disables row filtering. All else is preserved, including null or empty texts and duplicate rows.
    """
    overlap_col = temp_column_name()
    overlap = col(overlap_col)
    result = _add_overlap_column(
        docs, overlap_col, items, ngram_size, block_bytes, text_column
    )
    if one_word_in is not None:
        result = result.where(~_is_contaminated(overlap, one_word_in))
    if cut_spans:
        result = result.withColumn(
            text_column, _remove_spans(col(text_column), overlap.spans)
        )
    return result.drop(overlap_col)


class NgramIndex:
    """Hash index mapping each distinct benchmark n-gram to its words and source items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, ngram_size: int):
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        self._vocabulary, self._codes = words.distinct()
        self._item_ids = item_ids
        widths = np.minimum(words.counts, ngram_size)
        ngram_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        item_idx = np.repeat(np.arange(len(texts), dtype=np.int32), ngram_counts)
        starts = ragged.concat_ranges(words.bounds[:-1], ngram_counts).astype(np.int32)
        self._widths = set(widths[widths > 0].tolist())

        # Retry with a new multiplier in the rare case of a hash collision between distinct n-grams.
        for seed in count():
            self._multiplier = (
                np.random.default_rng(seed).integers(2**63, dtype=np.uint64) | 1
            )
            hashes = np.zeros(len(starts), np.uint64)
            for width, hashes_by_start in self._hashes(self._codes):
                width_mask = widths[item_idx] == width
                hashes[width_mask] = hashes_by_start[starts[width_mask]]
            unique_hashes, first, ngram_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            self._starts = starts[first]
            self._lengths = widths[item_idx[first]].astype(np.int32)
            if self._agree(ngram_ids, self._codes, starts, widths[item_idx]).all():
                break
        self._index = pd.Index(unique_hashes)
        self._items = ragged.to_lists(
            item_idx[np.argsort(ngram_ids)],
            ragged.lengths_to_offsets(np.bincount(ngram_ids)),
        )

    def overlaps(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, merged match spans and matching item ids for each text."""
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        starts, ngram_ids = self._occurrences(words)
        text_ids = ragged.segment_ids_at(words.bounds, starts)
        item_ids = [[] for _ in range(len(texts))]
        for text_id, matches in pd.Series(ngram_ids).groupby(text_ids):
            item_idx = self._items.take(matches.unique()).flatten().unique()
            item_ids[text_id] = sorted(
                self._item_ids.take(item_idx).drop_null().unique().to_pylist()
            )
        spans = _merge_word_ranges(
            words, text_ids, starts, starts + self._lengths[ngram_ids]
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), spans, pa.array(item_ids, pa.list_(pa.string()))],
            ["n_words", "spans", "item_ids"],
        )

    def _occurrences(self, words: WordBatch) -> np.ndarray:
        """Return the start word index and n-gram id of each verified match, sorted by start."""
        codes = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        unknown_cumsum = ragged.lengths_to_offsets(codes < 0)
        matches = [np.empty((2, 0), np.int64)]
        for width, hashes in self._hashes(codes):
            starts = np.flatnonzero(unknown_cumsum[width:] == unknown_cumsum[:-width])
            ngram_ids = self._index.get_indexer(hashes[starts])
            starts = starts[ngram_ids >= 0]
            ngram_ids = ngram_ids[ngram_ids >= 0]
            within_text = (
                starts + width
                <= words.bounds[ragged.segment_ids_at(words.bounds, starts) + 1]
            )
            verified = within_text & self._agree(ngram_ids, codes, starts, width)
            matches.append(np.stack([starts[verified], ngram_ids[verified]]))
        occurrences = np.hstack(matches)
        return occurrences[:, np.argsort(occurrences[0])]

    def _hashes(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed width with the polynomial hash of the n-gram starting at each word."""
        values = (codes + 1).astype(np.uint64)
        hashes = np.zeros(len(codes) + 1, np.uint64)
        for width in range(1, max(self._widths, default=0) + 1):
            hashes = hashes[:-1]
            hashes *= self._multiplier
            hashes += values[width - 1 :]
            if width in self._widths:
                yield width, hashes

    def _agree(
        self,
        ngram_ids: np.ndarray,
        codes: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray | int,
    ) -> np.ndarray:
        """Check whether the `widths` words of `codes` at each start exactly match their n-gram."""
        lengths = self._lengths[ngram_ids]
        is_match = lengths == widths
        max_offset = np.minimum(lengths, widths) - 1
        for position in range(max(self._widths, default=0)):
            offset = np.minimum(position, max_offset)
            is_match &= (
                codes[starts + offset] == self._codes[self._starts[ngram_ids] + offset]
            )
        return is_match


def _merge_word_ranges(
    words: WordBatch, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent word ranges within each text. Ranges must be sorted."""
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    text_id = text_ids[is_new_span]
    first = starts[is_new_span]
    end = max_ends[np.roll(is_new_span, -1)]
    word_ranges = np.stack([first, end]) - words.bounds[text_id]
    byte_ranges = (
        np.stack([words.starts[first], words.ends[end - 1]])
        - words.text_starts[text_id]
    )
    spans = pa.StructArray.from_arrays(
        [*word_ranges, *byte_ranges], ["first", "end", "start", "stop"]
    )
    return ragged.to_lists(
        spans, np.searchsorted(text_id, np.arange(len(words.bounds)))
    )


def _add_overlap_column(
    docs: DataFrame,
    overlap_col: str,
    items: DataFrame,
    ngram_size: int,
    block_bytes: int,
    text_column: str,
) -> DataFrame:
    items = items.select(
        col("item_id").cast("string"), text_bytes("text").alias("text")
    )
    items = items.distinct()
    item_size = octet_length("text") + coalesce(octet_length("item_id"), lit(0))
    n_blocks = ceil((items.agg(F.sum(item_size)).first()[0] or 1) / block_bytes)
    text = text_bytes(text_column)
    if n_blocks == 1:
        return _scan_for_overlaps(docs, overlap_col, text, items, ngram_size)

    digest_col = temp_column_name()
    item_block = pmod(xxhash64(*items.columns), lit(n_blocks))
    docs = docs.withColumn(digest_col, sha2(text, 256))
    block_matches = []
    for block in range(n_blocks):
        scanned = _scan_for_overlaps(
            docs, overlap_col, text, items.where(item_block == block), ngram_size
        )
        matches = scanned.select(digest_col, f"{overlap_col}.*").where(
            size("spans") > 0
        )
        block_matches.append(materialize(matches.distinct()))
    merged = struct(
        F.first("n_words").alias("n_words"),
        _merge_block_spans(flatten(collect_list("spans"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
    merged_col = temp_column_name()
    overlaps = (
        reduce(DataFrame.union, block_matches)
        .groupBy(digest_col)
        .agg(merged.alias(merged_col))
    )
    docs = look_up(docs, materialize(overlaps), digest_col)
    return (
        _scan_for_overlaps(docs, overlap_col, text, items.limit(0), ngram_size)
        .withColumn(overlap_col, coalesce(merged_col, overlap_col))
        .drop(digest_col, merged_col)
    )


def _scan_for_overlaps(
    docs: DataFrame, overlap_col: str, text: Column, items: DataFrame, ngram_size: int
) -> DataFrame:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow())
    index = share(docs.sparkSession, NgramIndex(item_ids, texts, ngram_size))
    return add_columns(
        docs,
        f"{overlap_col} {_OVERLAP_TYPE}",
        lambda batch: [index.value.overlaps(batch)],
        text,
    )


def _merge_block_spans(spans: Column) -> Column:
    """Sort spans from multiple blocks and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last.withField("end", greatest(last["end"], span["end"])).withField(
            "stop", greatest(last["stop"], span["stop"])
        )
        extended = array_append(array_remove(acc, last), merged)
        can_merge = span["first"] <= last["end"]
        return when(can_merge, extended).otherwise(array_append(acc, span))

    return aggregate(
        sort_array(spans), array().cast(f"array<{_SPAN_TYPE}>"), merge_span
    )


def _count_matched_words(overlap: Column) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        overlap.spans, zero, lambda acc, span: acc + span["end"] - span["first"]
    )


def _is_contaminated(overlap: Column, one_word_in: int) -> Column:
    return (size(overlap.spans) > 0) & (
        one_word_in * _count_matched_words(overlap) >= overlap.n_words
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    content = text.cast("binary")
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], octet_length(text))
    clean_segments = zip_with(
        starts,
        stops,
        lambda start, stop: substr(content, start + 1, stop - start).cast("string"),
    )
    return when(size(spans) > 0, array_join(clean_segments, "")).otherwise(text)

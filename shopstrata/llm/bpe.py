"""Byte-level BPE encoding and decoding, using a segment tree to select the next merge.

Each text is pre-tokenized into chunks with a regex. Within a chunk, the adjacent token pair with
the lowest merge rank is merged (leftmost on ties) until no mergeable pair remains. A segment tree
over the chunk's byte positions keeps that pair at its root, and each merge updates three leaves, so
a chunk of n bytes takes O(n log n) steps even on highly repetitive input.

Encoding and decoding each take a single pass with no shuffle. A task deduplicates the chunks in a
batch and vectorizes merges across chunks of similar length until only a few trees remain active.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopstrata.llm import ragged
from shopstrata.llm.tasks import add_columns, share, text_bytes, sanitize_text

# Pre-tokenization pattern used by the public 50k vocabularies: English contractions, then runs of
# letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = 2**31 - 1
# Trees are processed in batches of about this many leaves so that they fit in the CPU cache.
_LEAF_BATCH_SIZE = 2**16
# At or below this many active trees, a vectorized step costs more than one scalar step per tree.
_FEW_TREES = 16


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text and add its token ranks as `token_ids`, without special tokens.

    Null or empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. All rows
    (including duplicates) and columns are preserved; an existing `token_ids` is overwritten.
    """
    encoder = share(docs.sparkSession, Encoder(ranks, pattern))
    return add_columns(
        docs,
        "token_ids array<int>",
        lambda texts: [encoder.value.encode(texts)],
        sanitize_text(text_column),
    )


def decode(
    rows: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a `decoded` column, overwriting any existing one.

    The output is binary because a truncated sequence may end mid-character. A null list decodes to
    empty bytes, and a list containing a null or unknown id decodes to null.
    """
    vocab = share(rows.sparkSession, _index_pieces_by_rank(ranks))
    ids = col(ids_column).cast("array<bigint>")
    return add_columns(
        rows,
        "decoded binary",
        lambda batch: [_decode_token_ids(batch, vocab.value)],
        ids,
    )


def encode_and_decode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Equivalent to `encode` then `decode`, but with one Python worker per task instead of two."""
    encoder = share(docs.sparkSession, Encoder(ranks, pattern))

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.value.encode(texts)
        return [ids, _decode_token_ids(ids, encoder.value.pieces)]

    output_schema = "token_ids array<int>, decoded binary"
    return add_columns(docs, output_schema, round_trip, sanitize_text(text_column))


def encode_verified(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Like `encode`, but also add `round_trips`: whether the ids decode to the original bytes.

    The flag is false if the text is invalid UTF-8 or `pattern` skips part of it. Decoding in the
    same worker avoids the second Python process and the copy of the text that `decode` needs.
    """
    encoder = share(docs.sparkSession, Encoder(ranks, pattern))

    def encode_and_verify(raw_texts: pa.Array) -> list[pa.Array]:
        texts = [text.decode(errors="replace") for text in raw_texts.to_pylist()]
        ids = encoder.value.encode(pa.array(texts))
        return [ids, pc.equal(_decode_token_ids(ids, encoder.value.pieces), raw_texts)]

    output_schema = "token_ids array<int>, round_trips boolean"
    return add_columns(docs, output_schema, encode_and_verify, text_bytes(text_column))


class Encoder:
    """Batch BPE encoder for a fixed vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self.pieces = _index_pieces_by_rank(ranks)
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = {
            ranks[piece[:split]] << 32 | ranks[piece[split:]]: rank
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in ranks and piece[split:] in ranks
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._pair_ranks = np.array([*self._merges.values(), _NO_RANK])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        chunks = [
            pa.array(self._pattern.findall(text), pa.string())
            for text in texts.to_pylist()
        ]
        dict_array = pa.concat_arrays(chunks).dictionary_encode()
        tokens = self._encode_chunks(dict_array.dictionary.cast(pa.binary())).take(
            dict_array.indices
        )
        chunk_offsets = ragged.lengths_to_offsets(
            [len(text_chunks) for text_chunks in chunks]
        )
        return ragged.to_lists(tokens.values, tokens.offsets.to_numpy()[chunk_offsets])

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        content, offsets = ragged.from_binary(chunks)
        starts, lengths = offsets[:-1], np.diff(offsets)
        token_ids = np.full(len(content), _NO_RANK, np.int32)

        # A chunk found in the vocabulary maps directly to its token, even if no merges produce it.
        vocab_ids = pc.index_in(chunks, self.pieces).fill_null(-1).to_numpy()
        token_ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]

        # Each tree has at least one extra leaf, a sentinel that ends the linked list of tokens.
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[vocab_ids < 0]).tolist():
            chunk_indices = np.flatnonzero((heights == height) & (vocab_ids < 0))
            batch_size = max(1, _LEAF_BATCH_SIZE >> height)
            for batch in np.split(
                chunk_indices, range(batch_size, len(chunk_indices), batch_size)
            ):
                positions = ragged.concat_ranges(starts[batch], lengths[batch])
                leaves = ragged.concat_ranges(
                    np.arange(len(batch)) << height, lengths[batch]
                )
                tokens = np.full(len(batch) << height, _NO_RANK)
                tokens[leaves] = self._byte_ranks[content[positions]]
                self._merge(tokens, height)
                token_ids[positions] = tokens[leaves]

        token_starts = np.flatnonzero(token_ids != _NO_RANK)
        return ragged.to_lists(
            token_ids[token_starts], np.searchsorted(token_starts, offsets)
        )

    def _merge(self, tokens: np.ndarray, height: int) -> None:
        """Merge in place within each block of 2**height tokens; vacated slots become `_NO_RANK`."""
        leaves = np.arange(len(tokens))
        before = np.roll(leaves, 1)
        after = np.roll(leaves, -1)
        trees = MinimumTrees(self._rank_of(tokens, tokens[after]), height)
        active = np.arange(len(tokens) >> height)
        while True:
            ranks, left = trees.leftmost_minimum(active)
            mergeable = ranks != _NO_RANK
            active = active[mergeable]
            ranks = ranks[mergeable]
            left = left[mergeable]
            if len(active) <= _FEW_TREES:
                break
            right = after[left]
            prev_pos, next_pos = before[left], after[right]
            tokens[left], tokens[right] = ranks, _NO_RANK
            after[left], before[next_pos] = next_pos, left
            trees.update(right, _NO_RANK)
            trees.update(left, self._rank_of(ranks, tokens[next_pos]))
            trees.update(
                prev_pos, self._rank_of(tokens[prev_pos], ranks), within=active
            )
        for tree_id in active.tolist():
            self._finish(trees, tree_id, tokens.data, before.data, after.data)

    def _finish(
        self,
        trees: "MinimumTrees",
        tree_id: int,
        tokens: memoryview,
        before: memoryview,
        after: memoryview,
    ) -> None:
        """Apply the remaining merges for a single tree using scalar operations."""
        get_rank = self._merges.get
        for rank, left in trees.minima(tree_id):
            right = after[left]
            prev_pos, next_pos = before[left], after[right]
            tokens[left], tokens[right] = rank, _NO_RANK
            after[left], before[next_pos] = next_pos, left
            trees.update_one(right, _NO_RANK)
            trees.update_one(
                prev_pos, get_rank(tokens[prev_pos] << 32 | rank, _NO_RANK)
            )
            trees.update_one(left, get_rank(rank << 32 | tokens[next_pos], _NO_RANK))

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]


class MinimumTrees:
    """A batch of equal-height min segment trees over consecutive blocks of leaves.

    Each node packs the minimum rank in its subtree with that leaf's index, so ties resolve to the
    leftmost leaf. The children of node i are 2i and 2i + 1.
    """

    def __init__(self, ranks: np.ndarray, height: int):
        self._leaf_count = len(ranks)
        self._tree_count = len(ranks) >> height
        self._levels = np.arange(height + 1)[:, None]
        levels = [ranks << 32 | np.arange(len(ranks))]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        self._nodes = np.concatenate(
            [np.zeros(self._tree_count, np.int64), *reversed(levels)]
        )
        self._single_nodes = self._nodes.data

    def leftmost_minimum(self, tree_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost leaf for each tree in `tree_ids`."""
        roots = self._nodes[self._tree_count + tree_ids]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(
        self,
        leaves: np.ndarray,
        ranks: np.ndarray | int,
        within: np.ndarray | None = None,
    ) -> None:
        """Update at most one leaf per tree, skipping leaves outside their tree in `within`.

        Nodes on the path to the root get the running minimum of the leaf and the path's siblings.
        """
        entries = ranks << 32 | leaves
        if within is not None:
            in_tree = leaves >> (len(self._levels) - 1) == within
            leaves = leaves[in_tree]
            entries = entries[in_tree]
        path = (self._leaf_count + leaves) >> self._levels
        candidates = np.concatenate([entries[None], self._nodes[path[:-1] ^ 1]])
        self._nodes[path] = np.minimum.accumulate(candidates)

    def minima(self, tree_id: int) -> Iterator[tuple[int, int]]:
        """Yield a tree's current `leftmost_minimum` at each step until its rank is `_NO_RANK`."""
        while (
            root := self._single_nodes[self._tree_count + tree_id]
        ) >> 32 != _NO_RANK:
            yield root >> 32, root & 0xFFFFFFFF

    def update_one(self, leaf: int, rank: int) -> None:
        """Update one leaf and its ancestors, stopping at the first unchanged node."""
        nodes = self._single_nodes
        first_non_root = 2 * self._tree_count
        node = self._leaf_count + leaf
        entry = rank << 32 | leaf
        while node >= first_non_root and nodes[node] != entry:
            nodes[node] = entry
            node, entry = node >> 1, min(entry, nodes[node ^ 1])
        nodes[node] = entry


def _index_pieces_by_rank(ranks: Mapping[bytes, int]) -> pa.Array:
    by_rank = {rank: piece for piece, rank in ranks.items()}
    return pa.array(
        [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
    )


def _decode_token_ids(id_lists: pa.Array, pieces: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = pieces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(pieces))))
    content, byte_offsets = ragged.from_binary(token_bytes)
    offsets = ragged.lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    n_unknown = ragged.segment_sums(
        token_bytes.is_null().to_numpy(zero_copy_only=False), offsets
    )
    return pc.if_else(
        pa.array(n_unknown == 0), ragged.to_binary(content, byte_offsets[offsets]), None
    )

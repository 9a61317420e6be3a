"""Segmentation lattices over a subword vocabulary, marginalized with the forward algorithm."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from shopstrata.llm import ragged


@dataclass(frozen=True)
class Lattice:
    """Lattice for a batch of words, with byte boundaries as nodes and piece matches as edges.

    The nodes of word `i` are numbered from `first[i]` to `last[i]`, and each path between those
    two nodes is one segmentation of the word.
    """

    first: np.ndarray
    last: np.ndarray
    word: np.ndarray
    piece: np.ndarray
    source: np.ndarray
    target: np.ndarray

    def log_likelihoods(self, piece_scores: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalized over all segmentations.

        `piece_scores` holds log probabilities, with one row per piece and one column per model.
        """
        edge_scores = piece_scores.take(self.piece, axis=0)
        return self._sweep(self.first, self.source, self.target, edge_scores)[self.last]

    def edge_posteriors(self, edge_scores: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability of being in its word's segmentation."""
        forward = self._sweep(self.first, self.source, self.target, edge_scores)
        backward = self._sweep(self.last, self.target, self.source, edge_scores)
        log_joint = forward[self.source] + edge_scores + backward[self.target]
        return np.exp(log_joint - forward[self.last][self.word])

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Compute each node's log-sum-exp over all paths from its word's origin node.

        Vectorized across words. Edges that start at the same distance never share a target.
        """
        log_sums = np.full((self.last[-1] + 1, *scores.shape[1:]), -np.inf)
        log_sums[origins] = 0.0
        distance = np.abs(sources - origins[self.word])
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        for edges in np.split(order, np.cumsum(np.bincount(distance))[:-1]):
            path_scores = log_sums.take(sources[edges], axis=0) + scores.take(
                edges, axis=0
            )
            next_nodes = targets[edges]
            log_sums[next_nodes] = np.logaddexp(
                log_sums.take(next_nodes, axis=0), path_scores
            )
        return log_sums


class PieceTrie:
    """Vectorized trie that matches vocabulary pieces at every position in a batch of words."""

    def __init__(self, pieces: Sequence[bytes]):
        self.piece_count = len(pieces)
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice for one or more non-empty words."""
        data, offsets = ragged.from_binary(words)
        word_ids = ragged.segment_ids(offsets)
        remaining_bytes = offsets[1:][word_ids] - np.arange(len(data))
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        matches, length = [], 0
        while len(starts):
            nodes = self._steps.get_indexer(nodes * 256 + data[starts + length])
            length += 1
            pieces = self._piece_at[nodes]
            is_piece = (nodes >= 0) & (pieces >= 0)
            matches.append(
                (starts[is_piece], starts[is_piece] + length, pieces[is_piece])
            )
            can_extend = (nodes >= 0) & (remaining_bytes[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]

        start, end, piece = map(np.concatenate, zip(*matches))
        word = word_ids[start]
        shift = np.arange(len(words))
        first = offsets[:-1] + shift
        last = offsets[1:] + shift
        return Lattice(first, last, word, piece, start + word, end + word)

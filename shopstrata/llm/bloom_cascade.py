"""A Bloom filter cascade (Larisch et al., 2017): exact membership within a known universe of keys.

The first level stores the member keys. The second stores the first level's false positives from the
rest of the universe, the third stores the members that are false positives of the second, and so on
until a level has none. A key is a member if it matches an odd number of consecutive levels from the
first. This costs a few bytes per member, regardless of key length or universe size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, sha2, substring, unhex

from shopstrata.llm import ragged
from shopstrata.llm.set_sketch import mix64
from shopstrata.llm.tasks import MAX_SHARED_BYTES, map_batches, share
from shopstrata.sources.scratch import materialize

# Levels after the first have a false positive rate of 1 in 2**4, so few levels and jobs are needed.
_NUM_PROBES = 4


def fingerprint(key: Column) -> Column:
    """Hash a string key to the 16-byte fingerprint used by the cascade."""
    return unhex(substring(sha2(key, 256), 1, 32))


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. `number` seeds its hashes so levels have independent false positives."""

    number: int
    probes: int
    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys whose probed bits are all set."""
        matches = np.ones(len(keys), bool)
        for word_indices, masks in _iter_probe_positions(
            keys, self.number, self.probes, len(self.words)
        ):
            matches &= self.words[word_indices] & masks != 0
        return matches


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership filter for keys in the universe it was built from."""

    levels: tuple[BloomFilter, ...]

    @property
    def size(self) -> int:
        """Total size of all levels in bytes."""
        return sum(level.words.nbytes for level in self.levels)

    def lists(self, fingerprints: pa.Array) -> np.ndarray:
        """Return a boolean membership mask. Keys outside the universe may be false positives."""
        keys = _split_fingerprints(fingerprints)
        is_member = np.zeros(len(keys), bool)
        active_indices = np.arange(len(keys))
        for level in self.levels:
            active_indices = active_indices[level.may_hold(keys[active_indices])]
            is_member[active_indices] ^= True
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, first_probes: int = 12
) -> BloomCascade:
    """Build a cascade from two single-column DataFrames of fingerprints. Duplicates are allowed.

    The universe is scanned once, without a shuffle; only its member keys and about one in
    2**`first_probes` non-members reach later stages. Each level's bits are set on the executors,
    and only the finished level is collected, after checking that the cascade is still small
    enough to broadcast.
    """
    included = members = materialize(members.toDF("key").distinct())
    excluded, levels = universe.toDF("key"), []
    while key_count := included.count():
        probes = _NUM_PROBES if levels else first_probes
        word_count = ceil(key_count * probes / log(2) / 64)
        if BloomCascade(tuple(levels)).size + 8 * word_count > MAX_SHARED_BYTES:
            raise ValueError("The list is too long for one cascade; apply it in parts.")
        levels.append(_build_bloom_filter(included, len(levels), probes, word_count))
        false_positives = _apply_bloom_filter(excluded, levels[-1])
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                members, "key", "left_anti"
            )
        included, excluded = materialize(false_positives), included
    return BloomCascade(tuple(levels))


def _build_bloom_filter(
    members: DataFrame, level_index: int, probes: int, word_count: int
) -> BloomFilter:
    def compute_bit_masks(fingerprints: pa.Array) -> Iterator[np.ndarray]:
        return map(
            np.concatenate,
            zip(
                *_iter_probe_positions(
                    _split_fingerprints(fingerprints), level_index, probes, word_count
                )
            ),
        )

    masks_df = map_batches(members, "word bigint, mask bigint", compute_bit_masks)
    word_indices, masks = masks_df.groupBy("word").agg(bit_or("mask")).toArrow()
    words = np.zeros(word_count, np.int64)
    words[word_indices.to_numpy()] = masks.to_numpy()
    return BloomFilter(level_index, probes, words)


def _apply_bloom_filter(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    broadcast_filter = share(keys.sparkSession, bloom_filter)

    def filter_batch(fingerprints: pa.Array) -> list[pa.Array]:
        distinct = fingerprints.unique()
        return [
            distinct.filter(
                broadcast_filter.value.may_hold(_split_fingerprints(distinct))
            )
        ]

    return map_batches(keys, "key binary", filter_batch)


def _split_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return ragged.from_binary(fingerprints)[0].view("<u8").reshape(-1, 2)


def _iter_probe_positions(
    keys: np.ndarray, level_index: int, probes: int, word_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and bit masks of all keys for each probe."""
    for probe in range(probes):
        hashes = mix64(mix64(keys[:, 0] + (level_index << 32 | probe)) ^ keys[:, 1])
        bit_indices = (hashes % (64 * word_count)).view(np.int64)
        yield bit_indices >> 6, 1 << (bit_indices & 63)

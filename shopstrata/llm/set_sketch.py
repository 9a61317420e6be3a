"""SetSketch (Ertl, 2021): mergeable, locality-sensitive sketches for sets of 64-bit hashes.

Each element generates an exponentially distributed value per register. A register stores the
minimum, quantized on a logarithmic scale with base `BASE`. The sketch of a union is the
element-wise maximum of the sketches, and the probability that two sets match in a register is at
least their Jaccard similarity.
"""

import numpy as np

from shopstrata.llm import ragged

REGISTERS = 256
# With these values from the paper, 16 bits per register cover sets of 1 to 10**18 elements.
BASE, RATE = 1.001, 20.0
REGISTER_DTYPE = np.uint16

_POINT_BATCH_SIZE = 2**16
_SET_BATCH_SIZE = 256
_SEARCH_STEPS = 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of hashes. An empty set's registers are all 0."""
    minima = np.full((len(offsets) - 1, REGISTERS), np.inf)
    cumulative_cost = offsets + np.arange(len(offsets)) * (
        _POINT_BATCH_SIZE // _SET_BATCH_SIZE
    )
    for batch in ragged.slices(cumulative_cost, 2 * _POINT_BATCH_SIZE):
        batch_offsets = offsets[batch.start : batch.stop + 1]
        _update_register_minima(
            minima[batch],
            elements[batch_offsets[0] : batch_offsets[-1]],
            ragged.segment_ids(batch_offsets),
        )
    levels = np.floor(1 - np.log(minima / (RATE * REGISTERS)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches into a single sketch of the union of their sets."""
    return sketches.max(axis=0, initial=0)


class JointEstimate:
    """Maximum-likelihood Jaccard estimator for pairs of sketched sets with known cardinalities.

    Uses the number of registers where the left sketch is above, below or equal to the right one.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._higher = np.count_nonzero(left > right, axis=1)
        self._lower = np.count_nonzero(left < right, axis=1)
        self._share = left_sizes / (left_sizes + right_sizes)
        self._highest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of `similarity` for each pair, up to a constant."""
        left_fraction = self._share
        right_fraction = 1 - self._share
        p_higher = _higher_register_probability(
            left_fraction - right_fraction * similarity
        )
        p_lower = _higher_register_probability(
            right_fraction - left_fraction * similarity
        )
        equal_term = (REGISTERS - self._higher - self._lower) * np.log1p(
            -p_higher - p_lower
        )
        return (
            self._higher * np.log(p_higher) + self._lower * np.log(p_lower) + equal_term
        )

    def likeliest(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisection (the log-likelihood is concave)."""
        low = np.zeros(len(self._share))
        high = self._highest
        for _ in range(_SEARCH_STEPS):
            mid = (low + high) / 2
            epsilon = (high - low) / 1000
            is_increasing = self.log_likelihood(mid + epsilon) > self.log_likelihood(
                mid
            )
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def may_reach(self, threshold: float, risk: float) -> np.ndarray:
        """Return a mask of the pairs whose similarity may meet `threshold`.

        A pair is rejected if its estimate is below `threshold` and the likelihood ratio of
        `threshold` to that estimate is below `risk`.
        """
        estimate = self.likeliest()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        return (estimate >= threshold) | (log_ratio >= np.log(risk))


def _higher_register_probability(excess: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.maximum(excess, 1e-12) * (BASE - 1) / BASE) / np.log(BASE)


def _update_register_minima(
    minima: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update `minima` in place from ascending, exponentially spaced points drawn per element.

    Each point updates a random register. Sampling stops for an element once its points are too
    large to lower any register of its set, so a set with n elements and m registers needs about
    n + m log m points instead of n * m.
    """
    last_points = np.zeros(len(elements))
    num_drawn = 0
    flat_minima = minima.reshape(-1)
    while len(elements):
        batch_size = np.clip(_POINT_BATCH_SIZE // len(elements), 1, 1 + num_drawn // 2)
        seeds = mix64(
            np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
        )
        bits = mix64(elements + seeds[:, None])
        points = -np.log(((bits >> 12).view(np.int64) + 0.5) * 2.0**-52)
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        register_ids = set_ids * REGISTERS + (bits & (REGISTERS - 1)).view(np.int64)
        np.minimum.at(flat_minima, register_ids.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        num_drawn += batch_size

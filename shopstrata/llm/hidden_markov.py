"""Forward-backward algorithm for a hidden Markov model over integer symbols (Rabiner, 1989).

Forward probabilities are normalized at every time step to avoid underflow on long sequences; the
product of the scaling factors is the exact likelihood. Each step is vectorized across the batch.
"""

from dataclasses import dataclass

import numpy as np

from shopstrata.llm import ragged


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial, transition and emission probabilities, each with one column per state."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(
        cls,
        symbol_weights: np.ndarray,
        states: int,
        seed: int,
        persistence: float = 0.9,
    ) -> "HiddenMarkovModel":
        """Initialize a model with sticky states and emissions perturbed from `symbol_weights`.

        Sticky states quickly specialize in features that span many words: language and style.
        """
        noise = np.random.default_rng(seed).lognormal(
            size=(len(symbol_weights), states)
        )
        emissions = symbol_weights[:, None] * noise
        transitions = persistence * np.eye(states) + (1 - persistence) / states
        return cls(
            np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Estimate a model from summed `expected_counts`, spreading one pseudocount over each row."""
        states = counts.shape[1]
        initial, transitions, emissions = np.split(counts + 1 / states, [1, 1 + states])
        return cls(
            initial[0] / initial.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        )

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each non-empty sequence's natural log-likelihood, marginalized over state paths."""
        order, step_offsets = _time_major_indices(offsets)
        scales = np.empty(len(symbols))
        scales[order] = self._forward(symbols[order], step_offsets)
        return ragged.segment_sums(np.log(scales), offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the Baum-Welch expected counts.

        The result stacks one row of initial counts, one row of transition counts per state and
        one row of emission counts per symbol.
        """
        order, step_offsets = _time_major_indices(offsets)
        symbols = symbols[order].astype(np.intp)
        states = len(self.initial)
        posteriors = np.empty((len(symbols), states))
        scales = self._forward(symbols, step_offsets, posteriors)

        transition_sums = np.zeros((states, states))
        transitions_t = np.ascontiguousarray(self.transitions.T)
        backward = np.ones((step_offsets[1], states))
        for step in range(len(step_offsets) - 2, 0, -1):
            prev_start, start, end = step_offsets[step - 1 : step + 2]
            n_active = end - start
            weighted_backward = self.emissions.take(symbols[start:end], axis=0)
            weighted_backward *= backward[:n_active]
            weighted_backward /= scales[start:end, None]
            prev_probs = posteriors[prev_start : prev_start + n_active]
            transition_sums += prev_probs.T @ weighted_backward
            prev_probs *= np.matmul(
                weighted_backward, transitions_t, out=backward[:n_active]
            )

        emission_counts = [
            np.bincount(symbols, column, len(self.emissions)) for column in posteriors.T
        ]
        initial_counts = posteriors[: step_offsets[1]].sum(axis=0)
        return np.vstack(
            [
                initial_counts,
                transition_sums * self.transitions,
                np.column_stack(emission_counts),
            ]
        )

    def _forward(
        self,
        symbols: np.ndarray,
        step_offsets: list[int],
        forward_out: np.ndarray | None = None,
    ) -> np.ndarray:
        """Run the forward pass and return each symbol's probability given the preceding symbols.

        If provided, `forward_out` is filled with the scaled forward probabilities.
        """
        scales = np.empty(len(symbols))
        ones = np.ones(len(self.initial))
        predicted = np.tile(self.initial, (step_offsets[1], 1))
        for start, end in zip(step_offsets, step_offsets[1:]):
            forward = self.emissions.take(symbols[start:end], axis=0)
            forward *= predicted[: end - start]
            forward /= np.dot(forward, ones, out=scales[start:end])[:, None]
            if forward_out is not None:
                forward_out[start:end] = forward
            predicted = forward.dot(self.transitions)
        return scales


def _time_major_indices(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the indices that put symbols in time-major order, and the offset of each time step.

    Sequences are sorted by descending length, so the active ones are always a step's first rows.
    """
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = ragged.lengths_to_offsets(n_active)
    return (
        starts[ragged.concat_ranges(0, n_active)] + ragged.segment_ids(step_offsets),
        step_offsets.tolist(),
    )

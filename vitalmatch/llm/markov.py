"""The scaled forward-backward algorithm (Rabiner, 1989), vectorized over one task's sequences.

Sequences are passed as a flat symbol array and an array of nonzero lengths. They are processed as a
batch, sorted by descending length, so each time step is one matrix product over active sequences.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np


class HiddenMarkovChain:
    """HMM start, transition and emission parameters as views of a matrix with one row per state.

    ``transitions[i, j]`` is the transition from state ``i`` to ``j``, and ``emissions[i, s]`` is
    the emission of symbol ``s`` in state ``i``. Probabilities and expected counts share this layout.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        self.matrix = matrix
        self.start, self.transitions, self.emissions = np.hsplit(
            matrix, [1, 1 + len(matrix)]
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        positions, time_major, offsets = _time_major_layout(symbols, lengths)
        scales = np.empty(len(symbols))
        for step, *_, scale in self._forward(time_major, offsets):
            scales[step] = scale
        return np.add.reduceat(
            np.log10(scales)[positions], np.cumsum(lengths) - lengths
        )

    def add_expected_counts(
        self, counts: "HiddenMarkovChain", symbols: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Add the expected start, transition and emission counts to ``counts`` in place."""
        _, time_major, offsets = _time_major_layout(symbols, lengths)
        n_states = len(self.matrix)
        posteriors = np.empty((n_states, len(symbols)))
        transition_sums = np.zeros((n_states, n_states))
        next_message = np.empty((n_states, 0), self.matrix.dtype)
        for step, alpha, emission_probs, scale in reversed(
            list(self._forward(time_major, offsets))
        ):
            has_next = np.s_[:, : next_message.shape[1]]
            beta = self.transitions @ next_message
            transition_sums += alpha[has_next] @ next_message.T
            alpha[has_next] *= beta
            emission_probs[has_next] *= beta
            posteriors[:, step], next_message = alpha, emission_probs * (1 / scale)

        counts.start += posteriors[:, : len(lengths)].sum(axis=1, keepdims=True)
        counts.transitions += transition_sums * self.transitions
        for emission_counts, weights in zip(counts.emissions, posteriors):
            emission_counts += np.bincount(time_major, weights, len(emission_counts))

    def _forward(self, time_major: np.ndarray, offsets: list[int]) -> Iterator[tuple]:
        """Yield each time step's slice, forward and emission probabilities, and scaling factors."""
        predicted = self.start
        for start, stop in pairwise(offsets):
            emission_probs = self._by_symbol.take(
                time_major[start:stop], axis=0
            ).T.copy()
            alpha = emission_probs * predicted[:, : stop - start]
            scale = alpha.sum(axis=0)
            alpha *= 1 / scale
            predicted = self.transitions.T @ alpha
            yield slice(start, stop), alpha, emission_probs, scale

    @cached_property
    def _by_symbol(self) -> np.ndarray:
        return self.emissions.T.copy()


def _time_major_layout(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return each symbol's time-major position, the reordered symbols and the time step offsets."""
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = np.arange(len(symbols)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    offsets = np.append(0, np.cumsum(np.bincount(time_steps)))
    positions = offsets[time_steps] + np.repeat(ranks, lengths)
    time_major = np.empty(len(symbols), np.intp)
    time_major[positions] = symbols
    return positions, time_major, offsets.tolist()

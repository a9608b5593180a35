"""Scaled forward-backward algorithm for a hidden Markov model, vectorised across sequences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Pseudocount added to every expected count to avoid zero probabilities.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class Hmm:
    """HMM parameters, with one row per state holding its initial, transition and emission probabilities."""

    table: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Hmm":
        """Build a model from expected counts in the same layout as ``table`` (the M-step)."""
        initial, transitions, emissions = cls(counts + _SMOOTHING).parts()
        normalized = (
            part / part.sum(axis=1, keepdims=True) for part in (transitions, emissions)
        )
        return cls(np.hstack([initial / initial.sum(), *normalized]))

    def parts(self) -> list[np.ndarray]:
        """Return views of the initial probability column, the transition matrix and the emission matrix."""
        return np.hsplit(self.table, [1, 1 + len(self.table)])

    def log_likelihoods(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the exact log10 probability of each ``symbols[start:start + length]``, summed over all state paths."""
        order = np.argsort(-lengths)
        totals = np.zeros(len(lengths))
        for _, _, _, scales in self._forward(symbols, starts[order], lengths[order]):
            totals[: len(scales)] += np.log10(scales)
        return totals[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute expected initial, transition and emission counts in the same layout as ``table`` (the E-step)."""
        order = np.argsort(-lengths)
        transitions = self.parts()[1].copy()
        steps = list(self._forward(symbols, starts[order], lengths[order]))
        transition_weights = np.zeros(transitions.shape)
        backward_message = transitions[:, :0]
        for _, emission_probs, state_probs, scales in reversed(steps):
            active = slice(backward_message.shape[1])
            transition_weights += state_probs[:, active] @ backward_message.T
            beta = transitions @ backward_message
            state_probs[:, active] *= beta
            emission_probs[:, active] *= beta
            backward_message = emission_probs / scales

        observations, posteriors = (
            np.concatenate([step[index] for step in steps], axis=-1) for index in (0, 2)
        )
        emission_counts = [
            np.bincount(observations, weights, self.parts()[2].shape[1])
            for weights in posteriors
        ]
        return np.hstack(
            [
                steps[0][2].sum(axis=1, keepdims=True),
                transition_weights * transitions,
                emission_counts,
            ]
        )

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's observations, emission probabilities, filtered state probabilities and scaling factors.

        Sequences must be sorted longest first, one per column, so the active ones are always the leading columns.
        """
        initial, transitions, emissions = (part.copy() for part in self.parts())
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        priors = np.repeat(initial, len(starts), axis=1)
        for step, num_active in enumerate(active_counts.tolist()):
            observations = symbols[starts[:num_active] + step].astype(np.intp)
            emission_probs = emissions.take(observations, axis=1)
            state_probs = priors[:, :num_active] * emission_probs
            scales = state_probs.sum(axis=0)
            state_probs /= scales
            priors = transitions.T @ state_probs
            yield observations, emission_probs, state_probs, scales

"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

import numpy as np

from rainfare.llm.batches import cumulative_offsets, expand_ranges


class ForwardBackwardLattice:
    """Forward and backward messages for a batch of sequences with the given `lengths`.

    `emissions` has one row of label scores per position, with sequences concatenated, and `transitions[a, b]` scores
    label b following label a. Positions are packed by time step, longest sequence first, so that each step is one
    matrix product across all sequences. Messages are normalised at every step to prevent underflow on long sequences.
    """

    def __init__(
        self, emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ):
        self._steps = expand_ranges(np.zeros_like(lengths), lengths)
        step_offsets = cumulative_offsets(np.bincount(self._steps))
        self._places = step_offsets[self._steps] + np.argsort(
            np.argsort(-lengths, kind="stable")
        ).repeat(lengths)
        self._moves = np.exp(transitions - transitions.max()).astype(emissions.dtype)
        self._forward = np.empty(emissions.shape, emissions.dtype)
        self._forward[self._places] = np.exp(
            emissions - emissions.max(axis=1, keepdims=True)
        )
        self._backward = self._forward.copy()
        self._marginals = np.ones_like(self._forward)
        self._pass_messages(step_offsets.tolist())

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position, given the full sequence."""
        return self._marginals.take(self._places, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        non_initial = np.flatnonzero(self._steps)
        forward = self._forward[self._places[non_initial - 1]]
        backward = self._backward[self._places[non_initial]]
        totals = (forward @ self._moves * backward).sum(axis=1, keepdims=True)
        return (forward / totals).T @ backward * self._moves

    def _pass_messages(self, step_offsets: list[int]) -> None:
        ones = np.ones((len(self._moves), 1), self._moves.dtype)
        reverse_transitions = self._moves.T.copy()
        for prev_start, start, end in zip(
            step_offsets, step_offsets[1:], step_offsets[2:]
        ):
            message = self._forward[start:end]
            message *= self._forward[prev_start : prev_start + end - start].dot(
                self._moves
            )
            message /= message.dot(ones)
        for prev_start, start, end in reversed(
            list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))
        ):
            message = self._backward[start:end].dot(reverse_transitions)
            message /= message.dot(ones)
            self._marginals[prev_start : prev_start + end - start] = message
            self._backward[prev_start : prev_start + end - start] *= message
        self._marginals *= self._forward
        self._marginals /= self._marginals.dot(ones)

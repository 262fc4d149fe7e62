"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints, with batched range search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_VANTAGE_TRIALS = 4


class _Split(NamedTuple):
    vantage: np.uint64
    radius: int
    inner: "_Split | int"
    outer: "_Split | int"


class VantageTree:
    """Recursively partitions `fingerprints` by Hamming distance to a vantage point, using only the bits in `mask`.

    `leaves` holds each leaf's indices. A leaf exceeds `leaf_size` only if its masked fingerprints are identical.
    """

    def __init__(self, fingerprints: np.ndarray, mask: int, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self._mask = np.uint64(mask)
        self._root = self._grow(
            fingerprints,
            np.arange(len(fingerprints)),
            leaf_size,
            np.random.default_rng(0),
        )

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf index with the indices of the queries that may have a match within `max_distance` in it.

        By the triangle inequality, the distances from a query and its match to a vantage point differ by at most
        `max_distance`. Only queries that close to a split boundary descend into both subtrees, so with a
        `max_distance` of zero each query reaches exactly one leaf.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, int):
                yield node, query_indices
                continue
            distances = self._distances(queries[query_indices], node.vantage)
            stack.append(
                (node.outer, query_indices[distances > node.radius - max_distance])
            )
            stack.append(
                (node.inner, query_indices[distances <= node.radius + max_distance])
            )

    def _distances(self, fingerprints: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((fingerprints ^ vantage) & self._mask)

    def _grow(
        self,
        fingerprints: np.ndarray,
        indices: np.ndarray,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> _Split | int:
        if len(indices) > leaf_size:
            subset = fingerprints[indices]
            min_child_size, radius, vantage = max(
                self._best_cut(subset, candidate)
                for candidate in rng.choice(subset, _VANTAGE_TRIALS)
            )
            if min_child_size:
                is_inner = self._distances(subset, vantage) <= radius
                children = [
                    self._grow(fingerprints, indices[side], leaf_size, rng)
                    for side in (is_inner, ~is_inner)
                ]
                return _Split(vantage, radius, *children)
        self.leaves.append(indices)
        return len(self.leaves) - 1

    def _best_cut(
        self, fingerprints: np.ndarray, vantage: np.uint64
    ) -> tuple[int, int, np.uint64]:
        inner_sizes = np.cumsum(np.bincount(self._distances(fingerprints, vantage)))
        min_child_sizes = np.minimum(inner_sizes, len(fingerprints) - inner_sizes)
        return int(min_child_sizes.max()), int(min_child_sizes.argmax()), vantage

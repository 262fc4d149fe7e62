"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort orders suffixes by their first few bytes. Groups that are still tied are sorted with blind tries,
which store only the positions where suffixes differ and so skip long common prefixes. Every step is vectorised
across all groups.
"""

import numpy as np

SHALLOW_SORT_BYTES = 16

_WORD_BYTES = 8
_PREFIX_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * count) for count in range(_WORD_BYTES + 1)], np.uint64
)
_SENTINEL_POSITION = np.iinfo(np.int64).max


class Suffixes:
    """The suffixes of the byte array `data` that begin at `starts`, each truncated to its entry in `lengths`."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.lengths = starts, lengths
        self._bytes = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
        self._words = np.ndarray(len(data) + 1, ">u8", self._bytes, strides=(1,))

    def word(self, ids: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Read eight bytes at offset `depth` as an order-preserving big-endian integer, zero-padded past the end."""
        lengths = self.lengths[ids]
        depth = np.minimum(depth, lengths)
        return (
            self._words[self.starts[ids] + depth]
            & _PREFIX_MASKS[np.minimum(lengths - depth, _WORD_BYTES)]
        )

    def bit(self, ids: np.ndarray, position: np.ndarray) -> np.ndarray:
        return (
            self._bytes[self.starts[ids] + (position >> 3)] >> (7 - (position & 7))
        ) & 1

    def first_difference(self, ids: np.ndarray, other_ids: np.ndarray) -> np.ndarray:
        """Return each pair's first differing bit position past the shallow depth, or the sentinel if there is none."""
        positions = np.full(len(ids), _SENTINEL_POSITION)
        tied = np.arange(len(ids))
        for depth in range(SHALLOW_SORT_BYTES, self.lengths[ids].max(), _WORD_BYTES):
            difference = self.word(ids[tied], depth) ^ self.word(other_ids[tied], depth)
            differs = difference != 0
            smeared_bits = difference[differs]
            for shift in (1, 2, 4, 8, 16, 32):
                smeared_bits |= smeared_bits >> shift
            positions[tied[differs]] = 8 * (depth + _WORD_BYTES) - np.bitwise_count(
                smeared_bits
            ).astype(np.int64)
            tied = tied[~differs]
        return positions


def rank_suffixes(suffixes: Suffixes, buckets: np.ndarray) -> np.ndarray:
    """Return each suffix's rank in the suffix array, ordered by bucket and then by bytes. Ties share the lowest rank.

    All suffixes in a bucket must have the same length.
    """
    # Randomise the order so that any member of a group is an unbiased pivot.
    ids = np.random.default_rng(0).permutation(len(buckets))
    ids = ids[np.argsort(buckets[ids])]
    sorted_buckets = buckets[ids]
    is_group_start = np.ones(len(ids), bool)
    is_group_start[1:] = sorted_buckets[1:] != sorted_buckets[:-1]
    groups = np.cumsum(is_group_start) - 1
    ranks = np.empty(len(ids), np.int64)
    ranks[ids] = np.flatnonzero(is_group_start)[groups]
    tied_ids = _multikey_quicksort(suffixes, ids, groups, ranks)
    if len(tied_ids):
        ranks[tied_ids] += _BlindTries(suffixes, tied_ids, ranks[tied_ids]).places()
    return ranks


def _multikey_quicksort(
    suffixes: Suffixes, ids: np.ndarray, groups: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Refine `ranks` in place up to the shallow depth, and return the ids of the suffixes that are still tied."""
    depths = np.zeros(groups.max(initial=-1) + 1, np.int64)
    deep_sort_ids = [ids[:0]]
    while len(ids):
        words = suffixes.word(ids, depths[groups])
        pivots = np.empty(len(depths), np.uint64)
        pivots[groups] = words
        pivots = pivots[groups]
        partitions = 3 * groups + (words >= pivots) + (words > pivots)
        sizes = np.bincount(partitions, minlength=3 * len(depths)).reshape(-1, 3)
        ranks[ids] += (sizes.cumsum(axis=1) - sizes).ravel()[partitions]
        depths = (depths[:, None] + [0, _WORD_BYTES, 0]).ravel()
        is_tied = sizes.ravel() > 1
        is_shallow = is_tied & (depths < SHALLOW_SORT_BYTES)
        deep_sort_ids.append(ids[(is_tied & ~is_shallow)[partitions]])
        is_active = is_shallow[partitions]
        ids = ids[is_active]
        groups = (np.cumsum(is_shallow) - 1)[partitions[is_active]]
        depths = depths[is_shallow]
    return np.concatenate(deep_sort_ids)


class _BlindTries:
    """One binary blind trie per group. Each internal node stores only the bit position it tests.

    The link array starts with the roots, followed by two child links per internal node. A link holds either an
    internal node's index or, for a leaf, the bitwise complement of its suffix id.
    """

    def __init__(self, suffixes: Suffixes, ids: np.ndarray, groups: np.ndarray):
        _, first_indices, self._roots = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self._suffixes = suffixes
        self._ids = ids
        self._tries = len(first_indices)
        self._links = ~ids[first_indices]
        self._tested_bits = np.empty(0, np.int64)
        pending = np.delete(np.arange(len(ids)), first_indices)
        while len(pending):
            pending = self._insert(pending)

    def places(self) -> np.ndarray:
        """Return each suffix's rank within its group, by summing the left subtree sizes wherever it branches right."""
        ranks = np.zeros(len(self._ids), np.int64)
        members = np.arange(len(self._ids))
        links = self._roots
        while len(members):
            nodes = self._links[links]
            members = members[nodes >= 0]
            nodes = nodes[nodes >= 0]
            directions = self._suffixes.bit(
                self._ids[members], self._tested_bits[nodes]
            )
            ranks[members] += (
                directions
                * np.bincount(nodes[directions == 0], minlength=len(self._tested_bits))[
                    nodes
                ]
            )
            links = self._tries + 2 * nodes + directions
        return ranks

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Compare each suffix with the leaf it reaches, insert at most one node per link, and return those still pending."""
        leaves = ~self._links[
            self._descend(pending, np.full(len(pending), _SENTINEL_POSITION))
        ]
        bit_positions = self._suffixes.first_difference(self._ids[pending], leaves)
        pending = pending[bit_positions != _SENTINEL_POSITION]
        bit_positions = bit_positions[bit_positions != _SENTINEL_POSITION]
        links, selected = np.unique(
            self._descend(pending, bit_positions), return_index=True
        )
        inserted_ids = self._ids[pending[selected]]
        bit_positions = bit_positions[selected]
        children = np.column_stack([~inserted_ids, self._links[links]])
        is_right_child = self._suffixes.bit(inserted_ids, bit_positions) == 1
        children[is_right_child] = children[is_right_child, ::-1]
        self._links[links] = len(self._tested_bits) + np.arange(len(links))
        self._links = np.concatenate([self._links, children.ravel()])
        self._tested_bits = np.concatenate([self._tested_bits, bit_positions])
        return np.delete(pending, selected)

    def _descend(self, members: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the link at which each member reaches a leaf, or a node that tests its stop bit or a later one."""
        links = self._roots[members]
        active = np.arange(len(members))
        while len(active):
            nodes = self._links[links[active]]
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            before_stop = self._tested_bits[nodes] < stop_bits[active]
            active = active[before_stop]
            nodes = nodes[before_stop]
            directions = self._suffixes.bit(
                self._ids[members[active]], self._tested_bits[nodes]
            )
            links[active] = self._tries + 2 * nodes + directions
        return links

"""Vectorised tokenisation of text batches, so that classifiers can hash features without looping over words."""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from rainfare.llm.batches import cumulative_offsets, find_runs, splitmix64

_MAX_LETTER_CODE_POINT = 0x33480
_HASH_BASE = 0x9E3779B97F4A7C15
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]|\Z")

# Maps each letter to its lowercase code point, and every other character to zero.
_LOWERCASE_TABLE = np.array(
    [
        ord(c.lower()[0]) if c.isalpha() else 0
        for c in map(chr, range(_MAX_LETTER_CODE_POINT + 1))
    ],
    np.uint32,
)


class WordBatch:
    """The words (runs of letters) in a batch of texts, stored in `codes` as lowercase code points surrounded by zeros.

    Word i spans `codes[starts[i]:ends[i]]` and belongs to text `text_of[i]`. Text t begins at `text_starts[t]`
    and has `counts[t]` words.
    """

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32
        )
        self.codes = _LOWERCASE_TABLE.take(code_points, mode="clip")
        boundaries = np.flatnonzero(np.diff(self.codes != 0)) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = 1 + cumulative_offsets([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
        self._sums = np.cumsum(self.codes * powers)
        self._shifts = powers[::-1] * np.uint64(
            pow(_HASH_BASE, -len(code_points), 2**64)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each slice of `codes`. Start offsets must be at least 1."""
        return splitmix64(
            (self._sums[ends - 1] - self._sums[starts - 1]) * self._shifts[starts]
        )

    def whole(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def prefixes(self, length: int) -> np.ndarray:
        return self.hashes(
            self.starts, np.minimum(self.starts + length, self.ends)
        ) + np.uint64(length)

    def suffixes(self, length: int) -> np.ndarray:
        return self.hashes(
            np.maximum(self.ends - length, self.starts), self.ends
        ) - np.uint64(length)


def iter_word_batches(
    texts: Sequence[str], chars: int = 2**17
) -> Iterator[tuple[WordBatch, np.ndarray, np.ndarray]]:
    """Tokenise one or more texts in batches of about `chars` characters, splitting longer texts at word boundaries.

    Yields each batch with every word's source text index and the offset that maps its `starts` and `ends` to that text.
    """
    chunks = []
    for i, text in enumerate(texts):
        split_points = sorted(
            {
                _NON_LETTER_PATTERN.search(text, position).start()
                for position in range(chars, len(text), chars)
            }
        )
        chunks += [
            (i, start, end) for start, end in pairwise([0, *split_points, len(text)])
        ]
    text_indices, starts, ends = np.array(chunks).T
    for first, last in find_runs(cumulative_offsets(ends - starts)[:-1] // chars):
        words = WordBatch([texts[i][start:end] for i, start, end in chunks[first:last]])
        offsets = starts[first:last] - words.text_starts[:-1]
        yield words, text_indices[first:last][words.text_of], offsets[words.text_of]

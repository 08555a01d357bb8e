"""Hashes of words and of runs of words, for many texts at once.

Both are polynomials modulo 2**64 that a running sum evaluates for every
position together, followed by a mixing step.  They depend on the words only,
so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACES = bytes([32, *range(9, 14)])
#: Bytes of text hashed together; a longer text is hashed alone.
CHUNK = 2_000_000

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    """A number for each byte; 0 for white space.  ``lower`` gives A-Z the
    numbers of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_WORD_BASE))
    if lower:
        values[65:91] = values[97:123]
    values[list(SPACES)] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def runs(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int = _WORD_BASE) -> np.ndarray:
    """Polynomial of ``values[start:stop]`` for each run, wherever it lies."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    # An odd base has an inverse modulo 2**64, which moves each run to place 0.
    shift = _powers(pow(base, -1, 2 ** 64), len(values) + 1)
    return mix((sums[stops] - sums[starts]) * shift[starts])


class Words:
    """Words of several texts: ``hashes`` of all in order, ``first`` word of
    each text (and the total at the end)."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
        values = _byte_values(lower)[data]
        inside = np.concatenate([[False], values != 0])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, stops = edges[::2], edges[1::2]
        self.hashes = runs(values, starts, stops, _BYTE_BASE)
        begin = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.first = np.searchsorted(starts, begin)

    def windows(self, length: int) -> np.ndarray:
        """A hash for each run of ``length`` words by its first word, across
        texts too; see ``whole``."""
        n = max(0, len(self.hashes) - length + 1)
        starts = np.arange(n)
        return runs(self.hashes, starts, starts + length)

    def text_of(self, n: int) -> np.ndarray:
        """The text to which each of the first ``n`` words belongs."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))[:n]

    def whole(self, length: int) -> np.ndarray:
        """Whether each window of ``windows(length)`` lies in one text."""
        n = max(0, len(self.hashes) - length + 1)
        text = self.text_of(len(self.hashes))
        return text[:n] == text[length - 1:length - 1 + n]


def chunks(texts: list[bytes]) -> Iterator[slice]:
    """Slices of ``texts`` with about ``CHUNK`` bytes each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if size:
        yield slice(start, len(texts))

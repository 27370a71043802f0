"""Hashes of byte ranges, vectorised: one pass over a text, then any range in constant time."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Made once: for short texts, making them takes as long as using them.
_HALF, _SHIFT = np.uint64(32), np.uint64(29)
_FIRST, _SECOND = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    v = values ^ (values >> _HALF)
    v *= _FIRST
    v ^= v >> _SHIFT
    v *= _SECOND
    v ^= v >> _HALF
    return v


_BYTES = mix64(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _reserve(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


class RangeHasher:
    """Hashes of ranges of one byte string; equal content gives equal hashes anywhere.

    With ``fold_case``, A-Z hash like a-z.
    """

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        _reserve(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _BYTES)[data] * _powers[:len(data)], out=self._sums[1:])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every range of ``length`` bytes, by start."""
        sums = self._sums
        return mix64((sums[length:] - sums[:len(sums) - length]) * _inverses[:len(sums) - length])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * _inverses[starts])


_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of all words, which end at spaces and ASCII control white space; A-Z count as a-z."""
    white = np.concatenate([[True], _WHITE[data], [True]])
    edges = np.flatnonzero(white[1:] != white[:-1])
    return RangeHasher(data, fold_case=True).ranges(edges[::2], edges[1::2]), edges[::2]

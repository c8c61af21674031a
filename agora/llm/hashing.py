"""Vectorised 64-bit hashes of byte ranges and words.

A text's prefix sums of a polynomial modulo 2**64 give the hash of any byte
range in constant time, so the functions here hash all windows, words or word
shingles of a text with a few numpy operations. Equal ranges have equal hashes;
different ones share a hash with a probability of about 2**-64 for each pair.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class RangeHash:
    """Hashes of any byte range of one text."""

    def __init__(self, data: np.ndarray) -> None:
        ups, self._downs = _powers_up_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * ups[:-1], dtype=np.uint64, out=self._sums[1:])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every range of ``length`` bytes, by start."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._downs[:n])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each range from a start to its exclusive end."""
        return mix((self._sums[ends] - self._sums[starts]) * self._downs[starts] + (ends - starts).astype(np.uint64))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the runs without ASCII white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD.take(data)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; every other byte as it is."""
    return _LOWER.take(data)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` lower-cased words.

    A text with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    data = lower_ascii(np.frombuffer(text, np.uint8))
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    hashes = RangeHash(data).ranges(starts, ends)
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k : count + k]
    return distinct(mix(total))

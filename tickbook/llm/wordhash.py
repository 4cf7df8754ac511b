"""Words of a text and Rabin-Karp hashes of its words and word windows, in numpy.

A rolling hash is a polynomial in an odd base over 64-bit integers, so the hash of any
stretch is the difference of two prefix sums times a power of the base's inverse. Every
byte first becomes a random 64-bit number, and a final mix spreads the low bits. Two
different stretches share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C13 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 64, 256, dtype=np.uint64)

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
"""Words end at a space or at any of the characters 9 to 13."""

ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
"""Words hold ASCII letters and digits and all characters beyond ASCII."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of a number modulo 2**64, computed as far as they are needed."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            factors = np.full(max(n, 4096, 2 * len(self.values)), self.base, np.uint64)
            factors[0] = 1
            self.values = np.cumprod(factors, dtype=np.uint64)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit number's bits over all of its bits (one to one)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _prefix(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _UP.upto(len(values)), dtype=np.uint64, out=sums[1:])
    return sums


def word_bounds(data: bytes, member: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of ``member`` bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = member[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, with ASCII capitals taken as small letters if ``lower``."""
    table = _BYTES[_LOWER] if lower else _BYTES
    raw, out, i = np.frombuffer(data, np.uint8), np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        first = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, first + BLOCK, side="right")))
        s, e = starts[i:j] - first, ends[i:j] - first
        sums = _prefix(table[raw[first:first + int(e[-1])]])
        out[i:j] = (sums[e] - sums[s]) * _DOWN.upto(int(s[-1]) + 1)[s]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each window of ``size`` consecutive words; none for fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(n, np.uint64)
    for i in range(0, n, BLOCK):
        j = min(n, i + BLOCK)
        sums = _prefix(words[i:j + size - 1])
        out[i:j] = (sums[size:] - sums[:-size]) * _DOWN.upto(j - i)
    return mix(out + np.uint64(size))

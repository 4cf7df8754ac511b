"""HyperMinHash signatures of sets of word shingles.

A set's hashes are dealt to buckets. Each bucket keeps its smallest hash in 16 bits: the
number of leading zeros and the bits that follow them. Equal registers in the same buckets
estimate the Jaccard similarity, less the rate at which different hashes share a register.
"""

from __future__ import annotations

import numpy as np

from tickbook.llm.wordhash import mix, window_hashes, word_bounds, word_hashes

SHINGLE = 5
BUCKETS, BUCKET_BITS, ROWS = 128, 7, 4
BANDS = BUCKETS // ROWS
"""Two sets of similarity 0.75 share none of 32 bands of 4 registers with a chance of 5e-6."""
MANTISSA = 10

_random = np.random.Generator(np.random.PCG64(31))
_PROBES = np.argsort(_random.random((BUCKETS, BUCKETS)), axis=1).astype(np.int16)
_BAND_KEYS = _random.integers(1, 1 << 64, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of 5 words, ASCII capitals as small ones.

    A shorter text is one shingle; one without words has none.
    """
    if not text:
        return np.empty(0, np.uint64)
    words = word_hashes(text, *word_bounds(text), lower=True)
    return distinct(window_hashes(words, min(SHINGLE, max(1, len(words)))))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values, each once."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]]


def signature(shingles: np.ndarray) -> np.ndarray:
    """One 16-bit register per bucket, of a set that isn't empty.

    An empty bucket takes the register of the first filled one in an order of its own, which
    keeps the chance that two sets agree there equal to their similarity.
    """
    buckets = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    rest = (shingles[first] << np.uint64(BUCKET_BITS)) | np.uint64((1 << BUCKET_BITS) - 1)
    zeros = np.uint64(64) - np.frexp((rest >> np.uint64(11)).astype(np.float64) + 0.5)[1].astype(np.uint64) - np.uint64(11)
    tail = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA)
    filled, found = buckets[first], (zeros << np.uint64(MANTISSA) | tail).astype(np.uint16)
    if len(filled) == BUCKETS:
        return found
    registers, empty = np.zeros(BUCKETS, np.uint16), np.ones(BUCKETS, bool)
    registers[filled], empty[filled] = found, False
    registers[empty] = found[np.argmin(_PROBES[empty][:, filled], axis=1)]
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band; equal bands of two sets have equal keys."""
    sums = (registers.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * _BAND_KEYS
    return mix(sums.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _collision_rate() -> float:
    """Chance that the smallest hashes of two different sets of a few per bucket share a register."""
    levels = np.arange(1, 40)
    return float((0.25 ** levels).sum() / (1 << MANTISSA))


COLLISIONS = _collision_rate()


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Collision-corrected Jaccard similarity of pairs of signatures (one per row)."""
    return ((a == b).mean(axis=-1) - COLLISIONS) / (1 - COLLISIONS)


def least_estimate(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Estimates below this rule a pair out: six standard errors under the similarity."""
    return similarity - 6 * np.sqrt(similarity * (1 - similarity) / np.minimum(BUCKETS, np.maximum(1, sizes)))

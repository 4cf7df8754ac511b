"""Counting quotient filters: compact, lossless counters of packed word-id phrases.

A phrase's word ids are packed side by side into a number, which an invertible permutation
spreads evenly over its range. The leading bits, the quotient, name a shard and a slot
within it and are never stored; the rest, the full remainder, is. So equal remainders in a
slot mean equal phrases, and every phrase can be read back. A filter keeps its remainders
sorted, so filters of one shard merge by sorting and adding.
"""

from __future__ import annotations

import numpy as np

from tickbook.llm.wordhash import mix

FACTORS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
FIELDS = "slot_bits int, marks binary, remainders binary, seconds binary, counts binary, large binary"
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def layout(size: int, bits: int) -> tuple[int, int]:
    """How many of ``size`` ids of ``bits`` bits the first number holds, and its width."""
    first = min(size, 64 // bits)
    return first, first * bits


def _mask(width: int) -> np.uint64:
    return ONES >> np.uint64(64 - width)


def permuted(first: np.ndarray, second: np.ndarray | None, width: int) -> np.ndarray:
    """The first numbers of phrases, spread over ``width`` bits; ``original`` undoes it."""
    mask, half = _mask(width), np.uint64((width + 1) // 2)
    out = first if second is None else first ^ (mix(second) & mask)
    for factor in FACTORS:
        out = ((out ^ (out >> half)) * np.uint64(factor)) & mask
    return out ^ (out >> half)


def original(spread: np.ndarray, second: np.ndarray | None, width: int) -> np.ndarray:
    mask, half = _mask(width), np.uint64((width + 1) // 2)
    out = spread ^ (spread >> half)
    for factor in reversed(FACTORS):
        out = (out * np.uint64(pow(factor, -1, 1 << 64))) & mask
        out = out ^ (out >> half)
    return out if second is None else out ^ (mix(second) & mask)


def packed(ids: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray | None]:
    """Each run of ``size`` neighbouring ids without a zero, as its (permuted) numbers."""
    n = max(0, len(ids) - size + 1)
    whole = np.ones(n, bool)
    for i in range(size):
        whole &= ids[i:i + n] != 0
    starts = np.flatnonzero(whole)
    first, width = layout(size, bits)

    def joined(places: range) -> np.ndarray:
        out = np.zeros(len(starts), np.uint64)
        for i in places:
            out = (out << np.uint64(bits)) | ids[starts + i].astype(np.uint64)
        return out

    second = joined(range(first, size)) if first < size else None
    return permuted(joined(range(first)), second, width), second


def unpacked(spread: np.ndarray, second: np.ndarray | None, size: int, bits: int) -> np.ndarray:
    """The word ids of each phrase, one row per phrase."""
    first, width = layout(size, bits)
    numbers, mask = original(spread, second, width), _mask(bits)
    columns = [(numbers >> np.uint64(bits * (first - 1 - i))) & mask for i in range(first)]
    columns += [(second >> np.uint64(bits * (size - 1 - i))) & mask for i in range(first, size)]
    return np.stack(columns, axis=1).astype(np.int64)


def counted(spread: np.ndarray, second: np.ndarray | None, counts: np.ndarray | None = None) -> tuple:
    """Sorted distinct phrases and the sum of each one's counts (1 each if not given)."""
    if second is None and counts is None:
        spread = np.sort(spread)
    else:
        order = np.argsort(spread, kind="stable") if second is None else np.lexsort((second, spread))
        spread, second = spread[order], None if second is None else second[order]
        counts = None if counts is None else counts[order]
    new = np.ones(len(spread), bool)
    new[1:] = spread[1:] != spread[:-1]
    if second is not None:
        new[1:] |= second[1:] != second[:-1]
    starts = np.flatnonzero(new)
    if counts is None:
        sums = np.diff(np.append(starts, len(spread)))
    else:
        sums = np.add.reduceat(counts, starts) if len(starts) else counts
    return spread[starts], None if second is None else second[starts], sums


def shards(spread: np.ndarray, width: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that sorted phrases fall in, and where each one's phrases start (and the end)."""
    of = spread >> np.uint64(width - shard_bits) if shard_bits else np.zeros(len(spread), np.uint64)
    starts = np.flatnonzero(np.append(True, of[1:] != of[:-1])[:len(of)])
    return of[starts].astype(np.int64), np.append(starts, len(of))


def write(spread: np.ndarray, second: np.ndarray | None, counts: np.ndarray, left: int) -> tuple:
    """A filter's fields, from sorted phrases of one shard; ``left`` bits follow the shard's.

    About one slot per phrase: ``marks`` has a 1 for each phrase and a 0 at each slot's end.
    Counts take a byte, and those of 255 or more a number in ``large`` as well.
    """
    slot_bits = min(left, max(0, len(spread).bit_length() - 1))
    rest = left - slot_bits
    within = spread & _mask(left) if left else np.zeros_like(spread)
    slots = (within >> np.uint64(rest)).astype(np.int64) if slot_bits else np.zeros(len(spread), np.int64)
    marks = np.zeros(len(spread) + (1 << slot_bits), np.uint8)
    marks[slots + np.arange(len(slots))] = 1
    remainders = (within & _mask(rest) if rest else np.zeros_like(spread)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :(rest + 7) // 8]
    return (slot_bits, np.packbits(marks).tobytes(), remainders.tobytes(), b"" if second is None else second.astype("<u8").tobytes(),
            np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype("<i8").tobytes())


def read(shard: int, slot_bits: int, marks: bytes, remainders: bytes, seconds: bytes, counts: bytes, large: bytes, left: int) -> tuple:
    """The sorted phrases and counts that ``write`` was given."""
    sums = np.frombuffer(counts, np.uint8).astype(np.int64)
    sums[sums == 255] = np.frombuffer(large, "<i8")
    rest = left - slot_bits
    slots = np.flatnonzero(np.unpackbits(np.frombuffer(marks, np.uint8))) - np.arange(len(sums))
    wide = np.zeros((len(sums), 8), np.uint8)
    wide[:, :(rest + 7) // 8] = np.frombuffer(remainders, np.uint8).reshape(len(sums), -1)
    spread = wide.view("<u8").ravel()
    for value, shift in ((slots.astype(np.uint64), rest), (np.uint64(shard), left)):
        if shift < 64:
            spread = spread | (value << np.uint64(shift))
    return spread, np.frombuffer(seconds, "<u8") if seconds else None, sums

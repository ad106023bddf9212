"""64-bit hashes of words and of runs of words, computed over whole Arrow columns at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = 2 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of values[start:end], which depend on the order but not on the place: differences of a running sum."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, n)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n)[starts] + (ends - starts).astype(np.uint64))


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the place of each text's first word (with the total at the end).

    Words are runs of bytes other than space and 0x09 to 0x0D; ``lower`` makes A-Z equal to a-z. Null is empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if len(texts) > 1 and offsets[-1] - offsets[0] > _BYTES:  # the steps below take many times the texts' memory
        half = len(texts) // 2
        (one, first), (two, second) = hash_words(texts[:half], lower), hash_words(texts[half:], lower)
        return np.concatenate([one, two]), np.concatenate([first[:-1], second + first[-1]])
    first, size = offsets[0], int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, first) if size else np.empty(0, np.uint8)
    offsets = offsets - first
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    border = offsets[(offsets > 0) & (offsets < size)]  # a text's end also ends its last word
    apart = inside[border] & inside[border + 1]
    begins[border] |= apart
    ends[border] |= apart
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    values = _BYTE[_LOWER[data] if lower else data]
    return _runs(values, starts, stops), np.searchsorted(starts, offsets)


def hash_runs(words: np.ndarray, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``length`` words from each start."""
    return _runs(words, starts, starts + length)

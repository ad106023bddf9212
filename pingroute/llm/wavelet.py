"""Wavelet matrix: a sequence of ids as bit planes that answer access, count and lookup questions in place."""

from __future__ import annotations

import numpy as np

_BLOCK = 1024  # bits between two stored counts


class WaveletMatrix:
    """Plane k holds the k-th highest bit of all ids, each plane sorted stably by the bits above it."""

    def __init__(self, size: int, planes: list[np.ndarray], zeros: list[int]):
        self.size, self.planes, self.zeros = size, planes, zeros
        self._ones: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros = [], []
        for shift in range(bits - 1, -1, -1):
            bit = (ids >> shift) & 1 == 1
            planes.append(np.packbits(bit, bitorder="little"))
            low = ids[~bit]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[bit]])
        return cls(len(ids), planes, zeros)

    @classmethod
    def from_bytes(cls, size: int, data: bytes, zeros: list[int]) -> WaveletMatrix:
        width = (size + 7) // 8
        planes = [np.frombuffer(data, np.uint8, width, k * width) for k in range(len(zeros))]
        return cls(size, planes, list(zeros))

    def to_bytes(self) -> bytes:
        return b"".join(p.tobytes() for p in self.planes)

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[k], count=self.size, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~bit] = ids[:self.zeros[k]]
            above[bit] = ids[self.zeros[k]:] | (1 << (len(self.planes) - 1 - k))
            ids = above
        return ids

    def _rank(self, k: int, at: int) -> int:
        """Ones of plane k before position ``at``."""
        if self._ones is None:
            self._ones = [np.concatenate([[0], np.cumsum(np.add.reduceat(
                np.bitwise_count(p).astype(np.int64), np.arange(0, max(len(p), 1), _BLOCK // 8)) if len(p) else [0])])
                for p in self.planes]
        block = at // _BLOCK
        rest = self.planes[k][block * _BLOCK // 8:at // 8 + 1]
        whole = int(np.bitwise_count(rest[:at // 8 - block * _BLOCK // 8]).sum())
        part = int(rest[-1] & ((1 << at % 8) - 1)).bit_count() if at % 8 else 0
        return int(self._ones[k][block]) + whole + part

    def __getitem__(self, at: int) -> int:
        """The id at position ``at``."""
        found = 0
        for k in range(len(self.planes)):
            one = self.planes[k][at // 8] >> (at % 8) & 1
            ones = self._rank(k, at)
            at = self.zeros[k] + ones if one else at - ones
            found = found << 1 | int(one)
        return found

    def _span(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for k in range(len(self.planes)):
            a, b = self._rank(k, start), self._rank(k, end)
            one = token >> (len(self.planes) - 1 - k) & 1
            start, end = (self.zeros[k] + a, self.zeros[k] + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (by default, in all)."""
        start, stop = self._span(token, self.size if end is None else end)
        return stop - start

    def locate(self, token: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of ``token``, counted from 0; IndexError if there are fewer."""
        if not 0 <= nth < self.count(token):
            raise IndexError(f"id {token} has no occurrence {nth}")
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self.count(token, middle + 1) <= nth else (low, middle)
        return low

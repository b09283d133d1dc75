"""Hashed byte n-grams of whole texts, vectorised."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BLOCK = 1 << 20


class NgramIndicator:
    """Finds which hash buckets hold an n-gram of a text.

    ``orders`` are the n-gram lengths in bytes, ``bits`` the logarithm of the
    number of buckets.  A text is read in blocks of 1 MiB that overlap by one
    n-gram, so memory stays bounded for texts of any length and every n-gram
    of the text counts.
    """

    def __init__(self, orders: Sequence[int], bits: int):
        self.orders, self.bits = sorted(orders), bits
        self._seen = np.zeros(1 << bits, dtype=bool)

    def __call__(self, data: bytes) -> np.ndarray:
        """Sorted distinct buckets of the n-grams in ``data``."""
        raw = np.frombuffer(data, dtype=np.uint8)
        longest = self.orders[-1]
        for start in range(0, max(len(raw), 1), BLOCK):
            part = raw[start:start + BLOCK + longest - 1].astype(np.uint32)
            code = part
            for n in range(1, longest + 1):
                if n > 1:
                    if len(part) < n:
                        break
                    code = code[:-1] * np.uint32(0x01000193) + part[n - 1:] + np.uint32(n)
                if n in self.orders:
                    self._seen[(code * np.uint32(0x9E3779B1)) >> np.uint32(32 - self.bits)] = True
        found = np.flatnonzero(self._seen)
        self._seen[found] = False
        return found

"""Ids of substrings, computed for all places of a text at once."""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(0, 2 ** 63, 256, dtype="uint64") * np.uint64(2) + np.uint64(1)


def mix(ids: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit ids."""
    ids = (ids ^ (ids >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ids ^ (ids >> np.uint64(29))


class Substrings:
    """Sums of bytes times powers of a factor modulo 2**64; the difference of two
    sums, divided by the power at its start, depends on the bytes between alone."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, dtype="uint64")

    def reach(self, length: int) -> None:
        if length >= len(self.powers):
            one, n = np.ones(1, dtype="uint64"), max(length, 1 << 16)
            self.powers, self.inverses = (np.multiply.accumulate(np.concatenate((one, np.full(n, x, dtype="uint64"))))
                                          for x in (FACTOR, pow(FACTOR, -1, 2 ** 64)))

    def sums(self, data: bytes) -> np.ndarray:
        self.reach(len(data))
        values = _BYTES[np.frombuffer(data, dtype="uint8")] * self.powers[:len(data)]
        return np.concatenate((np.zeros(1, dtype="uint64"), np.cumsum(values)))

    def between(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (sums[end] - sums[start]) * self.inverses[start]

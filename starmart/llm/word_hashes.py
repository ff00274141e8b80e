"""Hashes of words and of word sequences for all texts of a slice at once."""

from __future__ import annotations

import numpy as np

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64)


POWERS: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each; kept for the next slice."""
    if not POWERS or len(POWERS[0]) < size:
        POWERS.clear()
        for base in (BASE, INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            POWERS.append(np.multiply.accumulate(steps))
    return POWERS


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class RunHashes:
    """Hash of any run of ``values`` in constant time; equal runs hash alike wherever they stand."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(16, int(len(values)).bit_length())
        power, self.inverse = _powers(size)[:2]
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.inverse[start]
                     + (stop - start).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and stop of every word, and the number of the first word of each row (with a last entry)."""
    word = ~SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    filled = offsets[1:] > offsets[:-1]
    first[offsets[:-1][filled]] = word[offsets[:-1][filled]]
    last[offsets[1:][filled] - 1] = word[offsets[1:][filled] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return RunHashes(BYTE_VALUES[data]).of(starts, stops)

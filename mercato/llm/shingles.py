"""Hashes of words and word runs, for operators that compare texts in tasks."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered up to a bounded number."""

    LIMIT = 1 << 20

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    runs = hashes[:n].copy()
    for i in range(1, length):
        runs = runs * MIX + hashes[i : n + i]
    return mix(runs)


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """Distinct shingles in ascending order; a shorter text is one shingle."""
    return np.unique(run_hashes(hashes, min(length, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)

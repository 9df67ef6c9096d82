"""Word shingles of a text as sets of 64-bit names."""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, as UTF-8."""
    return text.encode().lower().split() if text else []


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct names of all runs of ``size`` words; a shorter text that
    has a word is one shingle of its own, and one without words has none."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=1)], np.uint64)
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    count = len(names) - size + 1
    runs = names[:count].copy()
    for k in range(1, size):
        runs *= _MULTIPLIER
        runs ^= runs >> _SHIFT
        runs += names[k:k + count]
    return np.unique(runs)

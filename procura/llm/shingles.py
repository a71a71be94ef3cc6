"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the distinct ``size``-word shingles of the whole text, ascending.

    A-Z count as lower case; words are what ASCII white space separates. A text
    with fewer words is one shingle, a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - size + 1)
    windows = np.full(n, min(len(words), size), np.uint64)
    for k in range(min(len(words), size)):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return np.unique(mixed(windows))

"""Five-word shingles of texts as 64-bit hashes, the same in every process.

Words are runs of characters other than the six ASCII spaces, with A-Z in
lower case.  A text of fewer words than the width is one shingle of all its
words; a text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The distinct shingles of ``text``, ascending."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    n = len(words)
    if not n:
        return np.empty(0, np.int64)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    taken = min(n, width)
    hashes = np.full(n - taken + 1, taken, np.uint64)
    for i in range(taken):
        hashes = hashes * _FACTOR + codes[i:n - taken + 1 + i]
    return np.unique(hashes.view(np.int64))

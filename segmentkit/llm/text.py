"""Words, word hashes and shingle hashes of whole texts, as numpy arrays.

A word is a run of characters other than ASCII white space, with A-Z in lower
case. Hashes are 64 bits wide: equal words always share a hash, and different
words share one so rarely (about one pair in 10**19) that counts are not affected.
"""

from __future__ import annotations

import numpy as np
import xxhash

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """The lower-case words of a text as UTF-8; none for null."""
    return text.encode().translate(LOWER).split() if text else []


def hashes(values: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mixed(values: np.ndarray) -> np.ndarray:
    """The hashes scrambled so that every bit of the input reaches every bit of the result."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, in order; none if the text has fewer words."""
    count = len(word_hashes) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for shift in range(size):
            total = total * _MULTIPLIER + word_hashes[shift : shift + count]
    return mixed(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word runs; a shorter text counts as one run."""
    found = hashes(words(text))
    return np.unique(ngram_hashes(found, min(size, len(found)))) if len(found) else found

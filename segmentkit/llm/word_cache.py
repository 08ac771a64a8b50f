"""Results by word: most words of a corpus return again and again, so each is worked on once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice
from typing import Any

HELD_BYTES = 160_000_000


class WordCache:
    """Looks up words and computes unknown ones in one call of ``compute``, which gives (result, its bytes) for each; no result is None.

    Once the cache holds more than ``limit`` bytes, it drops all but the quarter met first, which has the frequent
    words. So memory is bounded; results never depend on it.
    """

    def __init__(self, compute: Callable[[list], Iterable[tuple[Any, int]]], limit: int = HELD_BYTES):
        self.compute, self.limit, self.known, self.held = compute, limit, {}, 0

    def __call__(self, words: list) -> list:
        found = list(map(self.known.get, words))
        unknown = list({word for word, result in zip(words, found, strict=True) if result is None})
        if not unknown:
            return found
        if self.held > self.limit:
            self.known, self.held = dict(islice(self.known.items(), len(self.known) // 4)), self.held // 4
        new = {}
        for word, (result, size) in zip(unknown, self.compute(unknown), strict=True):
            new[word] = result
            self.held += len(word) + size + 150  # a dictionary's entry and the objects' own heads
        self.known |= new
        return [new[word] if result is None else result for word, result in zip(words, found, strict=True)]

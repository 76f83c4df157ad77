"""Words of a text and their hashes, for operators that compare word sequences.

A word is a run of characters other than blank, tab, line feed, vertical tab, form
feed and carriage return; nothing is folded or stripped.
"""

from __future__ import annotations

import numpy as np
import xxhash


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8; none for null.  ``bytes.split`` cuts at ASCII blanks only."""
    return text.encode("utf-8").split() if text else []


class WordHashes(dict):
    """64-bit hash of each word, remembered for the words of recent texts."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

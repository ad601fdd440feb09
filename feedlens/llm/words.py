"""Words of UTF-8 texts and their 64-bit hashes, for many texts at a time."""

from __future__ import annotations

import numpy as np
import xxhash

from feedlens.llm.perfect_hash import mix

#: Keeps 0-9, a-z and all non-ASCII bytes, lower-cases A-Z, turns the rest into spaces.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_FACTOR = 0x9E3779B97F4A7C15
#: UTF-8 bytes of text whose words a task holds at a time; as Python objects they take several times as much.
WORDS_BYTES = 1 << 19


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits, ASCII ones in lower case; every non-ASCII character is a letter here."""
    return text.translate(_LETTERS).split()


class _Known(dict):
    """Hashes of words, each computed when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


class WordHashes:
    """Hashes of words, kept for the next texts until there are more than ``max_words``."""

    def __init__(self, max_words: int = 60_000):
        self._known = _Known()
        self._max_words = max_words

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self._known) > self._max_words:
            self._known.clear()
        return np.fromiter(map(self._known.__getitem__, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` words in a row, and whether they lie within one text.

    ``hashes`` are the words of texts with ``lengths`` words, one after another.
    """
    n = max(len(hashes) - k + 1, 0)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * np.uint64(_FACTOR) + hashes[j:j + n]
    ends = np.repeat(np.cumsum(lengths), lengths)
    return mix(out, k), np.arange(n) + k <= ends[:n]

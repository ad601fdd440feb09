"""Encoding whole texts with a tokenizer file, without encoding the same word twice."""

from __future__ import annotations

import functools
import os
import re
from array import array

from tokenizers import Tokenizer

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A run of other characters with at most one space before it, or white space between such runs.
_SPACED_WORD = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, which later tasks on the same executor use again."""
    return TextEncoder(path)


class _KnownWords(dict):
    """Ids of words that came up again; those of the ``new`` ones are found as well."""

    def __init__(self):
        super().__init__()
        self.new: dict[bytes | str, bytes] = {}

    def __missing__(self, word: bytes | str) -> bytes:
        return self.new[word]


class TextEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers, as the tokenizer gives them without adding special tokens.

    It serves tokenizers that cut texts at white space before they merge
    anything, which makes the ids of a text those of its words in a row. Ids of
    words are kept for the next texts. Most words of a corpus never come up again: new ones
    are dropped when they are more than ``max_words``, and only those seen
    in a second call stay, as many at most. That keeps the encoder small while its process does other work.
    Texts that may hold a special token are encoded as a whole.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content.lower().encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        drops_space = not self._tokenizer.encode(" \n", add_special_tokens=False).ids
        self._words = bytes.split if drops_space else lambda text: _SPACED_WORD.findall(text.decode())
        self._known = _KnownWords()
        self._max_words = max_words

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text; texts of a call share memory, so pass a bounded slice."""
        lowered = [text.lower() for text in texts]
        whole = {i for i, text in enumerate(lowered) if any(token in text for token in self._special)}
        words = [[] if i in whole else self._words(text) for i, text in enumerate(texts)]
        known = self._known
        if len(known) > self._max_words:  # only the words of this call are taken over
            known.new = dict(known)
            known.clear()
        missing = set().union(*words).difference(known)
        again = missing.intersection(known.new)
        known.update((word, known.new.pop(word)) for word in again)
        if len(known.new) > self._max_words:
            known.new = {}
        new = list(missing - again)
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            plain = [w.decode() if isinstance(w, bytes) else w for w in part]
            known.new.update(zip(part, self._ids(plain)))
        return [self._ids([text.decode()])[0] if i in whole else b"".join(map(known.__getitem__, words[i])) for i, text in enumerate(texts)]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

"""Token ids of whole texts, with each distinct word encoded once per worker.

For tokenizers whose split pattern never joins text across white space, the
ids of a text are those of its words one after the other.  Words repeat, so
a bounded cache of words does most of the work.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

from tokenizers import Tokenizer

#: Characters below the combining marks, but for the one whose small letter has
#: a combining mark.  Case, and marks after a letter or digit, can be encoded apart.
PLAIN = re.compile("[\x21-\u012f\u0131-\u02ff]+")
ENDING = re.compile("([\x21-\u012f\u0131-\u02ff]+)(?<=[^\\W_])([.,;:!?*#$%&|]+)")
CHUNK_CHARS = 1_000_000


def text_chunks(texts: list[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Runs of whole texts of about ``chars`` characters."""
    chunk: list[str] = []
    size = 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``path`` is a tokenizers JSON file whose normaliser and split pattern keep
    words apart and ignore case.  ``cached_words`` bounds the memory.
    """

    def __init__(self, path: str, cached_words: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.cached_words = cached_words
        self.cache: dict[bytes, bytes] = {}  # by UTF-8 word

    def _encode_words(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [b"".join(i.to_bytes(4, "little") for i in x.ids) for x in found]

    def _learn(self, words: list[bytes]) -> None:
        parts = {}
        for key in words:
            word = key.decode()
            m = ENDING.fullmatch(word)
            core, tail = m.groups() if m else (word, "")
            core = core.lower() if PLAIN.fullmatch(core) and "<" not in core else core
            parts[key] = core.encode(), tail.encode()
        new = list({x for pair in parts.values() for x in pair if x and x not in self.cache})
        self.cache.update(zip(new, self._encode_words([x.decode() for x in new])))
        for word, (core, tail) in parts.items():
            self.cache[word] = self.cache[core] + (self.cache[tail] if tail else b"")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        for chunk in text_chunks(texts):
            if len(self.cache) > self.cached_words:
                self.cache.clear()
            words = [t.encode().split() for t in chunk]  # bytes split at ASCII white space only
            self._learn([w for w in set().union(*words) if w not in self.cache])
            for w in words:
                yield b"".join(map(self.cache.__getitem__, w))


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a file; a Python worker keeps its words from
    task to task."""
    return WordEncoder(path)

"""Splitting whole texts into words with C-speed byte tables."""

from __future__ import annotations

import numpy as np
import xxhash


def byte_table(is_word) -> bytes:
    """A translation table that lower-cases A-Z and turns every ASCII byte
    that ``is_word`` rejects into a blank. Bytes of other characters stay."""
    table = bytearray(range(256))
    for code in range(128):
        lowered = code + 32 if 65 <= code <= 90 else code
        table[code] = lowered if is_word(chr(lowered)) else 32
    return bytes(table)


def utf8(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def split_words(text: str | None, table: bytes) -> list[bytes]:
    return utf8(text).translate(table).split()


class WordHashes(dict):
    """64-bit hash of each word seen, forgotten when it holds too many."""

    def __init__(self, most: int = 200_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

"""Vectorised word hashing of UTF-8 text, shared by the operators that compare texts by words.

A word definition is a set of separator bytes; bytes from 0x80 on always
belong to a word.  Letters A-Z count as a-z.  Every word becomes one 64-bit
hash, so runs of words can be compared as integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 19  # bytes hashed at a time; bounds the memory of temporary arrays

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class HashedTexts:
    """Word hashes of some texts: text i has words[offsets[i]:offsets[i + 1]]."""

    first: int
    offsets: np.ndarray
    words: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, k: int) -> np.ndarray:
        """Hash of the k words that start at each word; runs may reach into the next text."""
        out = np.zeros(max(0, len(self.words) - k + 1), np.uint64)
        factor = _STEP
        for i in range(k):
            out += self.words[i : len(out) + i] * factor
            factor = np.uint64(int(factor) * int(_STEP) & 0xFFFFFFFFFFFFFFFF)
        return mix(out + np.uint64(k))


class WordHasher:
    """Hashes the words of texts, given the separator bytes."""

    def __init__(self, separators: bytes):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        lower = np.arange(256, dtype=np.uint64)
        lower[0x41:0x5B] += np.uint64(0x20)
        self.codes = mix((lower + np.uint64(1)) * _STEP)
        self.separator = separators[:1]

    def _hash(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and start positions of the words in a byte array."""
        word = self.is_word[data]
        edges = np.flatnonzero(np.diff(word.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
        starts, length = edges[::2], edges[1::2] - edges[::2]
        if not len(starts):
            return np.zeros(0, np.uint64), starts
        first = np.cumsum(length) - length
        codes = self.codes[data[word]]
        place = np.arange(len(codes)) - np.repeat(first, length)
        powers = np.full(int(length.max()), _STEP)
        powers[0] = 1
        codes *= np.multiply.accumulate(powers)[place]
        return mix(np.add.reduceat(codes, first) + length.astype(np.uint64)), starts

    def _long(self, data: bytes) -> np.ndarray:
        """Word hashes of one text, piece by piece, cut at separators."""
        found, at = [], 0
        view = np.frombuffer(data, np.uint8)
        while at < len(data):
            end = min(len(data), at + _PIECE)
            while end < len(data) and self.is_word[data[end]]:
                end += 1
            found.append(self._hash(view[at:end])[0])
            at = end
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def texts(self, texts: Iterable[str | None]) -> Iterator[HashedTexts]:
        """Hash texts in groups of about half a megabyte; a null text has no words."""
        group: list[bytes] = []
        size = first = seen = 0
        for text in texts:
            data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
            if group and size + len(data) > _PIECE:
                yield self._group(first, group)
                group, size, first = [], 0, seen
            group.append(data)
            size += len(data) + 1
            seen += 1
        if group:
            yield self._group(first, group)

    def _group(self, first: int, group: list[bytes]) -> HashedTexts:
        if len(group) == 1:
            words = self._long(group[0])
            return HashedTexts(first, np.array([0, len(words)]), words)
        words, starts = self._hash(np.frombuffer(self.separator.join(group), np.uint8))
        begins = np.cumsum([0, *(len(x) + 1 for x in group)])
        return HashedTexts(first, np.searchsorted(starts, begins), words)

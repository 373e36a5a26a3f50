"""Tokenising whole texts from remembered chunks.

The split patterns of byte-level tokenizers always start a new piece at a space
between two other characters. Texts can therefore be cut at spaces, and the
chunks, most of which recur, be tokenised once each.
"""

from __future__ import annotations

from collections.abc import Callable

import regex

#: A space with white space before it and after it, or at the end: there a piece may span the space.
_SPANNING = regex.compile(r"\s (?:\s|\Z)")
#: Texts of longer words on average are tokenised whole, so that only short words are remembered.
LONGEST_MEAN = 64


class Remembered(dict):
    """A mapping computed on demand. Of more than ``most`` entries, those unused for longest are forgotten."""

    def __init__(self, compute: Callable, most: int = 300_000):
        super().__init__()
        self._compute, self._most, self._older = compute, most, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._most:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class TokenMemo:
    """Packs a text's token ids (little-endian, 32 bits each), remembering those of its words."""

    def __init__(self, packed: Callable[[str], bytes]):
        self._packed = packed
        self._words = Remembered(lambda word: packed(f" {word}"))

    def packed_ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *words = text.split(" ")
        if len(words) * LONGEST_MEAN < len(text) or _SPANNING.search(text):
            return self._packed(text)
        return self._packed(first) + b"".join(map(self._words.__getitem__, words))

"""Texts cut where no token of a byte-level vocabulary can cross, so that chunks can be cached."""

from __future__ import annotations

import re

# A single space between two characters that are not white space always starts a new token.
_BORDER = re.compile(r"(?<=\S)(?= \S)")
_UNEVEN = re.compile(r" \s|\s ")

# Entries that a cache holds before it starts anew; bounds the memory of a worker.
CACHE = 1_000_000


def chunks(text: str) -> list[str]:
    """The chunks of a text without the space that starts each but the first; joined by spaces they are the text."""
    if text[:1] == " " or text[-1:] == " " or _UNEVEN.search(text):
        parts = _BORDER.split(text)
        return parts[:1] + [p[1:] for p in parts[1:]]
    return text.split(" ")


class ChunkCache(dict):
    """Values of chunks that follow a space, computed once each."""

    def __init__(self, value):
        super().__init__()
        self.value = value

    def __missing__(self, chunk: str):
        if len(self) >= CACHE:
            self.clear()
        result = self[chunk] = self.value(" " + chunk)
        return result

    def all(self, text: str) -> list:
        """The values of all chunks of a text in order."""
        first, *rest = chunks(text)
        return [self.value(first), *map(self.__getitem__, rest)]

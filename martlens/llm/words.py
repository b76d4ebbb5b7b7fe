"""Whole texts as arrays of word hashes, computed on bytes by numpy.

A word's hash depends only on its bytes (ASCII letters lower-cased by default), so equal
words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
PIECE_BYTES = 400_000

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: By number of bytes: the bits of an eight-byte word that they fill.
_FILLED = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass
class Words:
    """The words of some texts. ``text`` gives each word's text, ``start`` and ``end``
    its place in ``data``, the texts' bytes with a line break after each and some padding.
    Text i begins at ``offsets[i]``, and its words are those from ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``start`` up to ``end``, which read eight at a time."""
        wide = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        left = end - start
        found = mix((wide[start] & _FILLED[np.minimum(left, 8)]) + left.astype(np.uint64) * _STEP)
        more = np.flatnonzero(left > 8)
        read = 8
        while len(more):
            part = wide[start[more] + read] & _FILLED[np.minimum(left[more] - read, 8)]
            found[more] = mix(found[more] * _STEP + part)
            read += 8
            more = more[left[more] > read]
        return found

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.stretch(self.start, self.end)


def split_words(texts: Sequence[str | None], separators: bytes = WHITE_SPACE, fold: bool = True) -> Words:
    """The words of ``texts``: runs of bytes outside ``separators``, in lower case unless ``fold`` is
    false. A null text has none."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    data = (_LOWER if fold else _SAME)[np.frombuffer(b"\n".join([*raw, b"\n" * 8]), np.uint8)]
    offsets = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)]).astype(np.int64)
    inside = np.ones(256, np.int8)
    inside[np.frombuffer(separators, np.uint8)] = 0
    edges = np.flatnonzero(np.diff(inside[data], prepend=np.int8(0)))
    start, end = edges[::2], edges[1::2]
    bounds = np.searchsorted(start, offsets)
    return Words(data, start, end, np.repeat(np.arange(len(raw)), np.diff(bounds)), offsets, bounds)


def pieces(texts: Sequence[str | None], most: int = PIECE_BYTES) -> Iterator[slice]:
    """Consecutive slices of about ``most`` characters, so that the arrays made of them
    stay small; a longer text is a slice of its own."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > at and size + n > most:
            yield slice(at, i)
            at, size = i, 0
        size += n
    if at < len(texts):
        yield slice(at, len(texts))

"""Vectorized word and word-window hashes of whole texts, for Arrow batches inside tasks.

Words are maximal runs of characters other than the space and the ASCII controls 9-13; with
``punctuation=False`` ASCII punctuation separates words too. All functions work on the UTF-8
bytes of many texts at once with numpy, so a task handles millions of words per second
without creating a Python string for any of them. Hashes are 64 bits wide: texts with equal
windows always get equal hashes, and unequal windows collide with a probability of about
2^-60 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
"""Texts are handled in groups of about this many bytes, which bounds a task's memory (a
single longer text forms a group of its own)."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_BREAK = _IS_SPACE | (np.arange(256) < 128)
_IS_BREAK[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_LOWER_BYTE_VALUE = _BYTE_VALUE.copy()
_LOWER_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """The hash of each span of bytes; ``values`` holds a number for each byte."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _powers(_BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _powers(_BASE_INVERSE, len(data) + 1)[start])


class Words:
    """The words of a group of texts: ``hash`` and ``text`` (index of the text) per word,
    ``start`` and ``end`` as byte positions inside ``data``, and ``first``: the index of each
    text's first word, with the number of all words at the end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool, punctuation: bool = True):
        n = len(data)
        self.data, self.offsets = data, offsets
        inside = ~(_IS_SPACE if punctuation else _IS_BREAK)[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = offsets[:-1][offsets[:-1] < n]
        begins[cuts] = inside[cuts]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        lasts = offsets[1:][offsets[1:] > 0] - 1
        ends[lasts] = inside[lasts]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.hash = span_hashes(data, self.start, self.end, _LOWER_BYTE_VALUE if lower else _BYTE_VALUE)
        self.first = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def windows(self, size: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every window of ``size`` words inside one text.

        A text with fewer words counts as one window if ``whole_if_short``; a text without
        words has none.
        """
        n = len(self.hash)
        at = np.flatnonzero(self.text[: max(0, n - size + 1)] == self.text[size - 1:]) if n >= size else np.zeros(0, dtype=np.int64)
        value = np.zeros(len(at), dtype=np.uint64)
        for k in range(size):
            value = value * _STEP + self.hash[at + k]
        value = mix(value)
        counts = np.diff(self.first)
        short = np.flatnonzero((counts > 0) & (counts < size)) if whole_if_short else np.zeros(0, dtype=np.int64)
        if len(short):
            extra = np.zeros(len(short), dtype=np.uint64)
            for k in range(size - 1):
                has = counts[short] > k
                extra[has] = extra[has] * _STEP + self.hash[self.first[short][has] + k]
            extra = mix(extra + counts[short].astype(np.uint64))
            at, value = np.concatenate([at, self.first[short]]), np.concatenate([value, extra])
            order = np.argsort(at, kind="stable")
            at, value = at[order], value[order]
        return at, value


def byte_groups(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(position of the first text, UTF-8 bytes, where each text begins in them and their end) for
    consecutive groups of texts; NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + chunk_bytes, side="right")) - 1)
        to = min(to, len(texts))
        yield at, data[bounds[at]: bounds[to]], bounds[at: to + 1] - bounds[at]
        at = to


def text_groups(texts: pa.Array, lower: bool = True, punctuation: bool = True) -> Iterator[tuple[int, Words]]:
    """(position of the first text, ``Words``) for consecutive groups of texts; NULL counts as empty."""
    for at, data, offsets in byte_groups(texts):
        yield at, Words(data, offsets, lower, punctuation)


def distinct_per_text(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, value) pairs, ordered by text and value."""
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    keep = np.ones(len(text), dtype=bool)
    keep[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[keep], value[keep]

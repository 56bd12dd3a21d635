"""Words of whole texts as numpy arrays, for operators that hash every word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  A batch of texts is cut into words and hashed with
array operations over its bytes, so the cost is a few nanoseconds a byte and
no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are taken in groups of about this many bytes, and hashed in pieces of that size.
GROUP_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _VALUES.copy()
_LOWER[65:91] = _VALUES[97:123]
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1
_tables: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of some texts: byte range of each word, first word of each text, first byte of each text.

    The last two end with the number of words and of bytes.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    edges: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values; different salts give unrelated values."""
    h = (h ^ np.uint64(salt * 0xA0761D6478BD642F & _MASK)) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        _tables[base] = table = np.multiply.accumulate(table)
    return table[:n]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each range, the same wherever the range lies."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    inverse = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return (total[end] - total[start]) * inverse[start]


def text_groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a string array of about ``limit`` bytes (or one text), with their first row."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    """Words of each text of a ``large_string`` array."""
    return split_bytes(*_bytes(texts))


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the pieces of ``data`` between consecutive ``offsets``."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), offsets)
    space = _SPACE[data]
    before = np.empty(len(data), bool)
    before[1:] = space[:-1]
    before[0] = True
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.empty(len(data), bool)
    after[:-1] = space[1:]
    after[offsets[1:] - 1] = True
    start = np.flatnonzero(before & ~space)
    end = np.flatnonzero(after & ~space) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


def range_byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of the bytes in each range, in order of the ranges, which do not overlap."""
    table = _LOWER if lower else _VALUES
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(out):
        base = start[at]
        stop = max(at + 1, int(np.searchsorted(end, base + GROUP_BYTES, "right")))
        piece = table[data[base:end[stop - 1]]]
        out[at:stop] = range_hashes(piece, start[at:stop] - base, end[at:stop] - base, _BYTE_BASE)
        at = stop
    return mix(out)


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """64-bit hash of each word's bytes; with ``lower``, of the word with A-Z lower-cased."""
    return range_byte_hashes(words.data, words.start, words.end, lower)


def line_ranges(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line: the pieces between line feeds, all of them."""
    feeds = np.flatnonzero(data == 10)
    text_of = np.searchsorted(edges, feeds, "right") - 1
    texts = np.arange(len(edges) - 1)
    start = np.concatenate([edges[:-1], feeds + 1])
    owner = np.concatenate([texts, text_of])
    order = np.lexsort((start, owner))
    end = np.concatenate([feeds, edges[1:]])
    ends = np.lexsort((end, np.concatenate([text_of, texts])))
    return start[order], end[ends], owner[order]


def span_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash of the words in each span, given the words' hashes."""
    return mix(range_hashes(mix(hashes, salt + 1), start, end, _WORD_BASE), salt)


def run_hashes(hashes: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    start = np.arange(max(0, len(hashes) - length + 1))
    return span_hashes(hashes, start, start + length, salt)


def shingle_sets(hashes: np.ndarray, first: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct ``length``-word shingles of each text; shorter texts are one shingle."""
    runs = run_hashes(hashes, length)
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= length:
            yield np.unique(runs[lo:hi - length + 1])
        elif hi > lo:
            yield run_hashes(hashes[lo:hi], hi - lo)
        else:
            yield runs[:0]


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted distinct arrays have in common."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))

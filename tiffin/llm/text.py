"""Words of Arrow text columns as NumPy arrays of 64-bit hashes.

Texts are cut on UTF-8 bytes, a whole slice of documents at a time. Every
byte at or above 0x80 belongs to a non-ASCII character, so a word pattern
that treats all of those alike can be applied to bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

SPACED = ~WHITE_SPACE
"""Bytes of words that white space separates."""

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
"""ASCII letters and digits, and every non-ASCII character."""

AS_IS = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
LOWERED = AS_IS.copy()
LOWERED[0x41:0x5B] = AS_IS[0x61:0x7B]


class Words(NamedTuple):
    """Words of a slice, in order: the document's position in the slice, the
    hash, and the byte range."""

    doc: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        row = np.full(max(n, SLICE_BYTES), base, np.uint64)
        row[0] = 1
        _powers[base] = np.cumprod(row, dtype=np.uint64)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of any ranges of a sequence, from one pass over it."""

    def __init__(self, codes: np.ndarray) -> None:
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(_BASE, len(codes)), dtype=np.uint64, out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * powers(_INVERSE, len(self.sums))[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each one starts; the last entry
    is the end. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part take ``limit`` bytes at
    most, or are a single row."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def runs(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, none across documents."""
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    filled = at[:-1][at[:-1] < at[1:]]
    fresh[filled] = inside[filled]
    ends = at[1:][at[:-1] < at[1:]] - 1
    last[ends] = inside[ends]
    return np.flatnonzero(fresh), np.flatnonzero(last) + 1


def words(texts: pa.Array, letters: np.ndarray, codes: np.ndarray = AS_IS) -> Words:
    """All words of ``texts``: runs of the bytes that ``letters`` marks,
    hashed by the values that ``codes`` gives each byte."""
    data, at = text_bytes(texts)
    start, end = runs(letters[data], at)
    doc = np.searchsorted(at, start, "right") - 1
    return Words(doc, Rolling(codes[data])(start, end), start, end)


def joined(texts: pa.Array, kept: Words) -> pa.Array:
    """``texts`` with only the words ``kept``, joined by single spaces."""
    data, _ = text_bytes(texts)
    last = np.ones(len(kept.doc), bool)
    last[:-1] = kept.doc[1:] != kept.doc[:-1]
    size = kept.end - kept.start + ~last
    after = np.cumsum(size)
    letters = data[np.repeat(kept.start - after + size, size) + np.arange(size.sum())]
    letters[after[~last] - 1] = 0x20
    ends = np.r_[0, np.cumsum(np.bincount(kept.doc, size, len(texts)))].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(letters)).cast(pa.string())

"""Periodic runs: stretches of a text that repeat one passage over and over.

A catcher stands over every completed block of 1, 2, 4, 8, ... words. It compares
its block with the suffix that ends at each word appended after it, and with those
before it. The nearest equal one gives a square, a passage that follows itself;
extended both ways, the squares of one stretch merge into one run. The words of a
whole slice of documents are appended together, so that each round of comparisons
is one array operation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import text

REPEATS = 4
"""Periods in a run, at least. With fewer, a run might hold no whole block of its
period's size, and catchers would miss it."""

_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"


def _squares(suffixes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares that catchers over blocks of ``size`` words report: where each
    begins and its period, more than half of ``size`` and ``size`` at most.

    ``suffixes`` has the hash of ``size`` words from every word on, for a whole
    number of blocks and one more. Blocks catch all smaller periods earlier.
    """
    blocks = suffixes.reshape(-1, size)[:-1]
    later = suffixes[1 : blocks.size + 1].reshape(-1, size) == blocks[:, :1]
    earlier = blocks[:-1, ::-1] == blocks[1:, :1]
    found = []
    for equal, first in (later, 0), (earlier, size):
        period = 1 + equal.argmax(axis=1)
        caught = np.flatnonzero(equal.any(axis=1) & (period > size // 2))
        found.append((caught * size + first - (period[caught] if first else 0), period[caught]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _longest(holds: Callable[[np.ndarray, np.ndarray], np.ndarray], limit: np.ndarray) -> np.ndarray:
    """For each row the largest length up to ``limit`` for which ``holds(rows, lengths)``,
    which must hold for all smaller ones too."""
    low, high = np.zeros_like(limit), limit.copy()
    while len(rows := np.flatnonzero(low < high)):
        middle = (low[rows] + high[rows] + 1) // 2
        ok = holds(rows, middle)
        low[rows[ok]] = middle[ok]
        high[rows[~ok]] = middle[~ok] - 1
    return low


def find_runs(words: np.ndarray, counts: np.ndarray, min_length: int = 6) -> np.ndarray:
    """Runs of several documents, by document, start and period: a row each with
    the document's number, the run's first word in it, its period and its length.

    ``words`` has the documents' words as hashes, one document after another, and
    ``counts`` the number of each. A run is a stretch of at least ``min_length``
    words and ``REPEATS`` periods that no neighbouring word extends.
    """
    order = np.argsort(-counts, kind="stable")  # large blocks need only the longest documents
    stops = np.cumsum(counts[order] + 1) - 1
    origin = stops - counts[order]
    longest = int(max(counts, default=0))
    codes = np.zeros(len(words) + len(counts) + longest, np.uint64)
    place = np.zeros(len(counts), np.int64)
    place[order] = origin
    codes[np.arange(len(words)) + np.repeat(place - np.cumsum(counts) + counts, counts)] = words
    codes[stops] = text.mixed(np.arange(1, len(stops) + 1, dtype=np.uint64))  # a word of its own ends each document
    hashed = text.Rolling(codes)
    found, size = [np.zeros((0, 4), np.int64)], 1
    while (least := REPEATS * (size // 2 + 1)) <= longest:
        blocks = (int(stops[np.count_nonzero(counts >= least) - 1]) + 1) // size
        begin = np.arange((blocks + 1) * size)
        start, period = _squares(hashed(begin, begin + size), size)
        doc = np.searchsorted(stops, start)
        after = _longest(lambda i, n: hashed(start[i], start[i] + n) == hashed(start[i] + period[i], start[i] + period[i] + n), stops[doc] - start - period)
        before = _longest(lambda i, n: hashed(start[i] - n, start[i]) == hashed(start[i] + period[i] - n, start[i] + period[i]), start - origin[doc])
        run = np.c_[order[doc], start - before - origin[doc], period, before + period + after]
        found.append(run[run[:, 3] >= np.maximum(min_length, REPEATS * period)])
        size *= 2
    return np.unique(np.concatenate(found), axis=0)


def collapse_runs(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """Texts in which each periodic run is cut down to its first period.

    ``docs`` has ``doc_id`` and ``text``; words are what ASCII white space
    separates. A run is a stretch of words with one smallest period, at least
    ``min_length`` words and four periods long, that cannot be extended. Returns a
    row per row of ``docs``: ``doc_id``, ``runs`` (start as a word number from 0,
    length and period, by start, then period) and ``text``, without all words that
    any run has after its first period, joined by single spaces. Null and empty
    texts give no runs and an empty text; repeated rows and rows without ``doc_id``
    are treated like all others. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.slices(batches, "text"):
            texts = part.column("text")
            found = text.words(texts, text.SPACED)
            counts = np.bincount(found.doc, minlength=len(texts))
            doc, start, period, length = find_runs(found.hash, counts, min_length).T
            first = (np.cumsum(counts) - counts)[doc] + start
            change = np.zeros(len(found.doc) + 1, np.int64)
            np.add.at(change, first + period, 1)
            np.add.at(change, first + length, -1)
            kept = np.cumsum(change)[:-1] == 0
            runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
            ends = np.r_[0, np.cumsum(np.bincount(doc, minlength=len(texts)))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), text.joined(texts, text.Words(*(x[kept] for x in found)))], ["doc_id", "runs", "text"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SCHEMA)

"""Phrases of a test set found in a corpus, by a positional inverted index.

Each entry of the index covers a slice of whole documents: its terms (64-bit
hashes of words) with their postings, the positions where each one stands. A
phrase is found by taking the postings of the term that is rarest in the slice,
moving each back by the term's offset in the phrase, and intersecting with the
other terms' postings from the next rarest on. With a ``slop``, a term may stand
that many words from its place.

Test phrases come in blocks of bounded size, each sent to all slices, so neither
the corpus nor the test set is shuffled. A slice's entry is larger than its
texts. :func:`contamination` therefore searches each one in the task that builds
it, and holds one at a time. :func:`index_words` stores the entries for a corpus
that is searched again and again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import text
from tiffin.llm.store import stored

GAP = 1024
"""Unused positions between documents, so that no phrase spans two."""

BLOCK_WORDS = 500_000
"""Words of test texts that one pass over the index looks for, about."""

STEP = 1 << 14
"""Phrases that are looked up in a slice at once."""

RANGES = "doc_id long, item_id string, first int, last int"
INDEX = "doc_ids array<long>, n_words array<int>, terms array<long>, counts array<int>, postings array<int>"


ROW_GROUP_BYTES = 8 << 20
"""Bytes of a stored index that are read at once, about."""


class Entry(NamedTuple):
    """The index of one slice: its documents with their number of words, and its
    terms, ascending, with the number of their postings and all postings."""

    doc_ids: pa.Array
    n_words: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    postings: np.ndarray


def indexed(part: pa.RecordBatch) -> Entry:
    """The index of the documents in ``part``."""
    found = text.words(part.column("text"), text.ALPHANUMERIC, text.LOWERED)
    place = np.arange(len(found.doc)) + found.doc * GAP
    order = np.argsort(found.hash, kind="stable")
    terms = found.hash[order]
    first = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][: len(terms)])
    return Entry(part.column("doc_id"), np.bincount(found.doc, minlength=part.num_rows), terms[first], np.diff(np.r_[first, len(terms)]), place[order].astype(np.int32))


def index_words(docs: DataFrame) -> DataFrame:
    """Store the index of ``docs`` (``doc_id`` and ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z
    count as a-z. Null and empty texts have no words and stay in the index.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.slices(batches, "text"):
            entry = indexed(part)
            row = [entry.doc_ids, pa.array(entry.n_words, pa.int32()), pa.array(entry.terms.view(np.int64)), pa.array(entry.counts, pa.int32()), pa.array(entry.postings)]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], x) for x in row], list(Entry._fields))

    # Rows are large. Unless told to look at each one, Parquet gathers a hundred before it ends a row group.
    small = {"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size.row.check.min": 1}
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, INDEX), **small)


@dataclass(frozen=True)
class Phrases:
    """Phrases of up to ``width`` terms: a row of term hashes each, its
    length, and the number of its item."""

    terms: np.ndarray
    length: np.ndarray
    item: np.ndarray
    items: list[str]

    @classmethod
    def windows(cls, item_ids: list, texts: pa.Array, width: int) -> Phrases:
        """Every ``width`` consecutive words of each text; a shorter text is
        one phrase, a text without words none."""
        found = text.words(texts, text.ALPHANUMERIC, text.LOWERED)
        counts = np.bincount(found.doc, minlength=len(texts))
        first = np.r_[0, np.cumsum(counts)][:-1]
        n = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
        item = np.repeat(np.arange(len(texts)), n)
        start = np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n) + first[item]
        length = np.minimum(counts[item], width)
        at = np.minimum(start[:, None] + np.arange(width), max(0, len(found.hash) - 1))
        terms = found.hash[at] if len(item) else np.zeros((0, width), np.uint64)
        keep = np.unique(np.c_[np.where(np.arange(width) < length[:, None], terms, 0), length.astype(np.uint64), item.astype(np.uint64)], axis=0)
        return cls(keep[:, :width], keep[:, -2].astype(int), keep[:, -1].astype(int), [None if i is None else str(i) for i in item_ids])


def match(terms: np.ndarray, counts: np.ndarray, postings: np.ndarray, phrases: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and the positions where they begin in one slice."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms) or not len(phrases.length):
        return none
    width = phrases.terms.shape[1]
    complete = []
    for first in range(0, len(phrases.length), STEP):
        part = phrases.terms[first : first + STEP]
        there = terms[np.minimum(np.searchsorted(terms, part), len(terms) - 1)] == part
        complete.append((there | (np.arange(width) >= phrases.length[first : first + STEP, None])).all(1))
    alive = np.flatnonzero(np.concatenate(complete))
    if not len(alive):
        return none
    rank = np.minimum(np.searchsorted(terms, phrases.terms[alive]), len(terms) - 1)
    size = np.where(np.arange(width) < phrases.length[alive, None], counts[rank], np.iinfo(np.int32).max)
    order = np.argsort(size, axis=1, kind="stable")
    begin = np.cumsum(counts, dtype=np.int64) - counts
    keys = np.repeat(np.arange(len(terms)), counts) << 32 | postings
    rarest = rank[np.arange(len(alive)), order[:, 0]]
    n = counts[rarest]
    phrase = np.repeat(np.arange(len(alive)), n)
    each = np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[rarest], n)
    start = postings[each].astype(np.int64) - order[phrase, 0]
    for k in range(1, width):
        column = order[phrase, k]
        wanted = start + column
        key = rank[phrase, column] << 32
        low = np.searchsorted(keys, key | np.maximum(wanted - slop, 0), "left")
        high = np.searchsorted(keys, key | np.maximum(wanted + slop, 0), "right") if slop else low + (keys[np.minimum(low, len(keys) - 1)] == key | np.maximum(wanted, 0))
        keep = (high > low) & (wanted >= -slop) | (k >= phrases.length[alive[phrase]])
        phrase, start = phrase[keep], start[keep]
    return alive[phrase], start


def ranges(entry: Entry, phrases: Phrases, slop: int) -> pa.RecordBatch:
    """Where ``phrases`` occur in one slice: ``doc_id``, ``item_id``, ``first``
    and ``last``."""
    which, start = match(entry.terms, entry.counts, entry.postings, phrases, slop)
    begins = np.cumsum(entry.n_words, dtype=np.int64) - entry.n_words + np.arange(len(entry.n_words)) * GAP
    doc = np.maximum(np.searchsorted(begins, start, "right") - 1, 0)
    first = np.maximum(start - begins[doc], 0)
    last = np.minimum(first + phrases.length[which], entry.n_words[doc])
    item = phrases.item[which]
    order = np.lexsort((first, item, doc))
    doc, item, first, last = (x[order] for x in (doc, item, first, last))
    fresh = np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1])][: len(doc)]
    head = np.flatnonzero(fresh)
    tail = np.r_[head[1:], len(doc)][: len(head)] - 1
    return pa.RecordBatch.from_arrays(
        [entry.doc_ids.take(pa.array(doc[head])), pa.array([phrases.items[i] for i in item[head]], pa.string()), pa.array(first[head], pa.int32()), pa.array(last[tail], pa.int32())],
        ["doc_id", "item_id", "first", "last"],
    )


def _blocks(items: DataFrame, width: int, slop: int, block_words: int) -> Iterator[Phrases]:
    """The windows of all items, in blocks of about ``block_words`` words."""
    if width + slop >= GAP:
        raise ValueError(f"width and slop must add up to less than {GAP}")
    items = items.select("item_id", "text")
    n_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // (6 * block_words)
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).toArrow()
        texts = block["text"].combine_chunks()
        yield Phrases.windows(block["item_id"].to_pylist(), texts if isinstance(texts, pa.Array) else pa.array([], pa.string()), width)


def find_phrases(index: DataFrame, items: DataFrame, width: int = 10, slop: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where windows of ``width`` words of the items' texts occur in a stored
    ``index``.

    ``items`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``
    (as text), and the word range ``first`` to ``last`` (exclusive) in the
    document; ranges that overlap or touch are joined per item. ``slop`` is
    how far each word may stand from its place relative to the rarest one: 0
    finds exact phrases, more finds proximity matches, whose range is the
    window's place. Items without words match nothing; equal windows of
    several items count for each of them.
    """

    def search(phrases: Phrases) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    doc_ids, *others = (batch.column(name)[k].values for name in Entry._fields)
                    n_words, terms, counts, postings = (x.to_numpy(zero_copy_only=False) for x in others)
                    yield ranges(Entry(doc_ids, n_words, terms.view(np.uint64), counts, postings), phrases, slop)

        return index.mapInArrow(run, RANGES)

    return reduce(DataFrame.union, map(search, _blocks(items, width, slop, block_words)))


def _counted(docs: DataFrame, phrases: Phrases, slop: int, sizes: bool) -> DataFrame:
    """The ranges of ``phrases`` in ``docs``, and with ``sizes`` also a row per
    document that has only ``doc_id`` and ``n_words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.slices(batches, "text"):
            entry = indexed(part)
            found = ranges(entry, phrases, slop)
            yield found.append_column("n_words", pa.nulls(found.num_rows, pa.int64()))
            if sizes:
                none = [pa.nulls(part.num_rows, t) for t in (pa.string(), pa.int32(), pa.int32())]
                yield pa.RecordBatch.from_arrays([entry.doc_ids, *none, pa.array(entry.n_words, pa.int64())], [*found.schema.names, "n_words"])

    return docs.mapInArrow(run, f"{RANGES}, n_words long")


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, slop: int = 0) -> DataFrame:
    """How much of each document stands in the test set.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    within any occurrence of a window), and ``item_ids``, the items with such
    windows, as text in ascending order. Null, empty and wordless texts have 0
    words and no hits. Rows that share a ``doc_id`` share their hits; hits of
    items without an id count as words only. Other columns are left out.
    Texts are read once for each ``BLOCK_WORDS`` words of the test set.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    passes = (_counted(docs, phrases, slop, sizes=k == 0) for k, phrases in enumerate(_blocks(items, width, slop, BLOCK_WORDS)))
    found = stored(reduce(DataFrame.union, passes))
    sizes = found.where("n_words is not null").select("doc_id", "n_words")
    hit = found.where("n_words is null").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("ranges"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    covered = F.aggregate(
        "ranges",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda done, r: F.struct(
            (done.n + F.greatest(F.lit(0), r["last"] - F.greatest(done.upto, r["first"]))).alias("n"), F.greatest(done.upto, r["last"]).alias("upto")
        ),
        lambda done: done.n,
    )
    hits = hit.select(F.col("doc_id").alias("hit_id"), covered.alias("n_hit"), "item_ids")
    return sizes.join(hits, sizes.doc_id.eqNullSafe(hits.hit_id), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )

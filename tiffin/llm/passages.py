"""Removal of passages that repeat across documents, by hashed windows.

Every word starts a suffix. A passage repeats if its suffixes share their
first ``length`` words, that is, would meet in a node of a suffix tree at that
depth or deeper. No tree is built: a word is in a repeated passage exactly if
it is in a repeated window of ``length`` words, so a hash of each suffix's
first ``length`` words stands for its node, and the longest repeats are not
needed.

1. A suffix's prefix runs up to its anchor, the smallest hashed word sequence
   among the first ``length`` words, so prefixes vary in length. Anchors that
   one document alone has can't repeat and drop out.
2. The remaining suffixes are grouped by anchor. An anchor with more suffixes
   than fit in memory is split further, by the words that follow.
3. Each group, called a subtree here, is read once in order of documents: every
   node keeps its first document, and the suffixes that later documents add to
   it are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import text

ANCHOR_WORDS = 8
GROUP_ANCHORS = 20_000
"""Anchors in one subtree, about; longer lists are split."""

_REPEATS = "doc_id long, version long, starts array<int>"


class Suffixes(NamedTuple):
    """Suffixes of at least the wanted length: document, word number within
    it, anchor, and node at the wanted depth."""

    doc: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    node: np.ndarray


def suffixes(texts: pa.Array, length: int) -> Suffixes:
    found = text.words(texts, text.SPACED)
    counts = np.bincount(found.doc, minlength=len(texts))
    ends = np.cumsum(counts)
    word = np.arange(len(found.doc))
    start = np.flatnonzero(word + length <= ends[found.doc]) if len(word) else word
    if not len(start):
        return Suffixes(start, start, start.astype(np.uint64), start.astype(np.uint64))
    roll = text.Rolling(found.hash)
    size = min(ANCHOR_WORDS, length)
    begin = np.arange(len(word) - size + 1)
    least, span, wanted = roll(begin, begin + size), 1, length - size + 1
    while 2 * span <= wanted:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    anchor = np.minimum(least[start], least[start + wanted - span])
    return Suffixes(found.doc[start], start - (ends - counts)[found.doc[start]], anchor, roll(start, start + length))


def _lists(heads: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[heads, len(values)], pa.int32()), pa.array(values, kind))


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of ``keys`` begins."""
    fresh = np.ones(len(keys[0]), bool)
    if len(fresh):
        fresh[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(fresh)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """Each document's anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.slices(batches, "text"):
            found = suffixes(part.column("text"), length)
            order = np.lexsort((found.anchor, found.doc))
            doc, anchor = found.doc[order], found.anchor[order]
            head = _heads(doc, anchor)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc[head])), part.column("version").take(pa.array(doc[head])), pa.array(anchor[head].view(np.int64))], ["doc_id", "version", "anchor"]
            )

    return docs.mapInArrow(run, "doc_id long, version long, anchor long")


def _grouped_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """Suffixes with a shared anchor (``shared``), a row per document and
    subtree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.slices(batches, "text"):
            shared = part.column("shared").flatten()
            anchors, parts = (shared.field(k).to_numpy(zero_copy_only=False) for k in range(2))
            if not len(anchors):
                continue
            anchors, first = np.unique(anchors.view(np.uint64), return_index=True)
            parts = parts[first].astype(np.uint64)
            found = suffixes(part.column("text"), length)
            place = np.minimum(np.searchsorted(anchors, found.anchor), len(anchors) - 1)
            hit = np.flatnonzero(anchors[place] == found.anchor)
            doc, start, anchor, node = (x[hit] for x in found)
            group = text.mixed(anchor + node % parts[place[hit]])
            order = np.lexsort((start, group, doc))
            doc, start, group, node = (x[order] for x in (doc, start, group, node))
            head = _heads(doc, group)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(group[head].view(np.int64)),
                    part.column("doc_id").take(pa.array(doc[head])),
                    part.column("version").take(pa.array(doc[head])),
                    _lists(head, start, pa.int32()),
                    _lists(head, node.view(np.int64), pa.int64()),
                ],
                ["subtree", "doc_id", "version", "starts", "nodes"],
            )

    return docs.mapInArrow(run, "subtree long, doc_id long, version long, starts array<int>, nodes array<long>")


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes whose node an earlier document has. Rows come by subtree, then
    document; only the nodes of the subtree that a batch ends in are kept for
    the next batch."""
    last, old_nodes, old_docs = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        subtree, doc_ids, version = (batch.column(k).to_numpy() for k in range(3))
        nodes = batch.column("nodes").flatten().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), batch.column("starts").value_lengths().to_numpy())
        if subtree[0] != last:
            old_nodes, old_docs = old_nodes[:0], old_docs[:0]
        all_nodes, all_docs = np.r_[old_nodes, nodes], np.r_[old_docs, doc_ids[row]]
        _, first, which = np.unique(all_nodes, return_index=True, return_inverse=True)
        hit = np.flatnonzero((all_docs > all_docs[first][which])[len(old_nodes) :])
        head = _heads(row[hit])
        at = row[hit][head]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids[at]), pa.array(version[at]), _lists(head, batch.column("starts").flatten().to_numpy()[hit], pa.int32())], ["doc_id", "version", "starts"]
        )
        same_tree = np.r_[np.full(len(old_nodes), subtree[0] == subtree[-1]), subtree[row] == subtree[-1]]
        keep = first[same_tree[first]]
        last, old_nodes, old_docs = subtree[-1], all_nodes[keep], all_docs[keep]


def _without(docs: DataFrame, length: int) -> DataFrame:
    """Texts without the words of the windows that begin at ``starts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.slices(batches, "text"):
            texts = part.column("text")
            data, at = text.text_bytes(texts)
            begin, end = text.runs(text.SPACED[data], at)
            doc = np.searchsorted(at, begin, "right") - 1
            counts = np.bincount(doc, minlength=len(texts))
            first = np.cumsum(counts) - counts
            starts = part.column("starts")
            window = starts.flatten().to_numpy(zero_copy_only=False) + np.repeat(first, starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            change = np.bincount(window.astype(np.int64), minlength=len(begin) + length + 1).astype(np.int64)
            change[length:] -= change[:-length].copy()
            gone = np.cumsum(change)[: len(begin)] > 0
            kept = np.flatnonzero(~gone)
            final = np.r_[doc[kept][1:] != doc[kept][:-1], True][: len(kept)]
            size = end[kept] - begin[kept] + ~final
            edges = np.zeros(len(data) + 2, np.int8)
            edges[begin[kept]] += 1
            np.subtract.at(edges, begin[kept] + size, 1)
            inside = np.cumsum(edges[: len(data)], dtype=np.int8) > 0
            letters = np.where(text.WHITE_SPACE[data], np.uint8(0x20), data)[inside]
            offsets = np.r_[0, np.cumsum(np.bincount(doc[kept], size, len(texts)))].astype(np.int32)
            removed = np.bincount(doc, gone, len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), pa.array(removed), pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(letters))],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return docs.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Texts without passages of ``length`` or more words that a document with
    a smaller ``doc_id`` has too.

    ``docs`` has ``doc_id`` and ``text``; words are what ASCII white space
    separates, compared unchanged. Returns a row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left, joined
    by single spaces. What repeats is judged on the texts as given, so all but
    the first copy of a long text end up empty. Passages that repeat within
    one document stay, also between rows with the same ``doc_id``. Null and
    empty texts give an empty text; rows without ``doc_id`` lose nothing and
    take nothing. Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("version", F.xxhash64("text"))
    anchors = _anchors(docs, length).where("doc_id is not null")
    shared = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n"))
        .where("least < most")
        # Another key than the grouping's lets Spark shuffle for the join itself, and so split anchors that very many documents have.
        .select(F.bitwise_not("anchor").alias("key"), F.ceil(F.col("n") / GROUP_ANCHORS).cast("int").alias("parts"))
    )
    by_doc = (
        anchors.withColumn("key", F.bitwise_not("anchor"))
        .join(shared, "key")
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("anchor", "parts")).alias("shared"))
    )
    tree_rows = _grouped_suffixes(docs.where("doc_id is not null").join(by_doc, ["doc_id", "version"], "left").select("doc_id", "version", "text", "shared"), length)
    repeats = tree_rows.repartition("subtree").sortWithinPartitions("subtree", "doc_id").mapInArrow(_repeats, _REPEATS)
    gone = repeats.groupBy("doc_id", "version").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    return _without(docs.join(gone, ["doc_id", "version"], "left").select("doc_id", "text", "starts"), length)

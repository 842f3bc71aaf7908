"""Groups of documents whose word n-gram sets are nearly equal.

The Jaccard distance between sets is a metric, so distances to a pivot bound
distances between documents: the triangle inequality. The join is exact and
runs in four steps:

1. Documents with equal sets become one. The others are placed in regions.
   Ordinary texts are all at distance 1 from any pivot, where the inequality
   tells nothing, so regions come from the n-grams themselves: a set lacks few
   of a similar set's n-grams, so in any order that holds for all sets, one of
   each set's first n-grams is among the first of the other. One of the sets
   with such an n-gram is its pivot, and every set with it belongs to the
   pivot's region, so documents on a border belong to several.
   N-grams of a passage that very many documents have would gather them all, so
   the most frequent n-grams come last in the order.
2. A region too large for one task is split into blocks. Documents that share an
   n-gram by chance leave their block again: outlines a tenth the size of the sets
   give a least distance, and only documents with a possible partner stay.
3. In a block, all documents are compared with a central one. Those within reach
   are linked. Each one outside becomes a pivot in turn, against the documents
   that the distances so far leave possible.
4. Links within blocks connect nearly all edited copies of one text. In a region
   of several blocks, only the documents outside its largest group so far can
   add links, so these meet every block.
5. All links make the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm import bitmaps, text
from tiffin.llm.graph import components
from tiffin.llm.store import stored


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed ``size``-word sequences of each text, ascending,
    and where each text's begin (the last entry is the end)."""
    found = text.words(texts, text.SPACED, text.LOWERED)
    counts = np.bincount(found.doc, minlength=len(texts))
    ends = np.cumsum(counts)
    n = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    doc = np.repeat(np.arange(len(texts)), n)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n) + (ends - counts)[doc]
    whole = text.Rolling(found.hash)(start, np.minimum(start + size, ends[doc]))
    order = np.lexsort((whole, doc))
    doc, whole = doc[order], whole[order]
    fresh = np.r_[True, (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1])][: len(doc)]
    return whole[fresh], np.r_[0, np.cumsum(np.bincount(doc[fresh], minlength=len(texts)))]


def _digests(sets: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """128 bits that stand for each whole set."""
    return [np.r_[np.uint64(0), np.cumsum(text.mixed(sets ^ np.uint64(salt)), dtype=np.uint64)][at[1:]] - np.r_[np.uint64(0), np.cumsum(text.mixed(sets ^ np.uint64(salt)), dtype=np.uint64)][at[:-1]] for salt in (11, 23)]


def _set_table(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.slices(batches, "text"):
            sets, at = shingles(part.column("text"), size)
            high, low = _digests(sets, at)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(at)), pa.array(high.view(np.int64)), pa.array(low.view(np.int64))], ["doc_id", "n_shingles", "high", "low"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, high long, low long")


BUCKET_SHINGLES = 1 << 22
"""N-grams of the documents whose first n-grams meet in one bucket, about, so that it fits in memory."""

SAMPLED = 16
"""One in so many documents is read to find frequent n-grams."""
FREQUENT = 4
"""Sampled documents that have a frequent n-gram, at least."""
MOST_FREQUENT = 1 << 18
"""Frequent n-grams that are told apart; any choice of them gives the same links."""

BLOCK_SHINGLES = 1 << 21
"""N-grams in one block of a region, about."""
DOCUMENT_SHINGLES = 256
"""What each document counts in a block besides its n-grams."""

SPREAD = 16
"""Bits for each document that is looked for among all texts."""


def first_shingles(sets: np.ndarray, at: np.ndarray, similarity: Fraction, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams by which each set finds all similar ones, and whose they are.

    Of n elements, at most (1 - similarity) * n are missing in a similar set. If
    every set keeps one more than that, the first in an order that holds for
    all sets, then the first common element of two similar sets is kept by both.
    Those among ``frequent`` (ascending, with their ``counts``) come last.
    """
    n = np.diff(at)
    doc = np.repeat(np.arange(len(n)), n)
    order = np.arange(len(sets))
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, sets), len(frequent) - 1)
        order = np.lexsort((np.where(frequent[place] == sets, counts[place], 0), doc))
    missing = n * (similarity.denominator - similarity.numerator) // similarity.denominator
    kept = np.arange(len(sets)) - at[:-1][doc] <= missing[doc]
    return sets[order[kept]], doc[kept]


def _frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that very many documents have, ascending, and in how many sampled
    documents each is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.slices(batches, "text"):
            found, counts = np.unique(shingles(part.column("text"), size)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    counts = sample.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
    rows = counts.orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).toArrow()
    found, n = rows["shingle"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(found)
    return found[order], n[order]


def _regions(docs: DataFrame, size: int, similarity: Fraction, buckets: int, sets: DataFrame | None = None) -> DataFrame:
    """Documents that share one of their first n-grams with the pivot of
    ``region``: ``region``, ``doc_id``.

    N-grams are hashed and dealt to buckets. Tasks send each bucket one packed
    row for every slice of documents, since rows of single n-grams would take
    more room than the texts. Digests stand for the sets, so equal ones are one
    set wherever they meet. Its smallest ``doc_id`` is looked up in ``sets``,
    the set table of ``docs``, which is made here if it isn't given.
    """
    frequent, frequency = _frequent_shingles(docs, size)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for part in text.slices(batches, "text"):
            found, at = shingles(part.column("text"), size)
            digests, _ = _digests(found, at)
            kept, doc = first_shingles(found, at, similarity, frequent, frequency)
            fresh = np.zeros(len(digests), bool)
            fresh[np.unique(digests, return_index=True)[1]] = True
            fresh &= ~np.isin(digests, seen)
            seen = np.r_[seen, digests[fresh]]
            hashed, owner = text.mixed(kept[fresh[doc]]), digests[doc[fresh[doc]]]
            order = np.argsort(hashed)
            hashed, owner = hashed[order], owner[order]
            bucket = ((hashed >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
            first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)])
            lists = pa.array(np.r_[first, len(bucket)], pa.int32())
            # Within a bucket, half of the hash tells n-grams apart. If it doesn't, documents meet for nothing.
            keys = pa.array(hashed.astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[first]), pa.ListArray.from_arrays(lists, keys), pa.ListArray.from_arrays(lists, pa.array(owner.view(np.int64)))],
                ["bucket", "shingles", "sets"],
            )

    def meet(table: pa.Table) -> pa.Table:
        keys, owner = (np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]) for name in ("shingles", "sets"))
        order = np.lexsort((owner, keys))
        keys, owner = keys[order], owner[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        last = np.r_[first[1:], len(keys)] - 1
        shared = np.repeat(owner[first] != owner[last], last - first + 1)
        pairs = np.unique(np.c_[np.repeat(owner[first], last - first + 1)[shared], owner[shared]], axis=0)
        return pa.table({"region": pairs[:, 0], "high": pairs[:, 1]})

    packed = docs.mapInArrow(pack, "bucket int, shingles array<int>, sets array<long>")
    members = packed.groupBy("bucket").applyInArrow(meet, "region long, high long").distinct()
    sets = _set_table(docs, size) if sets is None else sets
    return members.join(sets.where("n_shingles > 0").groupBy("high").agg(F.min("doc_id").alias("doc_id")), "high").select("region", "doc_id")


def outlined(sets: np.ndarray, at: np.ndarray, similarity: Fraction = Fraction("0.8")) -> list[bytes]:
    """How many elements of each set fall in each of 2**k cells, up to 255.

    A set has at most as many cells as elements. The higher the ``similarity``,
    the fewer cells tell chance partners apart.
    """
    share = 16 * float((1 - similarity) / (1 + similarity)) ** 2
    mixed = text.mixed(sets ^ np.uint64(7))
    result = []
    for i in range(len(at) - 1):
        n = int(at[i + 1] - at[i])
        cells = 1 << max(4, min(n.bit_length() - 1, int(n * share).bit_length()))
        counts = np.bincount((mixed[at[i] : at[i + 1]] & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
        result.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
    return result


def with_partner(sizes: np.ndarray, outlines: list[bytes], similarity: Fraction) -> np.ndarray:
    """Which sets may have a similar one among the others: 0 if none, else the
    number of the group that possible partners make.

    One element more or less changes one cell by one at most, so sets differ in
    at least as many elements as their outlines do. Only sets of similar size
    are compared. Longer outlines are folded to the shortest of them, which keeps
    that true.
    """
    order = np.argsort(sizes, kind="stable")
    n, ordered = sizes[order], [outlines[i] for i in order]
    first = np.searchsorted(n, n * float(similarity) * (1 - 1e-9))
    last = np.searchsorted(n, n / float(similarity) * (1 + 1e-9), "right")
    cells = np.array([len(ordered[i]) for i in first])
    folded = {}
    for c in np.unique(cells):
        start, end = first[cells == c].min(), last[cells == c].max()
        folded[c] = start, np.stack([np.minimum(np.frombuffer(o, np.uint8).reshape(-1, c).sum(0), 255) for o in ordered[start:end]]).astype(np.int16)
    most = float((1 - similarity) / (1 + similarity)) * (1 + 1e-9)
    groups, free = np.zeros(len(n), np.int64), np.ones(len(n), bool)
    for i in range(len(n)):
        if not free[i]:
            continue
        free[i], found = False, [i]
        for member in found:
            start, rows = folded[cells[member]]
            others = first[member] + np.flatnonzero(free[first[member] : last[member]])
            near = others[np.abs(rows[others - start] - rows[member - start]).sum(1) <= most * (n[others] + n[member])]
            free[near] = False
            found.extend(near.tolist())
        if len(found) > 1:
            groups[order[found]] = i + 1
    return groups


def _outlines(docs: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.slices(batches, "text"):
            sets, at = shingles(part.column("text"), size)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(at)), pa.array(outlined(sets, at, similarity), pa.binary())], ["doc_id", "n", "outline"])

    return docs.mapInArrow(run, "doc_id long, n long, outline binary")


def _region_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text.slices(batches, "text"):
            sets, at = shingles(part.column("text"), size)
            regions = part.column("regions")
            which = np.repeat(np.arange(part.num_rows), regions.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays([regions.flatten(), part.column("doc_id").take(pa.array(which)), lists.take(pa.array(which))], ["region", "doc_id", "shingles"])

    return docs.mapInArrow(run, "region long, doc_id long, shingles array<long>")


def linked(sets: list[np.ndarray], similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect whatever chains of similar sets connect.

    Not all pairs are returned: sets that are connected already need no
    further link.
    """
    n = np.array([len(s) for s in sets])
    _, elements = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.r_[0, np.cumsum(n)]
    group = np.arange(len(sets))
    popular = np.add.reduceat(np.bincount(elements)[elements], at[:-1]) / n
    waiting = np.ones(len(sets), bool)
    distances: list[np.ndarray] = []
    reach = float(1 - similarity) + 1e-9
    links = []
    pivot = int(popular.argmax())
    while True:
        waiting[pivot] = False
        possible = group != group[pivot]
        for d in distances[:8]:
            possible &= np.abs(d - d[pivot]) <= reach
        mark = np.zeros(elements.max() + 1, bool)
        mark[elements[at[pivot] : at[pivot + 1]]] = True
        others = np.flatnonzero(possible)
        if len(distances) < 8 or len(others) > len(sets) // 8:
            common = np.add.reduceat(mark[elements], at[:-1], dtype=np.int64)
            if len(distances) < 8:
                distances.append(1 - common / (n + n[pivot] - common))
            common = common[others]
        else:
            common = np.array([mark[elements[at[i] : at[i + 1]]].sum() for i in others], np.int64)
        near = others[similarity.denominator * common >= similarity.numerator * (n[others] + n[pivot] - common)]
        for i in near:
            links.append((pivot, int(i)))
        group[np.isin(group, group[near])] = group[pivot]
        # Pairs within the largest group need no check, and pairs with it are checked from the other side.
        largest = np.bincount(group).argmax()
        left = np.flatnonzero(waiting & (group != largest))
        if not len(left):
            return links
        pivot = int(left[0])


def _of_similar_size(members: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """``members`` without those that are too long or short for all others of their ``region``."""
    by_size = Window.partitionBy("region").orderBy("n_shingles")
    n, least, whole = F.col("n_shingles"), F.lit(similarity.numerator), F.lit(similarity.denominator)
    similar = (F.lag(n).over(by_size) * whole >= n * least) | (n * whole >= F.lead(n).over(by_size) * least)
    sized = members.join(sets.select("doc_id", "n_shingles"), "doc_id")
    return sized.withColumn("similar", similar).where("similar").select("region", "doc_id").distinct()


def _links(members: DataFrame, docs: DataFrame, sets: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """Links that connect the similar documents of each ``region`` of
    ``members``: ``a``, ``b``. Each region is one task's. ``sets`` is the set
    table of ``docs``."""

    def prune(table: pa.Table) -> pa.Table:
        groups = with_partner(table["n"].to_numpy(), table["outline"].to_pylist(), similarity)
        # Named by their documents, groups that several regions have are compared once.
        names = np.zeros(len(groups) + 1, np.uint64)
        np.add.at(names, groups, text.mixed(table["doc_id"].to_numpy().view(np.uint64) ^ np.uint64(5)))
        return pa.table({"region": names[groups].view(np.int64), "doc_id": table["doc_id"]}).filter(pa.array(groups > 0))

    def join(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        _, first = np.unique(ids, return_index=True)
        lists = table["shingles"].combine_chunks()
        links = linked([lists[int(i)].values.to_numpy().view(np.uint64) for i in first], similarity)
        return pa.table({"a": pa.array([ids[first[x]] for x, _ in links], pa.int64()), "b": pa.array([ids[first[y]] for _, y in links], pa.int64())})

    possible = _of_similar_size(members, sets, similarity).join(_outlines(docs, size, similarity), "doc_id").select("region", "doc_id", "n", "outline").groupBy("region").applyInArrow(prune, "region long, doc_id long")
    regions = stored(possible.groupBy("doc_id").agg(F.collect_set("region").alias("regions")))
    # Few texts have a region left. The others, but for one in SPREAD, are left out before the join can move them.
    spread = min(SPREAD * (regions.count() + 1), bitmaps.MOST * bitmaps.BITS)
    number = F.pmod(F.xxhash64("doc_id"), F.lit(spread))
    texts = bitmaps.picked(docs, number, regions.select(number.alias("number"), F.lit(1).alias("copy")))
    placed = _region_sets(texts.join(regions, "doc_id").select("doc_id", "text", "regions"), size)
    return placed.groupBy("region").applyInArrow(join, "a long, b long")


def _block(blocks: str) -> F.Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks))


def _between_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of blocks in which the documents of split regions meet that links
    within blocks leave apart: ``region``, ``doc_id``.

    ``members`` has ``region``, ``doc_id``, ``weight`` and ``blocks``. Within
    the largest group of a region, all documents are connected already. Every
    other one meets all documents of its region.
    """
    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    largest = grouped.groupBy("region", "component").count().groupBy("region").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    apart = grouped.join(largest, "region").where("component != largest")
    rows = apart.groupBy("region").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("rows"))
    apart = apart.join(rows, "region").select("region", "doc_id", _block("rows").alias("row"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    others = members.join(rows, "region").select("region", "doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"), _block("blocks").alias("block"))
    return apart.union(others).select(F.xxhash64("region", "row", "block").alias("region"), "doc_id").distinct()


def near_copies(docs: DataFrame, size: int = 5, similarity: str = "0.8") -> DataFrame:
    """The group of near copies that each document belongs to.

    ``docs`` has ``doc_id`` and ``text``. A document's set holds its distinct
    sequences of ``size`` words (what ASCII white space separates, A-Z as a-z);
    a shorter text is one sequence. Documents are linked if their sets'
    intersection is at least ``similarity`` (an exact decimal) of their union.
    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to, however many.
    Null, empty and blank texts have no sequences and are linked with nothing.
    Rows without ``doc_id`` have no component. Other columns are left out.
    """
    least = Fraction(similarity)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(_set_table(docs, size))
    equal = sets.where("n_shingles > 0 and doc_id is not null").groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = equal.where("first < last").select(F.bitwise_not("high").alias("high_key"), "low", "first")
    same = (
        sets.where("n_shingles > 0").select("doc_id", F.bitwise_not("high").alias("high_key"), "low").join(copies, ["high_key", "low"]).where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    )
    if least < 1:
        total = sets.agg(F.sum("n_shingles")).first()[0] or 0
        buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / BUCKET_SHINGLES))
        known = docs.where("doc_id is not null")
        weights = sets.groupBy("doc_id").agg(F.sum(F.col("n_shingles") + DOCUMENT_SHINGLES).alias("weight"))
        members = stored(_regions(known, size, least, buckets, sets).distinct().join(weights, "doc_id"))
        blocks = members.groupBy("region").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks"))
        split = blocks.where("blocks > 1")
        whole = members.join(blocks, "region").select(F.when(F.col("blocks") > 1, F.xxhash64("region", _block("blocks"))).otherwise(F.col("region")).alias("region"), "doc_id")
        same = same.union(_links(whole, known, sets, size, least))
        if not split.isEmpty():
            same = stored(same)
            apart = _between_blocks(members.join(split, "region"), components(same))
            same = same.union(_links(apart, known, sets, size, least))
    groups = components(same)
    return sets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))

"""Contiguous shards whose largest is as small as possible.

Documents are ordered by a digest of their text, so equal texts are
neighbours, and that order is cut into a fixed number of ranges: the atomic
groups. Only the ranges' sizes come to the driver. There, a binary search
finds the smallest capacity with which the ranges, filled in greedily, fit the
shards, and the cuts follow from it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.store import stored

RANGES = 1 << 16
"""Atomic groups, whatever the number of documents."""

SALTS = 64
"""Parts in which the documents of one range are numbered."""


def fits(ends: np.ndarray, start: int, shards: int, capacity: int) -> bool:
    """Whether the groups behind ``start`` fit; ``ends`` are running totals."""
    for _ in range(shards):
        if start >= ends[-1]:
            return True
        at = np.searchsorted(ends, start + capacity, "right")
        if not at or ends[at - 1] <= start:
            return False
        start = int(ends[at - 1])
    return start >= ends[-1]


def cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard ends, as a number of groups.

    No shard exceeds the smallest feasible capacity. Within it, each shard
    takes about its share of what is left, so that the last ones are not short.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(-(-total // shards), int(max(sizes, default=0))), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(ends, 0, shards, middle) else (middle + 1, high)
    start, result = 0, []
    for left in range(shards, 0, -1):
        wanted = start + (total - start) / left
        at = int(np.searchsorted(ends, wanted))
        choices = {int(ends[i]) for i in (at - 1, at) if 0 <= i < len(ends)} | {start}
        for end in sorted(choices, key=lambda e: abs(e - wanted)):
            if start <= end <= start + low and fits(ends, end, left - 1, low):
                break
        else:
            end = int(ends[np.searchsorted(ends, start + low, "right") - 1])
        start = end
        result.append(int(np.searchsorted(ends, start, "right")) if total else 0)
    return np.array(result)


def _body() -> Column:
    return F.coalesce("text", F.lit(""))


def _range() -> Column:
    return F.conv(F.substring(F.md5(_body()), 1, 4), 16, 10).cast("int")


def _size() -> Column:
    return (F.octet_length(_body()) + 1).cast("long")


def _shard_of_range(ranged: DataFrame, shards: int) -> Column:
    """The shard of each ``range`` of ``ranged``, from all its ``size``."""
    sizes = np.zeros(RANGES, np.int64)
    totals = ranged.groupBy("range").agg(F.sum("size").alias("size")).toArrow()  # a row per range at most
    sizes[totals["range"].to_numpy()] = totals["size"].to_numpy()
    place = F.lit(0)
    for end in cuts(sizes, shards)[:-1]:
        place = place + (F.col("range") >= int(end)).cast("int")
    return place


def with_shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with the ``shard`` that :func:`shard` gives each row. A column
    of that name is replaced; all others pass through."""
    place = _shard_of_range(docs.select(_range().alias("range"), _size().alias("size")), shards)
    names = [c for c in docs.columns if c.lower() not in ("shard", "range")]
    aside = F.struct(*(F.col(c) for c in docs.columns if c.lower() == "range"), F.lit(0).alias("none")).alias("_aside")
    placed = docs.select(*names, aside, _range().alias("range")).withColumn("shard", place)
    return placed.select(*(placed["_aside"][c].alias(c) if c.lower() == "range" else c for c in docs.columns if c.lower() != "shard"), "shard")


def shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put documents into ``shards`` shards of nearly equal bytes.

    ``docs`` has ``doc_id`` and ``text``. Returns a row per row of ``docs``:
    ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` from 0
    and ``slot``, the document's place in its shard, without gaps from 0. Equal
    texts share a shard; null counts as the empty text. The result depends on
    the rows alone, not on their order, but for which of fully equal rows comes
    first. With few texts, shards may stay empty. Other columns are left out.
    """
    rows = stored(
        docs.select(
            "doc_id",
            _size().alias("size"),
            F.crc32(_body()).alias("text_crc32"),
            F.md5(_body()).alias("digest"),
            _range().alias("range"),
            F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"),
        )
    )
    place = _shard_of_range(rows, shards)
    in_order = Window.partitionBy("shard").orderBy("range", "salt").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        rows.groupBy("range", "salt")
        .count()
        .withColumn("shard", place)
        .withColumn("before", F.coalesce(F.sum("count").over(in_order), F.lit(0)))
        .select("range", "salt", "shard", "before")
    )
    number = F.row_number().over(Window.partitionBy("range", "salt").orderBy("digest", "doc_id"))
    return (
        rows.withColumn("number", number)
        .join(cells, ["range", "salt"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).cast("long").alias("slot"))
    )

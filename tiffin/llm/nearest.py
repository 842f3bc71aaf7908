"""Exact top-k search by inner product, in three phases.

Every task scores its share of the vectors against all queries of a block.
First it sends only the head of its score list; the k-th best score gathered
for a query is a cutoff that no result can be below. Then, with the cutoffs
known everywhere, each task sends its entries that reach them, with their
scores worked out exactly. That is about k entries a query in all, instead of
k from every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_QUERIES = 20_000
"""Queries that one pass answers, about."""

_ROWS = 512
_SAFE = 2.0**53


def scaled(vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and those as rows of floor(64 * x).

    Vectors that are null or hold a null, infinite or NaN component cannot.
    Shorter ones count as filled up with zeros.
    """
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(64 * vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    row = np.repeat(np.arange(len(sizes)), sizes)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row, ~np.isfinite(values), len(sizes)) == 0)
    width = max(sizes, default=0) if width is None else width
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = usable[row] & (place < width)
    matrix = np.zeros((len(sizes), width))
    matrix[row[kept], place[kept]] = values[kept]
    return usable, matrix[usable]


def _shares(batches: Iterator[pa.RecordBatch], queries: np.ndarray, query_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
    """Ids, vectors and scores (a row per query) of a few vectors at a time,
    and how far rounding can move a score. A query's own row scores -inf."""
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            part = batch.slice(first, _ROWS)
            usable, matrix = scaled(part.column(1), queries.shape[1])
            ids = part.column(0).to_numpy(zero_copy_only=False)[usable]
            if len(ids):
                scores = queries @ matrix.T
                bound = np.abs(queries).max(initial=0) * np.abs(matrix).max(initial=0) * queries.shape[1]
                scores[query_ids[:, None] == ids] = -np.inf
                yield ids, matrix, scores, 0.0 if bound < _SAFE else bound * queries.shape[1] * 2.0**-50


def _exact(a: np.ndarray, b: np.ndarray) -> int:
    total = sum(int(x) * int(y) for x, y in zip(a, b, strict=True))
    return max(-(2**63), min(2**63 - 1, total))


def _block(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    usable, matrix = scaled(queries["vector"].combine_chunks()) if len(queries) else (np.zeros(0, bool), np.zeros((0, 0)))
    ids = queries["id"].to_numpy()[usable]
    head = max(1, -(-2 * k // max(1, vectors.rdd.getNumPartitions())))

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(ids), head), -np.inf)
        for _, _, scores, slack in _shares(batches, matrix, ids):
            best = np.sort(np.c_[best, scores - slack], axis=1)[:, -head:]
        row, column = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(best[row, column])], ["query", "score"])

    gathered = vectors.mapInArrow(heads, "query int, score double")
    kth = F.sort_array(F.collect_list("score"), asc=False)
    rows = gathered.groupBy("query").agg(F.get(kth, F.lit(k - 1)).alias("cutoff")).where("cutoff is not null").toArrow()
    cutoffs = np.full(len(ids), np.finfo(float).min)
    cutoffs[rows["query"].to_numpy()] = rows["cutoff"].to_numpy()

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_ids, vecs, scores, slack in _shares(batches, matrix, ids):
            query, vec = np.nonzero(scores + slack >= cutoffs[:, None])
            exact = scores[query, vec].astype(np.int64) if not slack else np.array([_exact(matrix[q], vecs[v]) for q, v in zip(query, vec, strict=True)], np.int64)
            order = np.lexsort((vec_ids[vec], -exact.astype(float), query))
            if not slack:  # beyond the k-th entry of a share nothing can be a result
                q = query[order]
                order = order[np.arange(len(q)) - np.searchsorted(q, q) < k]
            yield pa.RecordBatch.from_arrays([pa.array(ids[query[order]]), pa.array(vec_ids[vec[order]]), pa.array(exact[order])], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(entries, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: F.Column, k: int = 20, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query`` holds
    are the queries, and every other row is searched for each of them.
    Components count as floor(64 * x), so scores are whole numbers. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go
    by the smaller ``vec_id``. With fewer than ``k`` others, all are returned.
    Vectors that are null or hold null or non-finite components take no part,
    and neither do rows without ``vec_id``; shorter vectors count as filled up
    with zeros. Scores beyond 64 bits count as the nearest 64-bit number.
    """
    vectors = vectors.where("vec_id is not null")
    asked = vectors.where(is_query).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    n_blocks = 1 + asked.count() // block_queries
    found = [_block(vectors, asked.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == b).toArrow(), k) for b in range(n_blocks)]
    entries = found[0]
    for more in found[1:]:
        entries = entries.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return entries.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Hard negatives: vectors of another label that score nearly as high as an
anchor's positives.

The anchors of a block are joined into a spanning tree of short edges. For two
anchors at distance d, the scores of a vector x differ by d * |x| at most, so what
is known of its score at a parent bounds its score at each child. Only where these
bounds overlap the window of scores that an anchor still looks for is the score
worked out. The windows narrow while better vectors are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.nearest import scaled

BLOCK_ANCHORS = 4096
"""Anchors that one pass over the vectors serves, about."""

_ROWS = 512


class Vectors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray


class Tree(NamedTuple):
    """A spanning tree: each point's parent, its distance, and the points by depth."""

    parent: np.ndarray
    edge: np.ndarray
    levels: list[np.ndarray]


class Found(NamedTuple):
    """Vectors found for a window of an anchor, best first."""

    window: np.ndarray
    score: np.ndarray
    vec_id: np.ndarray


def spanning_tree(points: np.ndarray) -> Tree:
    """The minimum spanning tree of ``points``, grown from the first one."""
    parent, depth = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    squares, distance, new = (points**2).sum(axis=1), np.full(len(points), np.inf), 0
    outside = np.ones(len(points), bool)
    for _ in range(len(points) - 1):
        outside[new] = False
        to_new = squares + squares[new] - 2 * points @ points[new]
        closer = outside & (to_new < distance)
        distance[closer], parent[closer] = to_new[closer], new
        new = int(np.where(outside, distance, np.inf).argmin())
        depth[new] = depth[parent[new]] + 1
    edge = np.sqrt(((points - points[parent]) ** 2).sum(axis=1))
    return Tree(parent, edge, [np.flatnonzero(depth == d) for d in range(depth.max(initial=-1) + 1)])


def _shares(batches: Iterator[pa.RecordBatch], width: int | None = None) -> Iterator[Vectors]:
    """The usable vectors of columns id, label and vector, a few at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            part = batch.slice(first, _ROWS)
            usable, values = scaled(part.column("vector"), width)
            yield Vectors(part.column("id").to_numpy()[usable], part.column("label").to_numpy()[usable], values)


def _overlapping(anchors: np.ndarray, tree: Tree, share: Vectors, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores between ``low`` and ``high`` of each anchor, among the pairs that are
    ``wanted``: the anchor's and the vector's number, and the score."""
    sizes = np.sqrt((share.values**2).sum(axis=1))
    least, most = np.full((2, *wanted.shape), [[[-np.inf]], [[np.inf]]])
    found = []
    for depth, level in enumerate(tree.levels):
        if depth:
            reach = tree.edge[level, None] * sizes * (1 + 1e-9) + 1e-3  # more than rounding can cost
            least[level], most[level] = least[tree.parent[level]] - reach, most[tree.parent[level]] + reach
        overlap = (wanted[level] | (depth == 0)) & (least[level] <= high[level, None]) & (most[level] >= low[level, None])
        rows, columns = np.flatnonzero(overlap.any(axis=1)), np.flatnonzero(overlap.any(axis=0))
        scores = anchors[level[rows]] @ share.values[columns].T
        least[np.ix_(level[rows], columns)] = most[np.ix_(level[rows], columns)] = scores
        hit = wanted[np.ix_(level[rows], columns)] & (scores >= low[level[rows], None]) & (scores <= high[level[rows], None])
        row, column = np.nonzero(hit)
        found.append((level[rows[row]], columns[column], scores[row, column]))
    return tuple(np.concatenate(f) for f in zip(*found, strict=True))


def _first(found: Found, k: int) -> Found:
    """The ``k`` best of each window; equal scores go by the smaller id."""
    order = np.lexsort((found.vec_id, -found.score, found.window))
    window = found.window[order]
    order = order[np.arange(len(window)) - np.searchsorted(window, window) < k]
    return Found(*(f[order] for f in found))


def _best(shares: Iterator[Vectors], anchors: Vectors, tree: Tree, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> tuple[Found, np.ndarray]:
    """The ``k`` best vectors within each window, and the windows' lower ends as
    those have raised them. ``low`` and ``high`` have a row per anchor and a
    column per window; windows are numbered through."""
    best, low = Found(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)), low.copy()
    for share in shares:
        if not len(share.ids) or not len(anchors.ids):
            continue
        wanted = ((anchors.labels[:, None] == share.labels) == same_label) & (anchors.ids[:, None] != share.ids)
        anchor, vector, score = _overlapping(anchors.values, tree, share, wanted, low.min(axis=1), high.max(axis=1))
        pair, column = np.nonzero((score[:, None] >= low[anchor]) & (score[:, None] <= high[anchor]))
        more = Found(anchor[pair] * low.shape[1] + column, score[pair], share.ids[vector[pair]])
        best = _first(Found(*(np.r_[a, b] for a, b in zip(best, more, strict=True))), k)
        kth = np.flatnonzero(np.arange(len(best.window)) - np.searchsorted(best.window, best.window) == k - 1)
        low.flat[best.window[kth]] = best.score[kth]
    return best, low


def _search(vectors: DataFrame, anchors: Vectors, tree: Tree, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """Columns ``window``, ``score``, ``vec_id`` and ``rank``: the ``k`` best
    vectors within each window of each anchor."""
    # The anchors are vectors too: the k-th best of them is a safe lower end.
    own = (Vectors(*(a[i : i + _ROWS] for a in anchors)) for i in range(0, len(anchors.ids), _ROWS))
    _, low = _best(own, anchors, tree, low, high, same_label, k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, _ = _best(_shares(batches, anchors.values.shape[1]), anchors, tree, low, high, same_label, k)
        yield pa.RecordBatch.from_arrays([pa.array(best.window), pa.array(best.score.astype(np.int64)), pa.array(best.vec_id)], ["window", "score", "vec_id"])

    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))
    return vectors.mapInArrow(run, "window long, score long, vec_id long").withColumn("rank", rank).where(F.col("rank") <= k)


def _block(vectors: DataFrame, asked: pa.Table, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    usable, values = scaled(asked["vector"].combine_chunks()) if len(asked) else (np.zeros(0, bool), np.zeros((0, 0)))
    anchors = Vectors(asked["id"].to_numpy()[usable], asked["label"].to_numpy()[usable], values)
    tree = spanning_tree(values)
    everything = np.full((len(values), 1), np.inf)
    nearest = _search(vectors, anchors, tree, -everything, everything, True, positives).toArrow()  # a few rows per anchor of the block
    anchor, place, score = (nearest[c].to_numpy().astype(np.int64) for c in ("window", "rank", "score"))
    bottom, top = np.full((len(values), positives), np.inf), np.full((len(values), positives), -np.inf)
    bottom[anchor, place - 1], top[anchor, place - 1] = -(-low * score // 100), high * score // 100
    pairs = {"window": anchor * positives + place - 1, "anchor_id": anchors.ids[anchor], "positive_id": nearest["vec_id"], "positive_rank": place, "positive_score": score}
    found = _search(vectors, anchors, tree, bottom, top, False, negatives)
    return found.join(vectors.sparkSession.createDataFrame(pa.table(pairs)), "window").select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
        F.col("positive_rank").cast("int"),
    )


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256, block_anchors: int = BLOCK_ANCHORS
) -> DataFrame:
    """The best negatives that are not too close, for each anchor and positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; anchors are the rows
    where ``is_anchor`` holds. A score is the inner product with the anchor, with
    components counted as floor(scale * x). An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. For each of them,
    the ``negatives`` best rows of other labels are returned whose score is between
    ``low`` and ``high`` percent of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, both scores, and the positive's own rank.
    Equal scores go by the smaller id; fewer rows than asked for are all returned.

    Rows take no part if they have no id, label or vector, or a null or non-finite
    component. Shorter vectors count as filled up with zeros. Of several anchors with
    one id, one counts; rows with the same id are never compared. Scores from 2**53
    on are rounded.
    """
    steps = F.transform("embedding", lambda x: x.cast("double") * (scale / 64))  # scaled() counts in 64ths
    columns = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), steps.alias("vector")]
    vectors = vectors.where("vec_id is not null and label is not null")
    asked = vectors.where(is_anchor).select(*columns).dropDuplicates(["id"])
    vectors = vectors.select(*columns)
    n_blocks = 1 + asked.count() // block_anchors
    blocks = [_block(vectors, asked.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == b).toArrow(), positives, negatives, low, high) for b in range(n_blocks)]
    found = blocks[0]
    for more in blocks[1:]:
        found = found.union(more)
    return found

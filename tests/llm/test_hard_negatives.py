"""Hard negatives against a ranking of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiffin.llm.hard_negatives import hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def ranked(rows, every, positives=5, negatives=3):
    """The expected rows, by scoring every pair."""
    good = [(i, label, np.floor(256 * np.array(v, float))) for i, v, label, _ in rows if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for i, label, v in good:
        if i % every:
            continue
        order = sorted(((-int(v @ w), j, other) for j, other, w in good if j != i))
        for score, j, _ in [o for o in order if o[2] == label][:positives]:
            near = [o for o in order if o[2] != label and -50 * score <= -100 * o[0] <= -95 * score][:negatives]
            found += [(i, j, n + 1, o[1], -score, -o[0]) for n, o in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("width, block", [(3, 4096), (16, 7)])
def test_same_as_ranking_all(spark, width, block):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(6, width))
    vectors = (centres[rng.integers(0, 6, 600)] + rng.normal(size=(600, width)) / 2).round(1)  # ties are common
    rows = [(i, v.tolist(), int(rng.integers(0, 4)), "clash") for i, v in enumerate(vectors)]
    rows[5] = (5, None, 1, "no vector")
    rows[10] = (10, [None] * width, 1, "null component")
    rows[20] = (20, [float("nan")] * width, 1, "not a number")
    rows[30] = (30, [float("inf")] * width, 1, "infinite")
    rows[40] = (40, rows[40][1], None, "no label")
    rows[50] = (50, [0.0] * width, 2, "all scores equal")
    rows.append((None, rows[0][1], 1, "no id"))
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0, block_anchors=block)
    assert sorted(tuple(r)[:6] for r in found.collect()) == ranked(rows, 10)


def test_repeated_rows_and_too_few_partners(spark):
    rows = [(0, [1.0], 1, ""), (0, [1.0], 1, ""), (1, [1.0], 1, ""), (2, [0.8], 2, ""), (2, [0.8], 2, ""), (3, [2.0], 2, "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in found) == [(1, 1, 2), (1, 2, 2)]


def test_no_rows_or_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.lit(True)).collect() == []
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA), F.lit(False)).collect() == []


def test_spanning_tree_is_the_shortest():
    points = np.array([[0.0], [10.0], [1.0], [11.0], [3.0]])
    tree = spanning_tree(points)
    assert sorted(tree.edge) == [0, 1, 1, 2, 7]
    assert sorted(np.concatenate(tree.levels)) == [0, 1, 2, 3, 4]

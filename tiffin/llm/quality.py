"""Text quality from hashed word n-grams.

A logistic regression over hashed tokens and token pairs, fitted by
follow-the-regularised-leader (FTRL) updates, whose L1 penalty leaves most
weights at exactly 0. Scoring a text is a sparse dot product.

Tokens are runs of letters, digits or other signs. Each also counts by its
form alone (kind, capitals, whether it repeats the token two before it), so
that habits such as shouting, symbol noise or stuck words are learned whatever
the words are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tiffin.llm import text
from tiffin.llm.labels import labelled_sample, with_text_columns

SAMPLE = 8000
"""Labelled documents that the weights are fitted on, at most."""

BITS = 18
FIELDS = [T.StructField("quality", T.DoubleType())]

_KIND = np.full(256, 3, np.uint8)
_KIND[text.ALPHANUMERIC] = 1
_KIND[0x30:0x3A] = 2
_KIND[text.WHITE_SPACE] = 0
_CAPITALS = np.zeros(256, bool)
_CAPITALS[0x41:0x5B] = True


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts: the feature numbers, text by text, where
    each text's begin (the last entry is the end), and how many tokens each
    text has."""
    data, at = text.text_bytes(texts)
    kind = _KIND[data]
    edge = np.ones(len(data), bool)
    edge[1:] = kind[1:] != kind[:-1]
    edge[at[:-1][at[:-1] < at[1:]]] = True
    start = np.flatnonzero(edge)
    end = np.r_[start[1:], len(data)] if len(start) else start
    filled = kind[start] > 0
    start, end = start[filled], end[filled]
    doc = np.searchsorted(at, start, "right") - 1
    token = text.Rolling(text.LOWERED[data])(start, end)
    capitals = np.r_[0, np.cumsum(_CAPITALS[data])]
    n_capitals = capitals[end] - capitals[start]
    form = kind[start].astype(np.uint64) + np.uint64(4) * (n_capitals > 1) + np.uint64(8) * np.minimum(end - start, 4).astype(np.uint64) * (kind[start] == 3)
    for back in (1, 2):
        same = np.zeros(len(token), bool)
        same[back:] = (token[back:] == token[:-back]) & (doc[back:] == doc[:-back]) & (kind[start][back:] == 1)
        form |= np.uint64(32 << back) * same
    form = text.mixed(form + np.uint64(1000))
    grams = [token, form]
    for unit in (token, form):
        pair = np.zeros(len(unit), np.uint64)
        pair[1:] = text.mixed(unit[1:] * np.uint64(3) + unit[:-1]) * (doc[1:] == doc[:-1])
        grams.append(pair)
    columns = (np.stack(grams, 1) >> np.uint64(64 - BITS)).astype(np.int32)
    counts = np.bincount(doc, minlength=len(texts))
    return columns.ravel(), np.r_[0, np.cumsum(counts)] * len(grams), counts


def dots(weights: np.ndarray, found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the weights of each text's features; an empty text has 0."""
    sums = np.zeros((len(at) - 1, *weights.shape[1:]))
    filled = np.flatnonzero(at[:-1] < at[1:])
    if len(filled):
        sums[filled] = np.add.reduceat(weights[found], at[filled], axis=0)
    return sums


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def columns(self, texts: pa.Array) -> dict[str, pa.Array]:
        found, at, counts = features(texts)
        score = dots(self.weights, found, at) / np.sqrt(np.maximum(counts, 1)) + self.bias
        return {"quality": pa.array(1 / (1 + np.exp(-np.clip(score, -30, 30))))}


def fit(sample: pa.Table, epochs: int = 3, alpha: float = 0.1, beta: float = 1.0, l1: float = 0.5, l2: float = 1.0) -> QualityModel:
    """One FTRL-proximal update per document and epoch.

    ``alpha`` and ``beta`` set the step size of each weight, ``l1`` and
    ``l2`` the penalties. Without documents of both classes the one class
    that there is, or 0.5 without any, is every text's score.
    """
    label = sample["label"].to_numpy()
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    if len(set(label)) < 2:
        return QualityModel(np.zeros(1 << BITS), 0.0 if not len(label) else 60.0 * label[0] - 30)
    rows = []
    for part in text.slices(iter(sample.combine_chunks().to_batches()), "text"):
        found, at, counts = features(part.column("text"))
        for i, count in enumerate(counts):
            feature, times = np.unique(found[at[i] : at[i + 1]], return_counts=True)
            rows.append((np.r_[feature, 1 << BITS].astype(np.int32), np.r_[times / np.sqrt(max(1, count)), 1].astype(np.float32)))

    def weight(i: np.ndarray | slice) -> np.ndarray:
        over = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -over / ((beta + np.sqrt(n[i])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            i, x = rows[k]
            w = weight(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label[k]) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = weight(slice(None))
    return QualityModel(w[:-1], float(w[-1]))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1), the probability of label 1.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (0 or 1). The weights come from at most ``sample`` labelled
    documents, chosen by a hash of their id; every whole text is scored. Null,
    empty and blank texts get the score of a text without features. Equal
    texts score equally. Other columns pass through; one named ``quality`` is
    replaced.
    """
    model = fit(labelled_sample(docs, labels, "quality", sample))
    return with_text_columns(docs, model.columns, FIELDS)

"""Toxic documents and the sentences that make them so.

Labels exist for documents only. Each document is a bag of sentences; a
sentence's score is a logistic function of its words and word beginnings, and
the document is toxic if at least one sentence is: 1 - prod(1 - score), the
noisy-or. Fitting that product to document labels teaches the sentence
scores, which then locate the offending sentences.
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
"""Labelled documents that the scores are fitted on, at most."""

BITS = 20
BEGINNINGS = range(3, 9)
"""Lengths in bytes of the word beginnings that count as features."""

LEAST = 4
"""Toxic documents that must share a feature before it can count."""

_LETTERS = text.ALPHANUMERIC.copy()
_LETTERS[0x30:0x3A] = False
_ENDS = np.isin(np.arange(256), list(b".!?\n"))

FIELDS = [
    T.StructField("toxicity", T.DoubleType()),
    T.StructField(
        "toxic_sentences",
        T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())])),
    ),
]


@dataclass(frozen=True)
class Sentences:
    """Sentences with words: document, byte range, and features as ranges of
    ``features``."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    features: np.ndarray


def sentences(texts: pa.Array) -> Sentences:
    data, at = text.text_bytes(texts)
    start, end = text.runs(_LETTERS[data], at)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Sentences(none, none, none, none, none)
    doc = np.searchsorted(at, start, "right") - 1
    number = np.cumsum(_ENDS[data], dtype=np.int64)[start]
    head = np.flatnonzero(np.r_[True, (number[1:] != number[:-1]) | (doc[1:] != doc[:-1])])
    span = text.Rolling(text.LOWERED[data])
    size = end - start
    columns = [span(start, end) ^ np.uint64(1)] + [np.where(size >= k, span(start, np.minimum(start + k, end)), 0) for k in BEGINNINGS]
    features = (np.stack(columns, 1) >> np.uint64(64 - BITS)).astype(np.int32)
    return Sentences(doc[head], start[head], end[np.r_[head[1:], len(end)] - 1], head * len(columns), features.ravel())


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights. A sentence without weighted features scores 0, so
    length alone never makes a document toxic."""

    weights: np.ndarray
    bias: float

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        if not len(found.first):
            return np.zeros(0)
        weight = np.add.reduceat(self.weights[found.features], found.first)
        return np.where(weight == 0, 0, _logistic(weight + self.bias))

    def columns(self, texts: pa.Array, threshold: float) -> dict[str, pa.Array]:
        found = sentences(texts)
        scores = self.sentence_scores(found)
        clean = np.zeros(len(texts))
        np.add.at(clean, found.doc, np.log1p(-np.minimum(scores, 1 - 1e-12)))
        hit = np.flatnonzero(scores >= threshold)
        data, at = text.text_bytes(texts)
        characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)] if len(hit) else np.zeros(1, np.int64)
        base = characters[at[found.doc[hit]]] if len(hit) else 0
        spans = pa.StructArray.from_arrays(
            [pa.array(characters[found.start[hit]] - base, pa.int64()), pa.array(characters[found.end[hit]] - base, pa.int64()), pa.array(scores[hit], pa.float64())],
            ["start", "end", "score"],
        )
        ends = np.searchsorted(found.doc[hit], np.arange(len(texts) + 1))
        return {"toxicity": pa.array(0.0 - np.expm1(clean)), "toxic_sentences": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)}


def telling(parts: list[Sentences], labels: list[np.ndarray]) -> np.ndarray:
    """Features that at least ``LEAST`` toxic documents have, at over five
    times the rate of clean ones."""
    counts = np.zeros((2, 1 << BITS))
    for found, label in zip(parts, labels, strict=True):
        doc = np.repeat(found.doc, np.diff(np.r_[found.first, len(found.features)]))
        pairs = np.unique(doc << BITS | found.features)
        toxic = label[pairs >> BITS] == 1
        for y in (0, 1):
            counts[y] += np.bincount(pairs[toxic == y] & ((1 << BITS) - 1), minlength=1 << BITS)
    n_toxic = max(1, sum((y == 1).sum() for y in labels))
    n_clean = max(1, sum((y == 0).sum() for y in labels))
    return np.flatnonzero((counts[1] >= LEAST) & (counts[1] / n_toxic > 5 * (counts[0] + 1) / n_clean))


def fit(sample: pa.Table, steps: int = 200, rate: float = 0.3, sparsity: float = 1e-4) -> ToxicityModel:
    """Fit sentence scores to document labels by proximal AdaGrad steps.

    ``sparsity`` is the L1 penalty: words that tell nothing get weight 0.
    Without documents of both classes every score is near 0.
    """
    weights = np.zeros(1 << BITS)
    parts, labels = [], []
    for part in text.slices(iter(sample.combine_chunks().to_batches()), "text"):
        parts.append(sentences(part.column("text")))
        labels.append(part.column("label").to_numpy(zero_copy_only=False))
    label = np.concatenate(labels) if labels else np.zeros(0)
    if len(set(label)) < 2:
        return ToxicityModel(weights, -20.0)
    used = telling(parts, labels)
    place = np.full(1 << BITS, -1, np.int32)
    place[used] = np.arange(len(used))
    of_doc, of_sentence, features, n = [], [], [], 0
    for found, first in zip(parts, np.cumsum([0, *map(len, labels)]), strict=False):
        at = place[found.features]
        hit = np.flatnonzero(at >= 0)
        of_sentence.append(np.searchsorted(found.first, hit, "right") - 1 + n)
        features.append(at[hit])
        of_doc.append(found.doc + first)
        n += len(found.first)
    doc, sentence, feature = map(np.concatenate, (of_doc, of_sentence, features))
    told = np.bincount(sentence, minlength=n) > 0
    w, bias = np.zeros(len(used)), -1.0
    past, past_bias = np.full(len(used), 1e-8), 1e-8
    for _ in range(steps):
        z = np.bincount(sentence, w[feature], n) + bias
        p = np.where(told, _logistic(z), 0)
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(label)))
        pull = np.where(label == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0) / len(label)
        slope = pull[doc] * p
        g, g_bias = np.bincount(feature, slope[sentence], len(used)), slope.sum()
        past += g * g
        past_bias += g_bias * g_bias
        step = rate / np.sqrt(past)
        w -= step * g
        w = np.sign(w) * np.maximum(np.abs(w) - step * sparsity, 0)
        bias -= rate / np.sqrt(past_bias) * g_bias
    weights[used] = w
    return ToxicityModel(weights, float(bias))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, sentence_threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_sentences``: character
    ranges and scores of the sentences at or above ``sentence_threshold``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``
    (0 or 1). The model learns from at most ``sample`` labelled documents,
    chosen by a hash of their id; every whole text is scored. Null,
    empty and wordless texts score 0 and have no sentences. Equal texts score
    equally. Other columns pass through; one named like a result is replaced.
    """
    model = fit(labelled_sample(docs, labels, "toxic", sample))
    return with_text_columns(docs, lambda texts: model.columns(texts, sentence_threshold), FIELDS)

"""Language of texts from TF-IDF weighted character n-grams.

A sparse multinomial logistic regression is fitted by follow-the-regularised-
leader updates with elastic-net penalties. Document frequencies come from all
training documents, the weights from a bounded sample of them, and a
temperature fitted on the part of the sample that the weights have not seen
turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.llm import text
from tiffin.llm.labels import with_text_columns

PER_LANGUAGE = 1500
"""Documents of each language that the weights are fitted on, about."""

BITS = 16
UNKNOWN = "und"
FIELDS = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]


@cache
def _letters() -> np.ndarray:
    """A random number for each code point: its lower-case letter's, or 0 if
    it is no letter."""
    numbers = np.random.default_rng(3).integers(1, 1 << 32, 0x110000, np.uint32)
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            low = chr(code).lower()
            table[code] = numbers[ord(low) if len(low) == 1 else code]
    return table


def features(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts that end at each character, one array for
    each length from one to three, where each text begins (the last entry is
    the end), and its number of letters."""
    data, at = text.text_bytes(texts)
    codes = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)]
    at = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][at]
    begins = at[:-1][at[:-1] < at[1:]]
    grams, before = [codes * np.uint32(0x9E3779B1)], codes
    for factor in (0x85EBCA77, 0xC2B2AE3D):
        before = np.r_[np.uint32(0), before[:-1]]
        before[begins] = 0
        grams.append(grams[-1] * np.uint32(5) + before * np.uint32(factor) + np.uint32(factor))
    letters = np.r_[0, np.cumsum(codes != 0)]
    return [(g >> np.uint32(32 - BITS)).astype(np.uint16) for g in grams], at, letters[at[1:]] - letters[at[:-1]]


def dots(weights: np.ndarray, grams: list[np.ndarray], at: np.ndarray) -> np.ndarray:
    """Per text and row of ``weights``, the sum over the text's n-grams."""
    sums = np.zeros((len(at) - 1, len(weights)))
    filled = np.flatnonzero(at[:-1] < at[1:])
    for k, row in enumerate(weights):
        for gram in grams if len(filled) else ():
            sums[filled, k] += np.add.reduceat(row[gram], at[filled])
    return sums


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each hashed n-gram occurs, and how many texts with
    letters there are. One pass; each task sends its counts, one number per
    n-gram at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((1 << BITS) + 1, np.int64), np.zeros((1 << BITS) + 1, bool)
        for part in text.slices(batches, "text"):
            found, at, letters = features(part.column("text"))
            for i in np.flatnonzero(letters):
                seen[:] = False
                for gram in found:
                    seen[gram[at[i] : at[i + 1]]] = True
                seen[-1] = True
                total += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((1 << BITS) + 1, np.int64)
    counts[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return counts[:-1], int(counts[-1])


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds, per language and n-gram, weight times inverse
    document frequency over temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def columns(self, texts: pa.Array) -> dict[str, pa.Array]:
        found, at, letters = features(texts)
        known = (letters > 0) & (len(self.languages) > 0)
        if not known.any():
            return {"lang_pred": pa.array([UNKNOWN] * len(texts)), "lang_score": pa.array(np.zeros(len(texts)))}
        chances = softmax(dots(self.weights, found, at) / np.sqrt(np.maximum(np.diff(at), 1))[:, None] + self.bias)
        best = chances.argmax(1)
        names = np.where(known, np.array(self.languages, object)[best], UNKNOWN)
        return {"lang_pred": pa.array(names.tolist(), pa.string()), "lang_score": pa.array(np.where(known, chances.max(1), 0.0))}


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(sample: pa.Table, counts: np.ndarray, n_docs: int, epochs: int = 2, alpha: float = 0.1, beta: float = 1.0, l1: float = 0.1, l2: float = 1.0) -> LanguageModel:
    """Fit on ``text`` and ``lang``. Every fifth text is left for the
    temperature."""
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BITS)), np.zeros(0))
    idf = np.log((1 + n_docs) / (1 + counts)) + 0.1
    target, rows = [], []
    for part in text.slices(iter(sample.combine_chunks().to_batches()), "text"):
        found, at, letters = features(part.column("text"))
        names = part.column("lang").to_pylist()
        for i in np.flatnonzero(letters):
            gram, times = np.unique(np.concatenate([g[at[i] : at[i + 1]] for g in found]), return_counts=True)
            rows.append((np.append(gram.astype(np.int32), 1 << BITS), np.r_[times * idf[gram] / np.sqrt(at[i + 1] - at[i]), 1].astype(np.float32)))
            target.append(languages.index(names[i]))
    z, n = np.zeros(((1 << BITS) + 1, len(languages))), np.zeros(((1 << BITS) + 1, len(languages)))

    def weight(i: np.ndarray | slice) -> np.ndarray:
        over = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -over / ((beta + np.sqrt(n[i])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            if k % 5 == 0:
                continue
            i, x = rows[k]
            w = weight(i)
            miss = softmax(x @ w)
            miss[target[k]] -= 1
            g = x[:, None] * miss
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = weight(slice(None))
    unseen = range(0, len(rows), 5)
    scores = np.array([rows[k][1] @ w[rows[k][0]] for k in unseen]).reshape(-1, len(languages))
    truth = np.array([target[k] for k in unseen], int)
    loss = lambda heat: -np.log(softmax(scores / heat)[np.arange(len(truth)), truth] + 1e-12).sum()
    heat = min(np.geomspace(0.1, 10, 61), key=loss)
    return LanguageModel(languages, np.ascontiguousarray((w[:-1] * idf[:, None] / heat).T, np.float32), w[-1] / heat)


def identify_languages(docs: DataFrame, training: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (its probability).

    ``docs`` has ``text``; ``training`` has ``doc_id``, ``text`` and ``lang``,
    whose values are the languages to tell apart; rows without ``lang`` are
    ignored. Texts that are null, empty or without letters, and all texts if
    nothing could be learned, get ``und`` with score 0. Ties go to the first
    language by name; equal texts get equal results. Other columns pass
    through; one named like a result is replaced.
    """
    known = training.select("doc_id", "text", "lang").where("lang is not null")
    counts, n_docs = document_frequencies(known)
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    share = F.lit(0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, int(min(1, per_language / size) * (1 << 30))).otherwise(share)
    sample = known.where(place < share).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    model = fit(sample, counts, n_docs)
    return with_text_columns(docs, model.columns, FIELDS)

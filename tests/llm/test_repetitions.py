"""Periodic runs against a search of every period, word by word."""

import random

import numpy as np

from tiffin.llm import repetitions, text


def all_runs(words, min_length=6):
    """(start, period, length) of every run, by comparing all words at each distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        first = 0
        while first + period < len(words):
            end = first
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - first + period
            smaller = any(all(words[k] == words[k + p] for k in range(first, first + length - p)) for p in range(1, period))
            if length >= max(min_length, 4 * period) and not smaller:
                found.append((first, period, length))
            first = end + 1
    return sorted(found)


def some_words(rng):
    """Words of a made-up document with many repeats, exact and broken ones."""
    words, wanted = [], rng.choice([0, 3, 40, 150])
    while len(words) < wanted:
        passage = [rng.randint(0, rng.choice([1, 2, 30])) for _ in range(rng.randint(1, 13))]
        words += (passage * 8)[: rng.randint(1, 7 * len(passage))]
    return words


def test_runs_of_many_documents_at_once():
    rng = random.Random(5)
    for _ in range(400):
        docs = [some_words(rng) for _ in range(rng.randint(0, 4))]
        hashes = text.mixed(np.array([w for d in docs for w in d], np.uint64) + np.uint64(99))
        got = repetitions.find_runs(hashes, np.array([len(d) for d in docs], np.int64))
        assert [tuple(r) for r in got.tolist()] == [(k, *r) for k, d in enumerate(docs) for r in all_runs(d)]


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{w}" for w in some_words(rng)) for _ in range(60)]
    texts += [None, "", " \n", "a", "é " * 40, "  spaced\tout \n words ", "the same again " * 20_000, "x y " * 3 + "z"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "b " * 9, "clash"), (0, texts[0], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = repetitions.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[None].text == "b"
    for i, t in enumerate(texts):
        words = (t or "").split()
        runs = [(0, 3, 60_000)] if len(words) > 1000 else all_runs(words)
        assert [(r.start, r.period, r.length) for r in by_id[i].runs] == runs
        dropped = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert by_id[i].text == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_empty_table(spark):
    assert repetitions.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []

"""Packing: tokens against the tokenizer itself, sequences against best fit done
piece by piece, and whole sequences back to documents."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tiffin.llm import packing, queries

TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Don't  stop\r\nat 12,345 words -- it's Été,  été!",
    "same text",
    "same text",
    "<|endoftext|> is ordinary text here",
    "word " * 3000,
    "مرحبا \U0001f600\U0001f600 日本語",
]


def best_fit(counts, limit):
    """Free room of all sequences after placing the longest pieces first."""
    free = []
    for length in range(limit, 0, -1):
        for _ in range(counts[length]):
            fits = [i for i, f in enumerate(free) if f >= length]
            if fits:
                free[min(fits, key=lambda i: free[i])] -= length
            else:
                free.append(limit - length)
    return sorted(free)


@pytest.mark.parametrize("seed", range(20))
def test_plan_equals_best_fit_of_single_pieces(seed):
    rng = np.random.default_rng(seed)
    limit = int(rng.integers(1, 40))
    counts = np.r_[0, rng.integers(0, rng.choice([2, 30]), limit)]
    slots = packing.plan(counts, limit)
    room, seen = {}, 0
    for length, rows in slots.groupby("length"):
        ends = np.r_[rows["rank"].to_numpy()[1:], counts[length]]
        for (_, rank, sequence, each, offset), end in zip(rows.itertuples(index=False), ends, strict=True):
            for behind in range(end - rank):
                room.setdefault(sequence + behind // each, []).append((offset + behind % each * length, length))
                seen += 1
    assert seen == counts.sum()
    for pieces in room.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:i]) for i in range(len(pieces))]
    assert sorted(limit - sum(p[1] for p in pieces) for pieces in room.values()) == best_fit(counts, limit)


def test_plan_size_depends_on_the_limit_alone():
    counts = np.r_[0, np.random.default_rng(0).integers(0, 10**9, 2048)]
    assert len(packing.plan(counts, 2048)) < 20_000


def test_sequences_give_back_every_document(spark):
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 7), (3, "one", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, length int")
    packed = packing.pack(packing.token_pieces(docs, limit=50), limit=50)
    placed = packed.collect()
    whole = {s.sequence_id: s for s in packing.sequences(packed).collect()}
    assert sum(len(s.lengths) for s in whole.values()) == len(placed)
    assert all(sum(s.lengths) * 4 == len(s.tokens) <= 200 for s in whole.values())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    documents = {}
    for p in sorted(placed, key=lambda p: (p.doc_id is None, p.doc_id, p.piece)):
        assert whole[p.sequence_id].tokens[4 * p.offset : 4 * (p.offset + p.length)] == p.tokens
        documents.setdefault(p.doc_id, []).append(p)
    assert len(documents[3]) == 2
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        pieces = documents[doc_id][:1] if doc_id == 3 else documents[doc_id]
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(p.tokens for p in pieces), "<u4").tolist() == want
        assert [p.start for p in pieces] == list(range(0, len(want), 50))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    packed = packing.pack(packing.token_pieces(docs))
    assert packed.collect() == [] and packing.sequences(packed).collect() == []


def test_packed_documents_fill_their_sequences(spark, sf001):
    rows = queries.packed_documents(spark, sf001).collect()
    assert len({r.doc_id for r in rows}) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 2048
    assert len(used) <= 1.01 * sum(used.values()) / 2048 + 1

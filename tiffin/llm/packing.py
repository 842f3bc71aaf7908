"""Packing tokenized documents into sequences of a fixed length.

Sequences are planned from counts alone: how many pieces there are of each
length, which is a table of fixed size whatever the number of documents. Best
fit in decreasing order runs over those counts, whole groups of equal sequences
at a time, and yields slots for the first, second, third piece of each length
and so on. Pieces then take the slot of their rank within their length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiffin.llm import text
from tiffin.llm.store import stored

SALTS = 256
"""Parts in which the pieces of one length are numbered."""

_KNOWN_WORDS = 1 << 20
_SLICE_BYTES = 1 << 23
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[0x41:0x5B] += 0x20
_PIECES = "doc_id long, piece int, start long, length long, tokens binary"


class _Words:
    """Token ids of the words met so far, so that each is tokenized once.

    Texts are cut where tokens of this kind of vocabulary end in any case: at white
    space and between a letter or digit and punctuation.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        self.tokenizer = tokenizer
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.words, self.sizes, self.ids = pa.array([None], pa.large_string()), np.ones(1, np.int64), np.array([end_id], "<u4")  # null: a document's end

    def _add(self, words: pa.Array, letters_only: bool) -> None:
        """Tokenize new words: many at once if they have only letters, as each then
        ends where a token says so."""
        sizes, ids = [self.sizes], [self.ids]
        for first in range(0, len(words), 4096):
            some = words[first : first + 4096].to_pylist()
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast([" ".join(some)] if letters_only else some, add_special_tokens=False)]
            ids.append(np.array([i for part in encoded for i in part], "<u4"))
            sizes.append(np.diff(np.flatnonzero(self.ends_word[ids[-1]]), prepend=-1) if letters_only else np.array([len(i) for i in encoded]))
        self.words, self.sizes, self.ids = pa.concat_arrays([self.words, words]), np.concatenate(sizes), np.concatenate(ids)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each distinct word stands in ``words``; new ones are added."""
        if len(self.words) > _KNOWN_WORDS:
            self.words, self.sizes, self.ids = self.words[:1], self.sizes[:1], self.ids[:1]
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.words)))
        letters_only = pc.match_substring_regex(new, "^[a-zà-öø-ÿ]+$")
        self._add(new.filter(letters_only), True)
        self._add(new.filter(pc.invert(letters_only)), False)
        return pc.index_in(words, value_set=self.words).to_numpy()

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array and how many each text has, its end
        id included."""
        data, at = text.text_bytes(texts)
        lowered = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at), pa.py_buffer(_LOWERED[data]))
        lists = pc.ascii_split_whitespace(pc.replace_substring_regex(lowered, "([0-9a-zà-öø-ÿ])([[:punct:]])", r"\1 \2"))
        words = lists.flatten().dictionary_encode()
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
        word = np.insert(self._places(words.dictionary)[words.indices.to_numpy(zero_copy_only=False)], ends, 0)
        after = np.r_[0, np.cumsum(self.sizes[word])]
        first = (np.cumsum(self.sizes) - self.sizes)[word]
        tokens = self.ids[np.repeat(first - after[:-1], self.sizes[word]) + np.arange(after[-1])]
        return tokens, np.diff(after[np.r_[0, ends + np.arange(1, len(ends) + 1)]])


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document, cut where it has more than ``limit``.

    ``docs`` has ``doc_id`` and ``text``. ``tokenizer_file`` is a tokenizer of
    the ``tokenizers`` library that ignores case and white space, never joins letters
    or digits with punctuation and marks a word's last token by ``</w>``; it defaults to ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names, and every executor
    must be able to read it. A document
    is its ids followed by ``end_id``, so null and empty texts are that id alone.
    Names of special tokens in a text are ordinary text.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length`` and ``tokens``, the ids as unsigned
    32-bit numbers in little-endian order. Rows without ``doc_id`` and repeated
    rows are documents like all others. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        tokenizer = Tokenizer.from_file(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        tokenizer.encode_special_tokens = True
        words = _Words(tokenizer, end_id)
        for part in text.slices(batches, "text", _SLICE_BYTES):
            tokens, sizes = words.tokens(part.column("text"))
            pieces = -(-sizes // limit)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(sizes[doc] - piece * limit, limit)
            ends = np.r_[0, 4 * np.cumsum(length)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(piece * limit),
                    pa.array(length),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(tokens)]).cast(pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


def plan(counts: np.ndarray, limit: int) -> pd.DataFrame:
    """Slots for ``counts[n]`` pieces of each length ``n`` in sequences of ``limit``.

    Each row covers the pieces of one ``length`` from ``rank`` on, up to the next
    row's: they fill sequences from ``sequence`` on, ``each`` pieces a sequence,
    the first of them at ``offset``. The longest pieces are placed first, each in
    the fullest sequence that has room. A group of equal sequences is split twice
    a length at most, and filling one at least halves its room, so the number of
    rows has a bound that depends on ``limit`` alone.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(limit + 1)]  # by free room: first sequence and number of equal ones
    rows, used = [], 0
    for length in range(limit, 0, -1):
        left, rank = int(counts[length]), 0
        for free in range(length, limit + 1):
            while left and (room[free] or free == limit):
                each = free // length
                if room[free]:
                    first, n = room[free].pop()
                else:
                    first, n = used, -(-left // each)
                    used += n
                full = min(n, left // each)
                groups = [(first, full, each)]
                if full < n and left > full * each:
                    groups.append((first + full, 1, left - full * each))
                for start, several, pieces in groups:
                    if several:
                        rows.append((length, rank, start, pieces, limit - free))
                        room[free - pieces * length].append((start, several))
                        rank += several * pieces
                        left -= several * pieces
                taken = sum(g[1] for g in groups)
                if taken < n:
                    room[free].append((first + taken, n - taken))
            if not left:
                break
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "each", "offset"], dtype=np.int64)


def pack(pieces: DataFrame, limit: int = 2048) -> DataFrame:
    """Put pieces into as few sequences of at most ``limit`` tokens as best fit needs.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``limit``), such as
    :func:`token_pieces` returns; all its columns pass through, but for earlier
    ones named like the new. Adds ``sequence_id`` and ``offset``, the tokens before
    the piece in its sequence, without gaps from 0. Which pieces share a sequence
    depends on the rows alone; fully equal rows may swap their places.
    """
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")
    rows = stored(pieces.select(F.struct(*columns).alias("row"), F.col("length").cast("long"), salt.alias("salt")))
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("length", "salt").count()
    totals = cells.groupBy("length").agg(F.sum("count").alias("count")).toArrow()  # a row per length
    counts = np.zeros(limit + 1, np.int64)
    counts[totals["length"].to_numpy()] = totals["count"].to_numpy()
    slots = plan(counts, limit)
    starts = slots["length"].to_numpy() << 48 | slots["rank"].to_numpy()
    order = np.argsort(starts)
    starts, table = starts[order], slots.to_numpy()[order]

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, first, sequence, each, offset = table[np.searchsorted(starts, length.to_numpy() << 48 | rank.to_numpy(), "right") - 1].T
        behind = rank.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + behind // each, "offset": offset + behind % each * size})

    number = F.row_number().over(Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece"))
    before = cells.select("length", "salt", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = rows.withColumn("number", number).join(before, ["length", "salt"]).withColumn("slot", slot("length", F.col("before") + F.col("number") - 1))
    return placed.select(*(F.col("row")[c].alias(c) for c in columns), "slot.sequence_id", "slot.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """Whole sequences, ready to train on: a row per ``sequence_id`` with its
    ``tokens`` and the ``lengths`` of the pieces in it, in order, by which
    attention can be kept within documents. ``packed`` is what :func:`pack`
    returns for pieces with ``tokens``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "tokens")))
    joined = F.aggregate("pieces", F.lit(b""), lambda whole, p: F.concat(whole, p["tokens"]))
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select("sequence_id", joined.alias("tokens"), F.col("pieces.length").alias("lengths"))

"""Labelled samples for fitting, and columns computed from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.llm.text import slices


def bucket(key: Column, n: int) -> Column:
    """A repeatable share of the rows: crc32 of the key as text, modulo ``n``."""
    return F.crc32(key.cast("string")) % n


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> pa.Table:
    """Texts and 0/1 labels of at most ``limit`` documents.

    The choice goes by a hash of ``doc_id``, so reruns agree. Rows of
    ``labels`` without a 0/1 label are ignored.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1) and doc_id is not null")
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))  # the limit bounds its rows
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "label").toArrow().sort_by("doc_id")


def with_text_columns(docs: DataFrame, compute: Callable[[pa.Array], dict[str, pa.Array]], fields: list[T.StructField]) -> DataFrame:
    """``docs`` with columns that ``compute`` derives from each slice of texts.

    A column of ``docs`` that has the name of a new one is replaced.
    """
    names = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in names]
    columns = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            new = compute(part.column("text"))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *(new[f.name] for f in fields)], [*columns, *(f.name for f in fields)])

    return docs.mapInArrow(run, T.StructType([*kept, *fields]))

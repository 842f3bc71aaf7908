"""Rows picked by their numbers while they stay where they are.

A join by key moves whole texts to the tasks that hold the keys, unless the keys
are few. As bitmaps, a bit for each number, they are small enough to go to the
texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.store import stored

BITS = 1 << 15
"""Numbers that one bitmap covers."""

MOST = 1 << 14
"""Bitmaps (of 4 KB) that are sent to all tasks, at most. Beyond that, Spark
chooses the join."""


def picked(rows: DataFrame, number: Column, wanted: DataFrame) -> DataFrame:
    """Each row of ``rows`` as often as its ``number`` is wanted.

    ``wanted`` has ``number``, an integer from 0, and ``copy``, which tells apart
    the times that a number is wanted. Numbers should lie close together, if only
    in stretches: each stretch takes whole bitmaps.
    """
    by = [F.bitmap_bucket_number("number").alias("bitmap"), F.col("copy")]
    marks = stored(wanted.groupBy(*by).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
    if marks.count() <= MOST:
        marks = F.broadcast(marks)
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(marks["bits"], (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    met = rows.join(marks, F.bitmap_bucket_number(number) == marks["bitmap"])
    return met.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*(rows[c] for c in rows.columns))

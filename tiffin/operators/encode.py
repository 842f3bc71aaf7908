"""From orders to message bodies and topic records."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.payload import encode_order
from tiffin.schemas import ORDER_FIELDS, RAW_FIELDS


def encode_orders(orders: DataFrame) -> DataFrame:
    """One ``value`` (UTF-8 JSON bytes) per order row, repeats included."""
    return orders.select(encode_order(F.struct(*[F.col(f) for f in ORDER_FIELDS])).alias("value"))


def as_topic_records(messages: DataFrame, topic: str, now: int | None = None) -> DataFrame:
    """Keyless topic records for ``messages`` (a ``value`` column), in the
    raw table's envelope, for a file-backed topic.

    Each task writes its own partition of the topic, numbering its records
    from the task's id upward, so positions are unique without a shuffle or
    a global sequence.
    """
    now = int(time.time()) if now is None else int(now)
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.timestamp_seconds(F.lit(now)).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).select(*RAW_FIELDS)

"""Hours of sales, each written once when its totals can no longer change.

An order belongs to the hour of its own time, but only the broker's clock closes
an hour: orders reach the topic late, and some tills' clocks run ahead. So the
watermark follows the broker's times of all records, while orders are counted
under the time at which their hour closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.parse import parse_order_records
from tiffin.streaming.jobs import CATCH_UP

_HOUR = 3600
# From year 10000 on, an hour never closes; before year 1, it always has.
_FIRST_SECOND, _YEAR_10000 = -62135596800, 253402300800

HOURS = "hour timestamp, orders long, revenue long"


def _closes(wait_hours: int) -> Column:
    """When the hour of an order's own time closes."""
    hour = F.floor(F.greatest(F.col("timestamp"), F.lit(_FIRST_SECOND)) / _HOUR)
    return F.timestamp_seconds((hour + 1 + wait_hours) * _HOUR)


def _timed_orders(records: DataFrame, wait_hours: int, keep: list[str]) -> DataFrame:
    """Valid orders with a time of their own, and when their hour closes."""
    reached = records.withColumn("reached", F.col("timestamp"))
    orders = parse_order_records(reached, keep=["reached", *keep], fields=["amount", "timestamp"])
    return orders.where(F.col("timestamp") < _YEAR_10000).withColumn("closes", _closes(wait_hours))


def closed_hours(records: DataFrame, wait_hours: int = 72) -> DataFrame:
    """Orders and revenue per UTC hour, for each hour that has closed.

    ``records`` is a stream of topic records, read in the order of the broker's
    times. An hour closes when any record, valid or not, reaches the topic
    ``wait_hours`` after the hour's end or later. Orders that reach it then
    themselves are late and count nowhere. State is one row per open hour.
    """
    clock = records.select(F.col("timestamp").alias("closes")).withWatermark("closes", "0 seconds")
    # The clock adds no rows; a filter on the watermark's own column stays above it.
    clock = clock.where("closes is null").select("closes", F.lit(None).cast("int").alias("amount"))
    orders = _timed_orders(records, wait_hours, []).where("reached < closes").select("closes", "amount")
    totals = clock.union(orders).groupBy("closes").agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    return totals.select((F.col("closes") - F.expr(f"interval {wait_hours + 1} hours")).alias("hour"), "orders", "revenue")


def late_orders(records: DataFrame, wait_hours: int = 72) -> DataFrame:
    """The orders that :func:`closed_hours` leaves out because they are late:
    their position in the topic, when they reached it, amount and own time."""
    position = ["topic", "partition", "offset"]
    late = _timed_orders(records, wait_hours, position).where("reached >= closes")
    return late.select(*position, "reached", "order_id", "amount", "timestamp")


def append_closed_hours(records: DataFrame, root: str, wait_hours: int = 72, trigger: dict = CATCH_UP) -> list[StreamingQuery]:
    """Append closed hours to the table ``hours`` under ``root`` and late orders to
    ``late``. Both continue where an earlier run stopped; no row is rewritten."""
    return [
        table.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/checkpoints/{name}").trigger(**trigger).start(f"{root}/{name}")
        for name, table in {"hours": closed_hours(records, wait_hours), "late": late_orders(records, wait_hours)}.items()
    ]


def read_closed_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hours written so far."""
    return spark.read.schema(HOURS).parquet(f"{root}/hours")

"""Sittings: the orders of one dining table, from the guests' first to their last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def table_sittings(parsed: DataFrame, longest_gap: int = 1800) -> DataFrame:
    """One row per sitting: ``table_id``, ``started`` and ``ended`` (epoch seconds of
    its first and last order), ``orders``, ``guests`` (the largest party size) and
    ``revenue``.

    An order at most ``longest_gap`` seconds after the one before it at the same
    table belongs to the same sitting. Orders without an id, a table or a time are
    left out; unknown party sizes and amounts are ignored.

    Orders in one stretch of ``longest_gap`` seconds always sit together, so they are
    summed up before anything is sorted. What is sorted per table then grows with
    the time covered, not with the number of orders.
    """
    width = longest_gap + 1
    # Rounds down without leaving the range of a bigint.
    stretch = F.expr(f"timestamp div {width} - if(timestamp % {width} < 0, 1, 0)")
    taken = parsed.where("order_id is not null and table_id is not null and timestamp is not null")
    stretches = taken.groupBy("table_id", stretch.alias("stretch")).agg(
        F.min("timestamp").alias("started"),
        F.max("timestamp").alias("ended"),
        F.count(F.lit(1)).alias("orders"),
        F.max("customer_per_order").alias("guests"),
        F.sum(F.col("amount").cast("bigint")).alias("revenue"),
    )
    in_time = Window.partitionBy("table_id").orderBy("stretch")
    gap = F.col("started").cast("decimal(20,0)") - F.lag("ended").over(in_time)
    begins = stretches.withColumn("begins", F.coalesce((gap > longest_gap).cast("int"), F.lit(0)))
    numbered = begins.withColumn("sitting", F.sum("begins").over(in_time))
    return numbered.groupBy("table_id", "sitting").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("orders").alias("orders"),
        F.max("guests").alias("guests"),
        F.sum("revenue").alias("revenue"),
    ).drop("sitting")

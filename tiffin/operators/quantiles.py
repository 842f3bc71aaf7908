"""Order amounts summed up per hour, so that quantiles of any range of hours come
from small stored sketches instead of the orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import format_epoch_hour

SKETCH_SIZE = 800
"""Amounts that a sketch keeps at its top level. Ranks are then off by less than half a
percentage point with 99 % probability, however many sketches are combined."""


def hourly_amounts(parsed: DataFrame) -> DataFrame:
    """One summary per UTC hour (``yyyy-MM-dd HH:00:00``): ``hour``, ``orders`` and
    ``amounts``, a mergeable sketch of at most some 20 KB.

    Orders without an id, an amount or a time are left out.
    """
    taken = parsed.where("order_id is not null and amount is not null and timestamp is not null")
    return taken.groupBy(format_epoch_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.kll_sketch_agg_bigint(F.col("amount").cast("bigint"), SKETCH_SIZE).alias("amounts"),
    )


def day_of(hour: Column) -> Column:
    """The day of an hour's text; years past 9999 have more digits."""
    return hour.substr(F.lit(1), F.length(hour) - 9)


def amount_quantiles(summaries: DataFrame, period: Column, ranks: dict[str, float]) -> DataFrame:
    """Orders and amount quantiles per ``period``, from hourly summaries alone.

    ``period`` is any expression over ``hour``, such as its day or a constant for all
    of a filtered range. ``ranks`` names each quantile's column and gives its rank.
    Each quantile is an amount that occurs in the period.
    """
    combined = summaries.groupBy(period.alias("period")).agg(
        F.sum("orders").alias("orders"), F.kll_merge_agg_bigint("amounts", SKETCH_SIZE).alias("amounts")
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("amounts", F.lit(rank)).cast("int").alias(name) for name, rank in ranks.items()]
    return combined.select("period", "orders", *quantiles)

"""Sittings and amount quantiles, with made-up orders worked out by hand."""

import bisect
import collections

from pyspark.sql import functions as F

from tests.helpers import multiset, rows
from tiffin.operators.quantiles import amount_quantiles, hourly_amounts
from tiffin.operators.sittings import table_sittings
from tiffin.plans import history

ORDERS = "order_id int, table_id string, customer_per_order int, amount int, timestamp long"


def test_sittings_by_hand(spark):
    orders = [
        (1, "T1", 2, 100, 0), (1, "T1", 4, None, 1800), (2, "T1", None, 50, 3600),  # each half an hour after the last
        (3, "T1", None, None, 5401),
        (4, "t1", 3, -5, 10), (4, "t1", 3, -5, 10),  # sent twice
        (5, "T2", 1, 10, -1), (6, "T2", 1, 10, 1799), (7, "T2", 1, 10, -1802),
        (8, "T3", 1, 1, -(1 << 63)), (9, "T3", 1, 1, (1 << 63) - 1),
        (None, "T1", 9, 9, 4000), (1, None, 9, 9, 0), (1, "T1", 9, 9, None),
    ]
    expected = [
        ("T1", 0, 3600, 3, 4, 150), ("T1", 5401, 5401, 1, None, None),
        ("t1", 10, 10, 2, 3, -10),
        ("T2", -1802, -1802, 1, 1, 10), ("T2", -1, 1799, 2, 1, 20),
        ("T3", -(1 << 63), -(1 << 63), 1, 1, 1), ("T3", (1 << 63) - 1, (1 << 63) - 1, 1, 1, 1),
    ]
    assert multiset(rows(table_sittings(spark.createDataFrame(orders, ORDERS).repartition(5)))) == multiset(expected)
    assert rows(table_sittings(spark.createDataFrame([], ORDERS))) == []


def _near(amounts: list[int], value: int, rank: float) -> bool:
    below, up_to = bisect.bisect_left(amounts, value), bisect.bisect_right(amounts, value)
    return below < up_to and below <= (rank + 0.02) * len(amounts) and up_to >= (rank - 0.02) * len(amounts)


def test_daily_quantiles_are_near_exact_ones(spark, data_root):
    for tables in ("sf0.01", "odd"):
        wide = history.history_wide(spark, f"{data_root}/{tables}").where("amount is not null and timestamp_standard is not null")
        amounts = collections.defaultdict(list)
        for r in wide.select("timestamp_standard", "amount").collect():
            amounts[r[0].split(" ")[0]].append(r[1])
        days = history.order_amount_quantiles(spark, f"{data_root}/{tables}").collect()
        assert {d.day: d.orders for d in days} == {day: len(a) for day, a in amounts.items()}
        for d in days:
            assert _near(sorted(amounts[d.day]), d.median, 0.5) and _near(sorted(amounts[d.day]), d.p95, 0.95)


def test_quantiles_of_many_combined_hours(spark):
    orders = spark.range(300_000).select(F.lit(1).alias("order_id"), (F.pmod(F.xxhash64("id"), F.lit(10_000)) - 500).cast("int").alias("amount"), (F.col("id") * 7).alias("timestamp"))
    amounts = sorted(r[0] for r in orders.select("amount").collect())
    [(_, count, low, high)] = rows(amount_quantiles(hourly_amounts(orders), F.lit("all"), {"low": 0.01, "high": 0.95}))
    assert count == 300_000 and _near(amounts, low, 0.01) and _near(amounts, high, 0.95)

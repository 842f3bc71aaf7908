"""Prices at the time of sale, on hand-written price lists and orders."""

from pyspark.sql import functions as F

from tiffin.menu import Menu
from tiffin.operators.prices import at_sale_price, price_calendar
from tiffin.operators.widen import widen_orders
from tiffin.schemas import ORDER_SCHEMA

MENU = Menu([("Tea", 10), ("Idli Vada", 70)])
DAY = 86400


def priced(spark, changes, times):
    """(Tea_P, Idli_Vada_P) of orders placed at ``times``, in their order."""
    calendar = price_calendar(spark.createDataFrame(changes, "item string, price int, valid_from long"), MENU)
    orders = [(i, "T1", 1, "CASH", [("Tea", 2, 999)], 5, t) for i, t in enumerate(times)]
    parsed = spark.createDataFrame(orders, ORDER_SCHEMA).withColumn("placed_at", F.col("timestamp"))
    rows = at_sale_price(widen_orders(parsed, MENU, keep=["placed_at"]), calendar, "placed_at", MENU).orderBy("order_id").collect()
    assert [r.order_id for r in rows] == list(range(len(times)))
    assert all((r.Tea_Q, r.Idli_Vada_Q, r.amount) == (2, 0, 5) for r in rows)
    return [(r.Tea_P, r.Idli_Vada_P) for r in rows]


CHANGES = [
    ("Tea", 8, 3 * DAY + 100),
    ("Tea", 9, 3 * DAY + 500),
    ("Tea", 9, 3 * DAY + 500),
    ("Tea", 10, 6 * DAY),
    ("Idli Vada", 60, 2 * DAY),
    ("Idli Vada", 70, 40 * DAY + 7),
    ("idli vada", 1, 0),
    ("Tea ", 1, 0),
]


def test_latest_price_at_or_before_the_order(spark):
    expected = {
        None: (None, None),
        -5: (None, None),
        2 * DAY - 1: (None, None),
        2 * DAY: (None, 60),
        3 * DAY + 99: (None, 60),
        3 * DAY + 100: (8, 60),
        3 * DAY + 499: (8, 60),
        3 * DAY + 500: (9, 60),
        6 * DAY - 1: (9, 60),
        6 * DAY: (10, 60),
        20 * DAY: (10, 60),
        40 * DAY + 6: (10, 60),
        40 * DAY + 7: (10, 70),
        400 * DAY: (10, 70),
        1_770_000_000_000: (10, 70),  # milliseconds
        2**63 - 1: (10, 70),
        -(2**63): (None, None),
    }
    assert priced(spark, CHANGES, list(expected)) == list(expected.values())


def test_later_prices_leave_earlier_orders_as_they_were(spark):
    times = [3 * DAY + 600, 39 * DAY, 41 * DAY]
    later = [("Tea", 99, 41 * DAY + 1), ("Idli Vada", 99, 300 * DAY)]
    assert priced(spark, CHANGES + later, times) == priced(spark, CHANGES, times)


def test_no_prices_at_all(spark):
    assert priced(spark, [], [None, 5]) == [(None, None), (None, None)]


def test_calendar_ends_with_the_last_change(spark):
    changes = spark.createDataFrame(CHANGES, "item string, price int, valid_from long")
    assert sorted(r.day for r in price_calendar(changes, MENU).collect()) == list(range(2, 41))

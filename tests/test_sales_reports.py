"""Reports with rows worked out by hand."""

from pyspark.sql import functions as F

from tests.helpers import multiset, rows
from tiffin.menu import Menu
from tiffin.operators.audits import approx_distinct_order_ids, lost_records, repeated_deliveries
from tiffin.operators.metrics import item_pairs
from tiffin.operators.parse import parse_order_records
from tiffin.operators.widen import wide_orders, wide_orders_once
from tiffin.plans import feed
from tiffin.schemas import RAW_SCHEMA


def _records(spark, positions):
    """Made-up topic records: (body, partition, offset)."""
    return spark.createDataFrame(
        [(None, body.encode(), "orders", partition, offset, None, 0) for body, partition, offset in positions], RAW_SCHEMA
    )


def test_lost_records_are_counted_in_runs(spark):
    landed = [(0, 5), (0, 6), (0, 6), (0, 9), (0, 11), (1, 0), (1, 1), (2, (1 << 63) - 1)]
    raw = _records(spark, [("", p, o) for p, o in landed]).repartition(3)
    assert multiset(rows(lost_records(raw))) == [
        ("orders", 0, 5, 11, 4, 3, 2),
        ("orders", 1, 0, 1, 2, 0, 0),
        ("orders", 2, (1 << 63) - 1, (1 << 63) - 1, 1, 0, 0),
    ]
    assert rows(lost_records(raw.limit(0))) == []


def test_copies_of_a_message_are_one_order(spark):
    tea, spaced, other = '{"order_id":1,"amount":10}', '{"order_id":1, "amount":10}', '{"order_id":1,"amount":20}'
    raw = _records(spark, [(tea, 0, 0), (tea, 0, 0), (tea, 1, 7), (spaced, 0, 1), (other, 0, 2), ("{", 0, 3), ("{", 0, 4)])
    kept = parse_order_records(raw, keep=["value"])
    assert sorted(r["amount"] for r in wide_orders_once(kept).collect()) == [10, 10, 20]
    assert wide_orders_once(kept).columns == wide_orders(parse_order_records(raw)).columns

    placed = parse_order_records(raw, keep=["value", "topic", "partition", "offset"], fields=["order_id"])
    assert rows(repeated_deliveries(placed)) == [(tea.encode(), 2)]


def test_repeated_deliveries_match_a_count_of_whole_bodies(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/order_feed.parquet")
    kept = parse_order_records(raw, keep=["value", "topic", "partition", "offset"], fields=["order_id"])
    whole = kept.select("value", "topic", "partition", "offset").distinct().groupBy("value").count().where("count > 1")
    assert multiset(rows(feed.repeated_deliveries(spark, sf001))) == multiset(rows(whole))


def test_distinct_ids_are_close(spark):
    ids = spark.range(100_000).select((F.col("id") % 50_000).cast("int").alias("order_id"))
    [(records, estimate)] = rows(approx_distinct_order_ids(ids))
    assert records == 100_000 and abs(estimate - 50_000) < 2_500
    assert rows(approx_distinct_order_ids(ids.limit(0))) == [(0, 0)]


def test_item_pairs_by_hand(spark):
    menu = Menu([("Tea", 10), ("Idli", 40), ("Poori", 50)])
    wide = spark.createDataFrame([(1, 2, 0), (1, 0, 0), (3, 1, 0), (0, -1, 0)], "Tea_Q int, Idli_Q int, Poori_Q int")
    assert multiset(rows(item_pairs(wide, menu))) == [
        ("Idli", "Poori", 0, None),
        ("Idli", "Tea", 2, 2 * 4 / (2 * 3)),
        ("Poori", "Tea", 0, None),
    ]

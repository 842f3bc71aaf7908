"""Orders recovered from dropped records, on hand-written messages."""

import json
import os

import pytest

from tests.helpers import multiset, rows
from tiffin.operators.parse import invalid_records, parse_order_records
from tiffin.operators.recover import recovered_orders, unrecovered_records
from tiffin.sources.files import append_records, read_record_stream
from tiffin.sources.tables import read_table
from tiffin.streaming import lasting, replay

# Made-up messages, most of them deliberately malformed, and the id each is meant to have.
MESSAGES = [
    ('{"order_id": 5}', None),  # parsed as it is
    ('{"order_id": "5", "amount": 7}', 5),
    ('{"order_id": "007"}', 7),
    ('{"order_id": "-5"}', None),
    ('{"order_id": " 5"}', None),
    ('{"order_id": "5.0"}', None),
    ('{"order_id": 5.0}', None),
    ('{"order_id": 1e2}', None),
    ('{"order_id": "2147483647"}', 2147483647),
    ('{"order_id": "2147483648"}', None),
    ('{"order_id": 2147483648}', None),
    ('{"order_id": ""}', None),
    ('{"order_id": null}', None),
    ('{"order_id": true}', None),
    ('{"order_id": [5]}', None),
    ('{"ORDER_ID": 5}', 5),
    ('{"Order_Id" : -5, "table_id": "T1"}', -5),
    ('{"Order_Id": "-5"}', None),
    ('{"Order_Id": "5"}', 5),
    ('{"Order_Id": 5, "order_id": null}', None),
    ('{"order_id": "5", "order_id": "5"}', None),
    ('{"order-id": 5}', None),
    ('{"items": [{"order_id": 5}]}', None),
    ('{"table_id": {"Order_Id": 5}, "ORDER_ID": "6"}', 6),
    ('[{"order_id": 5}]', 5),
    (' [ {"order_id": "5"} ]\n', 5),
    ('[{"order_id": 5}, {"order_id": 6}]', None),
    ('[[{"order_id": 5}]]', None),
    ("[]", None),
    ("[5]", None),
    ('{"order_id": "5"', None),
    ('{"order_id": "5"} x', None),
    ('﻿{"order_id": "5"}', None),
    ('"order_id"', None),
    ("", None),
    (None, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows_ = [(None, None if m is None else bytearray(m.encode()), "t", 0, i, None, 0) for i, (m, _) in enumerate(MESSAGES)]
    rows_.append((None, bytearray(b'{"order_id": "5", "table_id": "\xff"}'), "t", 0, len(rows_), None, 0))
    return spark.createDataFrame(rows_, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def test_only_ids_that_can_be_read_are_recovered(raw):
    got = {r.offset: r.order_id for r in recovered_orders(raw).collect()}
    assert got == {i: wanted for i, (_, wanted) in enumerate(MESSAGES) if wanted is not None}


def test_other_fields_are_read_as_ever(spark):
    order = {"table_id": 12.50, "customer_per_order": "2", "items": [{"name": "Tea", "quantity": 1.5, "price": 10}, None], "amount": 7, "timestamp": 9}
    value = [bytearray(json.dumps({"order_id": i, **order}).encode()) for i in (5, "5")]
    both = spark.createDataFrame([(None, v, "t", 0, i, None, 0) for i, v in enumerate(value)], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    assert rows(recovered_orders(both).drop("topic", "partition", "offset")) == rows(parse_order_records(both))


def test_dropped_records_are_recovered_or_stay(spark, odd):
    feed = read_table(spark, odd, "order_feed")
    recovered, left = recovered_orders(feed).count(), unrecovered_records(feed).count()
    assert recovered > 0 and recovered + left == invalid_records(feed).count()


def test_a_second_replay_adds_nothing(spark, odd, scratch):
    feed = read_table(spark, odd, "order_feed")
    topic, root, database = os.path.join(scratch, "topic"), os.path.join(scratch, "tables"), "replay_test"
    for some in ("partition < 2", "partition >= 2"):
        append_records(feed.where(some), topic)
        lasting.bring_up_to_date(spark, read_record_stream(spark, topic), root, database=database)
        for _ in range(2):
            replay.replay(spark, root, database)
        known = spark.read.parquet(topic)
        assert multiset(rows(spark.table(f"{database}.sales_recovered"))) == multiset(rows(recovered_orders(known)))
        assert spark.table(f"{database}.sales_quarantine").count() == unrecovered_records(known).count()
        assert spark.table(f"{database}.sales_orders").count() == parse_order_records(known).count() + recovered_orders(known).count()

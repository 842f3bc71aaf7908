"""Closed hours, on hand-written records and on the feed cut at any place."""

import datetime as dt
import json
import os

import pytest

from tests.helpers import multiset, rows
from tiffin.sources.files import append_records, read_record_stream
from tiffin.streaming import closed_hours, jobs

SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
NOON = int(dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc).timestamp())


def record(offset, reached, placed=None, amount=10, order_id=1):
    """A made-up topic record that reached the topic at ``reached``; without an
    ``order_id`` parsing drops it."""
    body = {"order_id": order_id, "amount": amount, "timestamp": placed}
    return None, bytearray(json.dumps(body).encode()), "t", 0, offset, dt.datetime.fromtimestamp(reached, dt.timezone.utc), 0


# One hour's wait: the hour from NOON closes at NOON + 7200.
RECORDS = [
    record(0, NOON + 1, NOON),
    record(1, NOON + 2, NOON + 3599, amount=5),
    record(2, NOON + 3, None),
    record(3, NOON + 4, NOON * 1000),
    record(4, NOON + 5, NOON + 10 * 3600),
    record(5, NOON + 6, 2**63 - 1),
    record(6, NOON + 7, -(2**63)),
    record(7, NOON + 3700, NOON + 3600, amount=None),
    record(8, NOON + 7199, NOON + 5, amount=100),
    record(9, NOON + 7200, NOON + 5, amount=1000),
    record(10, NOON + 7201, NOON + 3601, amount=None),
    record(11, NOON + 10799, NOON + 3602, amount=None),
    record(12, NOON + 10800, order_id=None),
]


@pytest.mark.parametrize("cuts", [[13], [3, 13], [9, 10, 12, 13], list(range(1, 14))])
def test_cuts_and_restarts_change_nothing(spark, scratch, cuts):
    topic, first = os.path.join(scratch, "topic"), 0
    for cut in cuts:
        append_records(spark.createDataFrame(RECORDS[first:cut], SCHEMA).coalesce(1), topic)
        jobs.await_all(closed_hours.append_closed_hours(read_record_stream(spark, topic), scratch, wait_hours=1))
        first = cut
    hour = dt.datetime(2026, 3, 1, 12)
    got = multiset(rows(closed_hours.read_closed_hours(spark, scratch)))
    assert got == [(hour, 3, 115), (hour + dt.timedelta(hours=1), 3, None)]
    late = spark.read.parquet(os.path.join(scratch, "late"))
    assert sorted(r.offset for r in late.collect()) == [6, 9]

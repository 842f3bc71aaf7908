"""Wide orders kept by hour, with made-up messages."""

import pytest

from tests.helpers import multiset, rows
from tiffin.operators.parse import parse_order_records
from tiffin.operators.widen import wide_orders_once
from tiffin.schemas import RAW_SCHEMA
from tiffin.sources.files import append_records, read_record_stream
from tiffin.streaming import changed_hours

TEA, LATE, IDLI, TIMELESS = (
    '{"order_id":1,"amount":10,"timestamp":3600}',
    '{"order_id":2,"amount":20,"timestamp":3700}',
    '{"order_id":3,"amount":30,"timestamp":7200}',
    '{"order_id":4}',
)


def _arrive(spark, root, *bodies):
    append_records(spark.createDataFrame([(None, b.encode(), "orders", 0, i, None, 0) for i, b in enumerate(bodies)], RAW_SCHEMA), f"{root}/topic")


def _refresh(spark, root):
    run = changed_hours.refresh_changed_hours(spark, read_record_stream(spark, f"{root}/topic"), root)
    once = wide_orders_once(parse_order_records(spark.read.schema(RAW_SCHEMA).parquet(f"{root}/topic"), keep=["value"]))
    assert multiset(rows(changed_hours.read_wide_once(spark, root))) == multiset(rows(once))
    return multiset(rows(changed_hours.read_hours(spark, root, run)))


def test_only_changed_hours_are_rewritten(spark, scratch):
    _arrive(spark, scratch, TEA, TEA, IDLI, "{")
    assert _refresh(spark, scratch) == [(3600, 1, 10, True), (7200, 1, 30, True)]
    _arrive(spark, scratch, LATE, TIMELESS, "{")
    assert _refresh(spark, scratch) == multiset([(None, 1, None, True), (3600, 2, 30, True), (7200, 1, 30, False)])
    _arrive(spark, scratch, IDLI)  # a known message again
    assert _refresh(spark, scratch) == multiset([(None, 1, None, False), (3600, 2, 30, False), (7200, 1, 30, True)])
    assert not any(r[3] for r in _refresh(spark, scratch))
    _arrive(spark, scratch, "{")
    assert not any(r[3] for r in _refresh(spark, scratch))


def test_a_run_cut_off_is_completed_by_the_next(spark, scratch, monkeypatch):
    _arrive(spark, scratch, TEA)
    _refresh(spark, scratch)
    _arrive(spark, scratch, LATE, IDLI)
    with monkeypatch.context() as broken:
        broken.setattr(changed_hours.uuid, "uuid4", lambda: 1 / 0)  # after the records were read
        with pytest.raises(ZeroDivisionError):
            _refresh(spark, scratch)
    assert _refresh(spark, scratch) == [(3600, 2, 30, True), (7200, 1, 30, True)]

"""Message bodies with known outcomes, including the awkward ones."""

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tiffin.functions.payload import parse_order
from tiffin.menu import DEFAULT_MENU, Menu
from tiffin.operators.encode import encode_orders
from tiffin.operators.parse import parse_order_records, parse_payloads
from tiffin.operators.widen import wide_orders
from tiffin.schemas import RAW_SCHEMA, wide_columns, wide_schema

# (payload, kept, Tea_Q, Idli_Q, amount); payloads are made up for the test.
CASES = [
    ('{"order_id":1,"items":[{"name":"Tea","quantity":2,"price":10}],"amount":20}', True, 2, 0, 20),
    ('{"order_id":0}', True, 0, 0, None),
    ('{"amount":20}', False, None, None, None),
    ('{"order_id":"4"}', False, None, None, None),
    ('{"order_id":3000000000}', False, None, None, None),
    ('{"order_id":6,"items":[{"name":"Te', False, None, None, None),
    ('{"order_id":17,"items":[{"name":', False, None, None, None),
    ('[{"order_id":7}]', False, None, None, None),
    ('{"ORDER_ID":8}', False, None, None, None),
    ('{"order_id":9,"amount":20.0,"note":"x"}', True, 0, 0, None),
    ('{"order_id":10,"items":[{"name":"Tea","quantity":1.5},{"name":"Idli","quantity":1}],"amount":55}', True, 0, 1, 55),
    ('{"order_id":11,"items":[{"name":"Tea","quantity":2},{"name":"Tea"},{"name":"Idli","quantity":1}]}', True, 0, 1, None),
    ('{"order_id":12,"items":[{"name":"Tea","quantity":2},{"name":"Tea","quantity":3}]}', True, 5, 0, None),
    ('{"order_id":13,"items":[null,{"name":"Tea","quantity":-2}]}', True, -2, 0, None),
    ('{"order_id":14,"items":[],"amount":0}', True, 0, 0, 0),
    ('{"order_id":15,"items":[{"name":"tea","quantity":1},{"name":"Idli Vada","quantity":1}],"amount":80}', True, 0, 0, 80),
    ('{"order_id":16,"items":[{"name":"Tea","quantity":1,"price":99}],"amount":5}', True, 1, 0, 5),
    ("﻿{\"order_id\":18}", False, None, None, None),
    ('{"order_id":19} trailing', False, None, None, None),
    ('{"order_id":20}{"order_id":21}', False, None, None, None),
    ('{"order_id":25}]}', False, None, None, None),
    ('{"order_id":26},0]}', False, None, None, None),
    ('{"order_id":27}}', False, None, None, None),
    ('{"order_id":28},{}', False, None, None, None),
    ("{'order_id':22}", False, None, None, None),
    (' \r\n\t{"order_id":23}\n ', True, 0, 0, None),
    ('{"order_id":24,"amount":NaN}', False, None, None, None),
    ("", False, None, None, None),
    (None, False, None, None, None),
]


def _raw(spark, payloads):
    rows = [
        (None, None if p is None else p.encode("utf-8"), "orders", 0, i, None, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_payload_cases(spark):
    raw = _raw(spark, [c[0] for c in CASES])
    audit = {r["offset"]: r for r in parse_payloads(raw).collect()}
    wide = {
        r["order_id"]: r
        for r in wide_orders(parse_order_records(raw)).collect()
    }
    for offset, (payload, kept, tea, idli, amount) in enumerate(CASES):
        assert audit[offset]["valid"] is kept, payload
        if not kept:
            assert audit[offset]["order_id"] is None, payload
            continue
        row = wide[audit[offset]["order_id"]]
        assert (row["Tea_Q"], row["Idli_Q"], row["amount"], row["Tea_P"]) == (tea, idli, amount, 10), payload


def test_invalid_utf8_never_parses(spark):
    body = F.unhex(F.hex(F.lit('{"order_id":5,"table_id":"T'))).alias("b")
    text = F.concat(body, F.unhex(F.lit("FF")), F.encode(F.lit('1"}'), "UTF-8")).cast("string")
    assert spark.range(1).select(parse_order(text)["order_id"].alias("id")).first().id is None


def test_wide_columns_and_timestamps(spark):
    raw = _raw(
        spark,
        [
            '{"order_id":482913,"table_id":"T4","customer_per_order":2,"payment_mode":"UPI",'
            '"items":[{"name":"Masala Dosa","quantity":2,"price":70},{"name":"Coffee","quantity":1,"price":15}],'
            '"amount":155,"timestamp":1700000000}',
            '{"order_id":2,"timestamp":1700000000000}',
            '{"order_id":2}',
        ],
    )
    wide = wide_orders(parse_order_records(raw))
    assert wide.columns == wide_columns(DEFAULT_MENU)
    assert [(f.name, f.dataType) for f in wide.schema] == [(f.name, f.dataType) for f in wide_schema()]
    got = sorted(
        (r["timestamp_standard"] or "", r["payment_mode"], r["amount"], r["Masala_Dosa_Q"], r["Coffee_Q"])
        for r in wide.collect()
    )
    assert got == [
        ("", None, None, 0, 0),
        ("+55840-11-08 22:13:20", None, None, 0, 0),
        ("2023-11-14 22:13:20", "UPI", 155, 2, 1),
    ]


def test_colliding_ids_stay_separate_rows(spark):
    raw = _raw(spark, ['{"order_id":5,"amount":1}', '{"order_id":5,"amount":2}'])
    assert wide_orders(parse_order_records(raw)).count() == 2


def test_quantity_overflow_fails_the_job(spark):
    raw = _raw(spark, ['{"order_id":1,"items":[{"name":"Tea","quantity":2147483647},{"name":"Tea","quantity":1}]}'])
    with pytest.raises(ArithmeticException):
        wide_orders(parse_order_records(raw)).collect()


def test_encoding_round_trips(spark, odd):
    history = spark.read.parquet(f"{odd}/order_history.parquet")
    encoded = encode_orders(history)
    raw = encoded.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = parse_payloads(raw).drop("topic", "partition", "offset", "valid")
    assert back.exceptAll(history).count() == 0
    assert history.exceptAll(back).count() == 0


def test_menu_rejects_colliding_column_names():
    with pytest.raises(ValueError):
        Menu([("Cold Drink", 20), ("Cold_Drink", 25)])
    with pytest.raises(ValueError):
        Menu([("Tea", 10), ("tea", 12)])


def test_custom_menu_reprices_every_row(spark):
    raw = _raw(spark, ['{"order_id":1,"items":[{"name":"Tea","quantity":3,"price":10}]}'])
    menu = DEFAULT_MENU.with_prices({"Tea": 12})
    [row] = wide_orders(parse_order_records(raw), menu).collect()
    assert (row["Tea_Q"], row["Tea_P"], row["Coffee_P"]) == (3, 12, 15)


def test_drop_reasons_for_each_kind_of_bad_record(spark):
    from tiffin.operators.audits import drop_reasons

    # made-up message bodies, one per reason
    bodies = {
        None: "null_value",
        "": "empty_value",
        '{"order_id":6,"items":[{"name":"Te': "not_json",
        "\ufeff{\"order_id\":5}": "not_json",
        "{'order_id':22}": "not_json",
        '{"order_id":19} trailing': "not_json",
        '[{"order_id":7}]': "not_object",
        '"just a string"': "not_object",
        '{"ORDER_ID":8}': "order_id_missing",
        '{"order_id":null}': "order_id_null",
        '{"order_id":"4"}': "order_id_quoted",
        '{"order_id":20.0}': "order_id_not_whole",
        '{"order_id":1e2}': "order_id_not_whole",
        '{"order_id":3000000000}': "order_id_out_of_range",
        '{"order_id":true}': "order_id_wrong_type",
        '{"order_id":{"a":1}}': "order_id_wrong_type",
        '{"order_id":1}': None,
    }
    raw = _raw(spark, list(bodies))
    got = {r["offset"]: r["reason"] for r in drop_reasons(raw, keep=["offset"]).collect()}
    for offset, (body, reason) in enumerate(bodies.items()):
        assert got.get(offset) == reason, body
    bad_bytes = spark.createDataFrame([(None, bytearray(b"\xf5\x00\xff\x11"), "t", 0, 0, None, 0)], RAW_SCHEMA)
    assert [r["reason"] for r in drop_reasons(bad_bytes).collect()] == ["not_utf8"]

"""Order assembly on drafts built by the test, one rule per draft."""

import pytest

from tiffin.functions.typed import parse_typed_quantity
from tiffin.operators.drafts import (
    assemble_orders,
    draft_totals,
    parse_typed_quantities,
    stamp_orders,
)
from tiffin.schemas import DRAFT_HEADER_SCHEMA, DRAFT_LINE_SCHEMA

NOW = 1_750_000_000

# draft_id: (header fields, lines, expected draft_total, expected reason); drafts made up for the test
DRAFTS = {
    1: (("T4", 2, "UPI"), [("Coffee", "1"), ("Masala Dosa", "2"), ("Tea", "0")], 155, None),
    2: ((None, None, None), [("Tea", "1")], 10, None),
    3: (("T1", 1, "CASH"), [("Tea", "0")], 0, "empty_order"),
    4: (("T1", 1, "CASH"), [], 0, "empty_order"),
    5: (("T1", 1, "CASH"), [("Tea", "-1")], -10, "empty_order"),
    6: (("T1", 1, "CASH"), [("Idli", "1"), ("Tea", "-1")], 30, "total_mismatch"),
    7: (("T1", 1, "CASH"), [("Idli", "1"), ("Tea", "x")], 40, "bad_quantity"),
    8: (("T1", 1, "CASH"), [("Tea", "2.7")], 20, None),
    9: (("T1", 1, "CASH"), [("Tea", "60")], 600, None),
    10: (("T11", 1, "CASH"), [("Tea", "1")], 10, "bad_domain"),
    11: (("T1", 1, "CHEQUE"), [("Tea", "1")], 10, "bad_domain"),
    12: (("T1", 1, "CASH"), [("Tea", "1"), ("Pizza", "1")], 10, "bad_domain"),
    13: (("T1", 1, "CASH"), [("Tea", None)], 0, "empty_order"),
    14: ((" T2", 1, "CASH"), [("Tea", "1")], 10, "bad_domain"),
}


@pytest.fixture(scope="module")
def tables(spark):
    headers = spark.createDataFrame(
        [(d, None, *h, None) for d, (h, _, _, _) in DRAFTS.items()], DRAFT_HEADER_SCHEMA
    )
    lines = spark.createDataFrame(
        [(d, item, q) for d, (_, ls, _, _) in DRAFTS.items() for item, q in ls]
        + [(99, "Tea", "1")],  # a line whose draft has no header
        DRAFT_LINE_SCHEMA,
    )
    return headers, lines


def test_assembly_outcomes(tables):
    headers, lines = tables
    got = {r["draft_id"]: r for r in assemble_orders(headers, lines, now=NOW).collect()}
    assert set(got) == set(DRAFTS)
    for d, (_, _, _, reason) in DRAFTS.items():
        assert got[d]["reject_reason"] == reason, d
        if reason is not None:
            assert got[d]["items"] is None and got[d]["order_id"] is None and got[d]["amount"] is None
    first = got[1]
    assert [(i["name"], i["quantity"], i["price"]) for i in first["items"]] == [
        ("Masala Dosa", 2, 70),
        ("Coffee", 1, 15),
    ]
    assert first["amount"] == 155 and first["timestamp"] == NOW
    assert 100000 <= first["order_id"] <= 999999
    assert (got[2]["table_id"], got[2]["customer_per_order"], got[2]["payment_mode"]) == ("T1", 1, "CASH")
    assert got[8]["items"][0]["quantity"] == 2
    assert got[9]["out_of_range"] is True and got[1]["out_of_range"] is False


def test_draft_totals(tables):
    headers, lines = tables
    got = {r["draft_id"]: r["draft_total"] for r in draft_totals(headers, lines).collect()}
    assert got == {d: total for d, (_, _, total, _) in DRAFTS.items()}



def test_parse_typed_quantities(spark):
    # (typed text, quantity, bad)
    cases = [("3", 3, False), ("-1", -1, False), ("+2", 2, False), ("007", 7, False), ("2.7", 2, False),
             ("1e2", 100, False), (" 3", 3, False), ("", None, True), ("x", None, True), ("-1.5", -1, False),
             ("1 2", None, True), ("99999999999", None, True), (None, 0, False)]
    lines = spark.createDataFrame([(i, f"item{i}", c[0]) for i, c in enumerate(cases)], DRAFT_LINE_SCHEMA)
    got = {r["draft_id"]: (r["quantity"], r["bad"]) for r in parse_typed_quantities(lines).collect()}
    assert got == {i: (c[1], c[2]) for i, c in enumerate(cases)}


def test_stamps_are_stable(tables):
    headers, _ = tables
    first = {r["draft_id"]: r["order_id"] for r in stamp_orders(headers, NOW).collect()}
    again = {r["draft_id"]: r["order_id"] for r in stamp_orders(headers.repartition(3), NOW + 5).collect()}
    assert first == again
    assert all(100000 <= v <= 999999 for v in first.values())


def test_stamps_keep_what_headers_supply(spark, sf001):
    from pyspark.sql import functions as F

    headers = spark.read.parquet(f"{sf001}/draft_headers.parquet")
    stamped = stamp_orders(headers, NOW).alias("s").join(headers.alias("h"), "draft_id")
    assert stamped.count() == headers.count()
    assert stamped.where(F.col("h.order_id").isNotNull() & (F.col("s.order_id") != F.col("h.order_id"))).count() == 0
    assert stamped.where(F.col("h.timestamp").isNotNull() & (F.col("s.timestamp") != F.col("h.timestamp"))).count() == 0
    assert stamped.where(F.col("h.timestamp").isNull() & (F.col("s.timestamp") != NOW)).count() == 0
    assert stamped.where(F.col("s.order_id").isNull() | ~F.col("s.order_id").between(100000, 999999)
                         & F.col("h.order_id").isNull()).count() == 0


def test_quantities_are_truncated_from_their_text(spark):
    cases = {
        "2.99999999999": 2, "0.99999999999": 0, "-1.99999999999": -1, "0e400": 0, "1e-400": 0, "1e2": 100,
        "2147483647.9": 2147483647, "-2147483648": -2147483648, "2147483648": None, "1e99999999999": None,
        "0.00123e5": 123, "1234e-2": 12, ".5": 0, "007": 7, "+3.": 3, " 3 ": 3, "3\n": None, "": None, "x": None,
    }
    lines = spark.createDataFrame([(1, "Tea", text) for text in cases], DRAFT_LINE_SCHEMA)
    found = {r.typed: (r.parsed.quantity, r.parsed.bad) for r in lines.select(lines.quantity.alias("typed"), parse_typed_quantity(lines.quantity).alias("parsed")).collect()}
    assert found == {text: (value, value is None) for text, value in cases.items()}


def test_orders_beyond_an_int_amount_are_rejected(spark):
    headers = spark.createDataFrame([(1, None, "T1", 1, "CASH", None)], DRAFT_HEADER_SCHEMA)
    lines = spark.createDataFrame([(1, "Masala Dosa", "2000000000")], DRAFT_LINE_SCHEMA)
    assert [r.reject_reason for r in assemble_orders(headers, lines, now=NOW).collect()] == ["total_mismatch"]

"""Properties over generated orders and drafts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.helpers import multiset, normalize
from tiffin.menu import DEFAULT_MENU
from tiffin.operators.drafts import accepted_orders, assemble_orders
from tiffin.operators.encode import encode_orders
from tiffin.operators.parse import parse_order_records, parse_payloads
from tiffin.operators.widen import wide_orders
from tiffin.schemas import DRAFT_HEADER_SCHEMA, DRAFT_LINE_SCHEMA, ORDER_SCHEMA, RAW_SCHEMA

INT32 = st.integers(-(2**31), 2**31 - 1)
SMALL = st.integers(-60, 60)
NAMES = st.one_of(
    st.sampled_from(DEFAULT_MENU.names),
    st.sampled_from(["tea", "Tea ", "Idli-Vada", "Маса́ла", "चाय", ""]),
    st.text(max_size=12),
    st.none(),
)
ITEM = st.one_of(st.none(), st.tuples(NAMES, st.one_of(st.none(), SMALL), st.one_of(st.none(), SMALL)))
ORDER = st.tuples(
    st.one_of(st.none(), INT32),
    st.one_of(st.none(), st.text(max_size=8)),
    st.one_of(st.none(), INT32),
    st.one_of(st.none(), st.sampled_from(["CASH", "CARD", "UPI", "upi", " CASH"])),
    st.one_of(st.none(), st.lists(ITEM, max_size=6)),
    st.one_of(st.none(), INT32),
    st.one_of(st.none(), st.integers(0, 2_000_000_000_000)),
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _as_raw(spark, messages):
    return messages.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    ).select(*RAW_SCHEMA.fieldNames())


@SETTINGS
@given(st.lists(ORDER, min_size=1, max_size=20))
def test_encoding_then_parsing_gives_the_rows_back(spark, orders):
    df = spark.createDataFrame(orders, ORDER_SCHEMA)
    back = parse_payloads(_as_raw(spark, encode_orders(df))).drop("topic", "partition", "offset", "valid")
    assert multiset([normalize(r) for r in back.collect()]) == multiset([normalize(r) for r in df.collect()])


@SETTINGS
@given(st.lists(ORDER, min_size=1, max_size=20))
def test_widening_keeps_one_row_per_valid_order(spark, orders):
    df = spark.createDataFrame(orders, ORDER_SCHEMA)
    wide = wide_orders(parse_order_records(_as_raw(spark, encode_orders(df))))
    got = multiset([normalize(r) for r in wide.collect()])
    want = multiset([bf.wide_row(normalize(o)) for o in orders if o[0] is not None])
    assert got == want


LINE_QTY = st.one_of(st.none(), st.integers(-3, 60).map(str), st.sampled_from(["2.7", "x", "", " 3", "1e2"]))


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.sampled_from(["T1", "T9", "T11", "t2"])),
            st.one_of(st.none(), st.integers(-1, 12)),
            st.one_of(st.none(), st.sampled_from(["CASH", "UPI", "cheque"])),
            st.dictionaries(st.sampled_from(DEFAULT_MENU.names + ["Pizza"]), LINE_QTY, max_size=5),
        ),
        min_size=1,
        max_size=15,
    )
)
def test_accepted_amounts_equal_items_at_menu_prices(spark, drafts):
    headers = spark.createDataFrame(
        [(i, None, t, p, m, None) for i, (t, p, m, _) in enumerate(drafts)], DRAFT_HEADER_SCHEMA
    )
    lines = spark.createDataFrame(
        [(i, item, q) for i, (_, _, _, ls) in enumerate(drafts) for item, q in ls.items()]
        or [(-1, "Tea", "1")],
        DRAFT_LINE_SCHEMA,
    )
    assembled = assemble_orders(headers, lines, now=0).collect()
    assert len(assembled) == len(drafts)
    for row in assembled:
        if row["reject_reason"] is None:
            assert row["amount"] == sum(i["quantity"] * i["price"] for i in row["items"])
            assert all(i["quantity"] > 0 for i in row["items"])
            positions = [DEFAULT_MENU.names.index(i["name"]) for i in row["items"]]
            assert positions == sorted(positions)
    accepted = accepted_orders(assemble_orders(headers, lines, now=0))
    assert accepted.where(F.col("order_id").isNull() | F.col("timestamp").isNull()).count() == 0


# Generated order messages, made up for the test.
JSON_ORDER = st.fixed_dictionaries(
    {},
    optional={
        "order_id": st.one_of(INT32, st.integers(2**31, 2**40), st.none(), st.text(max_size=3), st.floats(allow_nan=False, allow_infinity=False)),
        "table_id": st.one_of(st.text(max_size=4), st.none()),
        "amount": st.one_of(INT32, st.none()),
        "items": st.one_of(
            st.none(),
            st.lists(
                st.one_of(
                    st.none(),
                    st.fixed_dictionaries(
                        {}, optional={"name": NAMES, "quantity": st.one_of(SMALL, st.floats(-3, 3)), "price": SMALL}
                    ),
                ),
                max_size=4,
            ),
        ),
        "timestamp": st.one_of(st.integers(0, 2**40), st.none()),
        "note": st.text(max_size=6),
    },
)


def _mutate(text: str, how: int, where: float) -> str:
    """Corrupt a generated message on purpose; all of it is made up for the test."""
    cut = int(len(text) * where)
    if how == 0:
        return text
    if how == 1:
        return text[:cut]  # cut off
    if how == 2:
        return text + [" x", "}", "]}", ",0]}", "{}", " \\n "][cut % 6]  # trailing content or blanks
    if how == 3:
        return "\\ufeff" + text  # byte-order mark
    if how == 4:
        return text.replace('"', "'")  # single quotes
    if how == 5:
        return text.replace("1", "NaN", 1)
    return " \\t" + text + "\\r\\n"


@SETTINGS
@given(st.lists(st.tuples(JSON_ORDER, st.integers(0, 6), st.floats(0, 1), st.booleans()), min_size=1, max_size=25))
def test_parsing_matches_a_strict_json_reader(spark, messages):
    import json

    bodies = []
    for order, how, where, spaced in messages:
        text = json.dumps(order, separators=(", ", ": ") if spaced else (",", ":"), ensure_ascii=spaced)
        bodies.append(_mutate(text, how, where).encode("utf-8"))
    raw = spark.createDataFrame(
        [(None, b, "t", 0, i, None, 0) for i, b in enumerate(bodies)], RAW_SCHEMA
    )
    got = {r["offset"]: normalize(r) for r in parse_payloads(raw).collect()}
    for i, body in enumerate(bodies):
        want = bf.parse(body)
        assert got[i][3:10] == want, body
        assert got[i][10] is (want[0] is not None), body

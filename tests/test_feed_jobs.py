"""Jobs over topic records, measured against the plain-Python rules."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute_force as bf
from tests.helpers import multiset, rows
from tiffin.menu import DEFAULT_MENU
from tiffin.plans import feed, streams

KOLKATA_OFFSET = 19800


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def records(tables_dir):
    return pq.read_table(f"{tables_dir}/order_feed.parquet").to_pylist()


@pytest.fixture(scope="module")
def kept(records):
    out = []
    for r in records:
        order = bf.parse(r["value"])
        if order[0] is not None:
            out.append((r, order))
    return out


def test_parse_payloads_matches_rules(spark, tables_dir, records):
    got = rows(feed.parse_payloads(spark, tables_dir))
    want = [
        (r["topic"], r["partition"], r["offset"], *bf.parse(r["value"]), bf.parse(r["value"])[0] is not None)
        for r in records
    ]
    assert multiset(got) == multiset(want)


def test_rule_counts_and_quarantine_partition_the_feed(spark, tables_dir, records, kept):
    counts = rows(feed.valid_json_rule_counts(spark, tables_dir))
    assert counts == [("valid_json_parse", len(kept), len(records) - len(kept))]
    quarantined = rows(feed.quarantine_invalid_records(spark, tables_dir))
    assert len(quarantined) == len(records) - len(kept)
    assert all(bf.parse(q[1])[0] is None for q in quarantined)


def test_stream_rule_counts_equal_batch(spark, tables_dir, records, kept):
    got = rows(streams.stream_valid_json_rule_counts(spark, tables_dir))
    assert got == [("valid_json_parse", len(kept), len(records) - len(kept))]


def test_verify_latest_orders(spark, tables_dir, kept):
    got = rows(feed.verify_latest_orders(spark, tables_dir))
    want = []
    for _, order in kept:
        w = bf.wide_row(order)
        want.append((w[25], w[3], w[24], w[4], w[18]))
    assert multiset(got) == multiset(want)

    def key(r):
        return (
            r[0] is None,
            tuple(-ord(c) for c in r[0]) if r[0] is not None else (),
            *[(v is not None, v) for v in r[1:]],
        )

    assert got == sorted(want, key=key)
    times = [g[0] for g in got]
    present = [t for t in times if t is not None]
    assert times == present + [None] * (len(times) - len(present))
    assert present == sorted(present, reverse=True)


def test_order_item_quantities(spark, tables_dir, kept):
    got = rows(feed.order_item_quantities(spark, tables_dir))
    want = [
        (r["partition"], r["offset"], item.name, bf.item_quantity(order[4], item.name))
        for r, order in kept
        for item in DEFAULT_MENU
    ]
    assert multiset(got) == multiset(want)


def test_format_order_times(spark, tables_dir, kept):
    got = rows(feed.format_order_times(spark, tables_dir))
    want = [
        (
            r["partition"],
            r["offset"],
            order[6],
            bf.format_seconds(order[6]),
            bf.format_seconds(order[6], KOLKATA_OFFSET),
        )
        for r, order in kept
    ]
    assert multiset(got) == multiset(want)


def test_off_menu_items(spark, tables_dir, kept):
    elements = defaultdict(int)
    quantities = {}
    for _, order in kept:
        for e in order[4] or ():
            if e is None or e[0] in DEFAULT_MENU.names:
                continue
            elements[e[0]] += 1
            if e[1] is not None:
                quantities[e[0]] = quantities.get(e[0], 0) + e[1]
    want = [(name, n, quantities.get(name)) for name, n in elements.items()]
    assert multiset(rows(feed.off_menu_items(spark, tables_dir))) == multiset(want)


def test_order_id_collisions(spark, tables_dir, kept):
    records = Counter()
    bodies = defaultdict(set)
    for r, order in kept:
        records[order[0]] += 1
        bodies[order[0]].add(bytes(r["value"]))
    want = [(i, records[i], len(b)) for i, b in bodies.items() if len(b) >= 2]
    assert multiset(rows(feed.order_id_collisions(spark, tables_dir))) == multiset(want)


def test_repeated_deliveries(spark, tables_dir, kept):
    positions = defaultdict(set)
    for r, _ in kept:
        positions[bytes(r["value"])].add((r["topic"], r["partition"], r["offset"]))
    want = [(v, len(p)) for v, p in positions.items() if len(p) >= 2]
    assert multiset(rows(feed.repeated_deliveries(spark, tables_dir))) == multiset(want)


def test_approx_distinct_order_ids(spark, tables_dir, kept):
    [(records, ids)] = rows(feed.approx_distinct_order_ids(spark, tables_dir))
    exact = len({order[0] for _, order in kept})
    assert records == len(kept)
    assert abs(ids - exact) <= 0.05 * exact


def test_decode_payloads(spark, tables_dir, records):
    got = {(g[0], g[1], g[2], g[3]) for g in rows(feed.decode_payloads(spark, tables_dir))}
    for r in records:
        v = r["value"]
        if v is None:
            assert (r["topic"], r["partition"], r["offset"], None) in got
            continue
        try:
            text = bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            continue
        assert (r["topic"], r["partition"], r["offset"], text) in got


def test_late_arrivals(spark, tables_dir, kept):
    per_day = {}
    for r, order in kept:
        day = r["timestamp"].strftime("%Y-%m-%d")
        records, late, worst = per_day.get(day, (0, 0, None))
        delay = None if order[6] is None else int(r["timestamp"].timestamp()) - order[6]
        if delay is not None and delay > 3600:
            late += 1
            worst = delay if worst is None else max(worst, delay)
        per_day[day] = (records + 1, late, worst)
    want = [(d, *v) for d, v in per_day.items()]
    assert multiset(rows(feed.late_arrivals(spark, tables_dir))) == multiset(want)


def test_live_metrics_equal_batch_metrics(spark, tables_dir):
    from tiffin.operators import metrics

    wide = feed.feed_wide(spark, tables_dir)
    assert multiset(rows(streams.stream_payment_split(spark, tables_dir))) == multiset(
        rows(metrics.payment_split(wide))
    )
    assert rows(streams.stream_popular_items(spark, tables_dir)) == rows(metrics.popular_items(wide))
    assert rows(streams.stream_total_revenue(spark, tables_dir)) == rows(metrics.total_revenue(wide))
    parsed = feed.kept_records(spark, tables_dir, [], ["amount", "timestamp"])
    assert multiset(rows(streams.stream_hourly_sales(spark, tables_dir))) == multiset(
        rows(metrics.hourly_sales(parsed))
    )


def test_chain_jobs_keep_every_record(spark, tables_dir, records, kept):
    landed = rows(streams.land_raw_records(spark, tables_dir))
    assert len(landed) == len(records)
    wide = rows(streams.raw_to_wide_orders(spark, tables_dir))
    assert multiset(wide) == multiset([bf.wide_row(order) for _, order in kept])
    rebuilt = rows(streams.full_refresh_order_tables(spark, tables_dir))
    assert multiset(rebuilt) == multiset(wide)


def test_quarantine_reasons(spark, tables_dir, records):
    reasons = Counter(bf.drop_reason(r["value"]) for r in records)
    reasons.pop(None, None)
    assert multiset(rows(feed.quarantine_reasons(spark, tables_dir))) == multiset(list(reasons.items()))

"""Plan shape: no Python in any job, no shuffle where work stays in the row,
and each message parsed once."""

import pytest

from tiffin.operators.parse import parse_order_records
from tiffin.operators.widen import wide_orders
from tiffin.plans import drafts, feed, history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


BATCH_JOBS = [
    feed.verify_latest_orders, feed.parse_payloads, feed.order_item_quantities,
    feed.off_menu_items, feed.order_id_collisions, feed.repeated_deliveries,
    history.total_revenue, history.popular_items, history.latest_orders, history.flag_order_domains,
    drafts.assemble_orders, drafts.check_draft_domains, drafts.reject_reason_counts,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]:
        assert node not in plan


def test_parse_and_widen_do_not_shuffle(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/order_feed.parquet")
    plan = _plan(wide_orders(parse_order_records(raw)))
    assert "Exchange" not in plan


def test_each_message_is_parsed_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/order_feed.parquet")
    optimized = _optimized(wide_orders(parse_order_records(raw)))
    assert optimized.count("from_json(") == 1
    assert optimized.count("lengthOfJsonArray") == 2  # the validity guard's two bracket checks


def test_metrics_read_only_needed_columns(spark, sf001):
    plan = _plan(history.total_revenue(spark, sf001))
    assert "ReadSchema: struct<order_id:int,amount:int>" in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_draft_assembly_shuffles_lines_once(spark, sf001):
    plan = _plan(drafts.assemble_orders(spark, sf001))
    # one exchange for the line summary and one for the headers' side of the join
    assert plan.count("Exchange hashpartitioning") <= 2


AGGREGATING_JOBS = [
    feed.order_id_collisions, feed.repeated_deliveries, feed.off_menu_items, feed.approx_distinct_order_ids,
    history.payment_split, history.total_revenue, history.popular_items, drafts.reject_reason_counts,
]


@pytest.mark.parametrize("job", AGGREGATING_JOBS, ids=[j.__name__ for j in AGGREGATING_JOBS])
def test_every_shuffle_of_an_aggregation_is_pre_aggregated(spark, sf001, job):
    """A hot key (one order id, one payment mode) must reach the shuffle as
    one partial row per task, never as all of its rows."""
    plan = _plan(job(spark, sf001))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line or "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1 : i + 3])
            assert "HashAggregate" in below or "ObjectHashAggregate" in below, plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hot_order_id_is_counted_exactly(spark):
    from tiffin.operators.audits import order_id_collisions
    from tiffin.operators.parse import parse_order_records
    from tiffin.schemas import RAW_SCHEMA

    # made-up records: a third of them share order id 123456 with different bodies
    rows = []
    for i in range(300):
        order_id = 123456 if i % 3 == 0 else 200000 + i
        body = f'{{"order_id":{order_id},"amount":{i}}}'.encode()
        rows.append((None, body, "t", i % 6, i, None, 0))
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(7)
    got = order_id_collisions(parse_order_records(raw, keep=["value"], fields=["order_id"]))
    assert [tuple(r) for r in got.collect()] == [(123456, 100, 100)]


TIME_JOBS = [history.refresh_wide_orders, history.hourly_sales, feed.late_arrivals, feed.format_order_times]


@pytest.mark.parametrize("job", TIME_JOBS, ids=[j.__name__ for j in TIME_JOBS])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, job):
    def collect():
        return sorted((tuple(r) for r in job(spark, sf001).collect()), key=repr)

    in_utc = collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc


@pytest.mark.parametrize("job", [feed.decode_payloads, feed.parse_payloads, feed.format_order_times, feed.order_item_quantities])
def test_messages_are_parsed_where_they_are_read(spark, sf001, job):
    assert "Exchange" not in _plan(job(spark, sf001))


@pytest.mark.parametrize(
    "job,columns",
    [
        (feed.valid_json_rule_counts, "struct<value:binary>"),
        (feed.off_menu_items, "struct<value:binary>"),
        (feed.order_id_collisions, "struct<value:binary>"),
        (feed.format_order_times, "struct<value:binary,partition:int,offset:bigint>"),
        (history.payment_split, "struct<order_id:int,payment_mode:string,amount:int>"),
    ],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_scans_read_only_the_columns_a_job_needs(spark, sf001, job, columns):
    assert f"ReadSchema: {columns}" in _plan(job(spark, sf001))

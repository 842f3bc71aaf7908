"""Streams equal batch, survive restarts, and pick each new file up once."""

import os

from pyspark.sql import functions as F

from tests.helpers import multiset, rows
from tiffin.operators.drafts import accepted_orders, assemble_orders
from tiffin.operators.metrics import total_revenue
from tiffin.operators.parse import parse_order_records, parse_payloads
from tiffin.operators.widen import wide_orders
from tiffin.plans import drafts as draft_jobs
from tiffin.plans.streams import full_refresh
from tiffin.schemas import RAW_SCHEMA
from tiffin.sources.files import read_record_stream
from tiffin.sources.tables import OrderTables
from tiffin.streaming import jobs, live
from tiffin.streaming.live import live_total_revenue


def _feed_in_two(spark, sf001, topic_dir):
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    first = feed.where(F.col("partition") < 3)
    second = feed.where(F.col("partition") >= 3)
    return feed, first, second


def test_chain_restart_equals_one_run(spark, sf001, scratch):
    topic = os.path.join(scratch, "topic")
    feed, first, second = _feed_in_two(spark, sf001, topic)
    first.write.parquet(topic)
    tables = OrderTables(os.path.join(scratch, "tables"))
    run1 = jobs.run_chain(spark, read_record_stream(spark, topic), tables, wide_as_stream=True)
    second.write.mode("append").parquet(topic)
    run2 = jobs.run_chain(spark, read_record_stream(spark, topic), tables, wide_as_stream=True)
    run3 = jobs.run_chain(spark, read_record_stream(spark, topic), tables, wide_as_stream=True)

    assert multiset(rows(tables.read_raw(spark))) == multiset(rows(feed))
    batch_parsed = parse_order_records(feed)
    assert multiset(rows(tables.read_parsed(spark))) == multiset(rows(batch_parsed))
    assert multiset(rows(tables.read_wide(spark))) == multiset(rows(wide_orders(batch_parsed)))

    totals = (batch_parsed.count(), feed.count() - batch_parsed.count())
    assert run1.rule_counts["valid_json_parse"] == (parse_order_records(first).count(), first.count() - parse_order_records(first).count())
    assert run2.rule_counts["valid_json_parse"] == run3.rule_counts["valid_json_parse"] == totals


def test_rule_counts_cover_every_batch_and_run(spark, sf001, scratch):
    topic = os.path.join(scratch, "topic")
    feed, first, second = _feed_in_two(spark, sf001, topic)
    tables = OrderTables(os.path.join(scratch, "tables"))
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    try:
        for half in (first, second):
            half.repartition(5).write.mode("append").parquet(topic)
            records = read_record_stream(spark, topic, max_files_per_trigger=1)
            jobs.await_all([jobs.append_parsed(records, tables)])
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    valid = parse_order_records(feed).count()
    assert jobs.rule_totals(feed, tables.read_parsed(spark)) == (valid, feed.count() - valid)


def test_live_metric_resumes_after_restart(spark, sf001, scratch):
    topic = os.path.join(scratch, "topic")
    feed, first, second = _feed_in_two(spark, sf001, topic)
    first.write.parquet(topic)
    checkpoint = os.path.join(scratch, "live")

    def run():
        wide = wide_orders(parse_order_records(read_record_stream(spark, topic)))
        q = live.start_live_metric(live_total_revenue(wide), "revenue_live_test", checkpoint)
        jobs.await_all([q])
        return rows(live.read_live(spark, "revenue_live_test"))

    run()
    second.write.mode("append").parquet(topic)
    assert run() == rows(total_revenue(wide_orders(parse_order_records(feed))))


def test_full_refresh_resumes_from_raw_end(spark, sf001, scratch):
    topic = os.path.join(scratch, "topic")
    feed, first, second = _feed_in_two(spark, sf001, topic)
    first.write.parquet(topic)
    tables = OrderTables(os.path.join(scratch, "tables"))
    first_run = jobs.run_chain(spark, read_record_stream(spark, topic), tables)
    old_wide = rows(tables.read_wide(spark, first_run.wide_path))

    fresh, wide_path, counts = full_refresh(spark, tables)
    assert wide_path != first_run.wide_path
    assert multiset(rows(fresh.read_wide(spark, wide_path))) == multiset(old_wide)
    assert counts["valid_json_parse"][0] == len(old_wide)

    second.write.mode("append").parquet(topic)
    jobs.await_all([jobs.land_raw(read_record_stream(spark, topic), fresh)])
    jobs.await_all([jobs.append_parsed(jobs.read_table_stream(spark, fresh.raw, RAW_SCHEMA), fresh)])
    assert multiset(rows(fresh.read_parsed(spark))) == multiset(rows(parse_order_records(feed)))


def test_drafts_round_trip(spark, sf001):
    wide = draft_jobs.drafts_to_wide_orders(spark, sf001)
    headers = spark.read.parquet(f"{sf001}/draft_headers.parquet")
    lines = spark.read.parquet(f"{sf001}/draft_lines.parquet")
    accepted = accepted_orders(assemble_orders(headers, lines))
    assert wide.count() == accepted.count()
    items_total = sum(
        (F.col(f"{c}_Q") * F.col(f"{c}_P") for c in
         ["Masala_Dosa", "Idli", "Idli_Vada", "Poori", "Chapati", "Plain_Dosa", "Tea", "Coffee", "Cold_Drink", "Lassi"]),
        F.lit(0),
    )
    assert wide.where(F.col("amount") != items_total).count() == 0


def test_published_messages_parse_back(spark, sf001):
    published = draft_jobs.publish_orders(spark, sf001)
    headers = spark.read.parquet(f"{sf001}/draft_headers.parquet")
    lines = spark.read.parquet(f"{sf001}/draft_lines.parquet")
    accepted = accepted_orders(assemble_orders(headers, lines)).drop("order_id", "timestamp")
    raw = published.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = parse_payloads(raw)
    assert back.where(~F.col("valid")).count() == 0
    back = back.drop("topic", "partition", "offset", "valid", "order_id", "timestamp")
    assert back.exceptAll(accepted).count() == 0 and accepted.exceptAll(back).count() == 0


def test_chain_quarantine_and_parsed_partition_the_raw_table(spark, sf001, scratch):
    topic = os.path.join(scratch, "topic")
    feed, first, second = _feed_in_two(spark, sf001, topic)
    first.write.parquet(topic)
    tables = OrderTables(os.path.join(scratch, "tables"))
    jobs.run_chain(spark, read_record_stream(spark, topic), tables, quarantine=True)
    second.write.mode("append").parquet(topic)
    run = jobs.run_chain(spark, read_record_stream(spark, topic), tables, quarantine=True)

    raw = tables.read_raw(spark)
    quarantined = tables.read_quarantine(spark)
    assert quarantined.count() + tables.read_parsed(spark).count() == feed.count()
    assert raw.exceptAll(feed).count() == 0 and feed.exceptAll(raw).count() == 0
    assert quarantined.exceptAll(raw).count() == 0
    assert multiset(rows(tables.read_wide(spark, run.wide_path))) == multiset(
        rows(wide_orders(parse_order_records(feed)))
    )


def test_registered_tables_carry_descriptions_and_rule_counts(spark, sf001):
    from tiffin.plans import streams

    wide = streams.raw_to_wide_orders(spark, sf001)
    parsed = spark.table("restaurant_sales.sales_raw_delta")
    assert spark.table("restaurant_sales.sales_transformed_mv").count() == wide.count() == parsed.count()
    for name in ["kafka_raw_bronze", "sales_raw_delta", "sales_transformed_mv"]:
        assert spark.catalog.getTable(f"restaurant_sales.{name}").description
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES restaurant_sales.sales_raw_delta").collect()}
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    assert int(props["tiffin.rule.valid_json_parse.kept"]) == parsed.count()
    assert int(props["tiffin.rule.valid_json_parse.dropped"]) == feed.count() - parsed.count()

    draft_jobs.publish_orders(spark, sf001)
    drafts = spark.table("restaurant_sales.order_drafts")
    assert drafts.count() == spark.read.parquet(f"{sf001}/draft_headers.parquet").count()
    assert drafts.where(F.col("reject_reason").isNotNull()).count() > 0


def test_jobs_over_other_sources_leave_the_topic_tables_alone(spark, sf001):
    from tiffin.plans import history, streams

    wide = streams.raw_to_wide_orders(spark, sf001).count()
    drafts = draft_jobs.drafts_to_wide_orders(spark, sf001).count()
    history.refresh_wide_orders(spark, sf001)
    assert spark.table("restaurant_sales.sales_transformed_mv").count() == wide != drafts
    assert spark.table("restaurant_sales_drafts_to_wide_orders.sales_transformed_mv").count() == drafts


def test_registering_again_points_the_table_at_the_new_files(spark, scratch):
    from tiffin.sources.tables import register_table

    for name, n in (("one", 1), ("two", 2)):
        df = spark.range(n)
        df.write.parquet(f"{scratch}/{name}")
        register_table(spark, "swapped_test", f"{scratch}/{name}", schema=df.schema)
        assert spark.table("restaurant_sales.swapped_test").count() == n
    text = spark.range(3).select(F.col("id").cast("string"))
    text.write.parquet(f"{scratch}/three")
    register_table(spark, "swapped_test", f"{scratch}/three", schema=text.schema)
    assert spark.table("restaurant_sales.swapped_test").dtypes == [("id", "string")]
    assert spark.table("restaurant_sales.swapped_test").count() == 3


def test_continuous_chain_keeps_tables_current(spark, sf001, scratch):
    topic = os.path.join(scratch, "topic")
    feed, first, second = _feed_in_two(spark, sf001, topic)
    first.write.parquet(topic)
    tables = OrderTables(os.path.join(scratch, "tables"))
    run = jobs.run_chain(
        spark, read_record_stream(spark, topic), tables, trigger={"processingTime": "1 second"}
    )
    try:
        assert len(run.queries) == 3 and all(q.isActive for q in run.queries)
        second.write.mode("append").parquet(topic)
        # drain stage by stage: each stage reads the table the previous one writes
        for q in run.queries:
            q.processAllAvailable()
        for q in run.queries:
            q.processAllAvailable()
    finally:
        for q in run.queries:
            q.stop()
    batch_parsed = parse_order_records(feed)
    assert multiset(rows(tables.read_raw(spark))) == multiset(rows(feed))
    assert multiset(rows(tables.read_parsed(spark))) == multiset(rows(batch_parsed))
    assert multiset(rows(tables.read_wide(spark))) == multiset(rows(wide_orders(batch_parsed)))


def test_publishing_goes_to_the_given_topic(spark, sf001, scratch):
    from tiffin.sources.kafka import KafkaTopic, MutualTls

    class CollectingTopic:
        """A stand-in topic that keeps what is published to it."""

        def __init__(self):
            self.messages = None

        def publish(self, messages):
            self.messages = messages.collect()

    target = CollectingTopic()
    assembled, used = draft_jobs.publish_assembled(spark, sf001, os.path.join(scratch, "run"), target)
    assert used is target
    assert len(target.messages) == assembled.where(F.col("reject_reason").isNull()).count()
    # placeholder PEM text, made up for the test
    kafka = KafkaTopic("broker:9093", "restaurant-sales", MutualTls("CA", "CHAIN", "SECRET-KEY"))
    assert "SECRET-KEY" not in repr(kafka)


def test_a_single_file_in_any_storage_is_a_stream(spark, sf001, scratch):
    """Not only on a local path: here through a mount that only Spark resolves."""
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.shop.link./tables", f"file://{sf001}")
    tables = OrderTables(scratch)
    jobs.await_all([jobs.land_raw(read_record_stream(spark, "viewfs://shop/tables/order_feed.parquet"), tables)])
    assert tables.read_raw(spark).count() == spark.read.parquet(f"{sf001}/order_feed.parquet").count()

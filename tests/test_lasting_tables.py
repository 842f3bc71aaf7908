"""Lasting tables: runs that continue each other equal one uninterrupted run."""

import os

from pyspark.sql import functions as F

from tests.helpers import multiset, rows
from tiffin.sources.files import append_records, read_record_stream
from tiffin.sources.tables import OrderTables, read_table
from tiffin.streaming import jobs, lasting


def counts(spark, root):
    return [(r.run, r.table_name, r.row_count, r.added, r.dropped) for r in lasting.read_runs(spark, root).orderBy("run", F.desc("row_count")).collect()]


def test_runs_continue_each_other(spark, odd, scratch):
    feed = read_table(spark, odd, "order_feed")
    topic, root, database = os.path.join(scratch, "topic"), os.path.join(scratch, "tables"), "lasting_runs_test"
    early = F.col("timestamp") < F.lit("2026-06-01").cast("timestamp")

    append_records(feed.where(early), topic)
    lasting.bring_up_to_date(spark, read_record_stream(spark, topic), root, database=database)
    first = counts(spark, root)
    append_records(feed.where(~early), topic)
    tables = lasting.bring_up_to_date(spark, read_record_stream(spark, topic), root, database=database)
    second = counts(spark, root)
    assert second[:3] == first and len(second) == 6
    for run in (1, 2):
        at = {name: (n, added, dropped) for r, name, n, added, dropped in second if r == run}
        assert at["raw"][0] == at["parsed"][0] + at["parsed"][2] and at["wide"][0] == at["parsed"][0] and at["raw"][2] == 0
    assert sum(r[3] for r in second if r[1] == "raw") == feed.count()

    lasting.bring_up_to_date(spark, read_record_stream(spark, topic), root, database=database)
    assert counts(spark, root) == second

    once = OrderTables(os.path.join(scratch, "once"))
    jobs.run_chain(spark, read_record_stream(spark, topic), once, wide_as_stream=True)
    for name, table in {"kafka_raw_bronze": once.read_raw(spark), "sales_raw_delta": once.read_parsed(spark), "sales_transformed_mv": once.read_wide(spark)}.items():
        assert multiset(rows(spark.table(f"{database}.{name}"))) == multiset(rows(table))
    assert tables.generation == lasting.open_tables(spark, root).generation


def test_later_runs_feed_rebuilt_tables(spark, odd, scratch):
    feed = read_table(spark, odd, "order_feed")
    topic, root, database = os.path.join(scratch, "topic"), os.path.join(scratch, "tables"), "lasting_rebuild_test"
    append_records(feed.where("partition < 2"), topic)
    old = lasting.bring_up_to_date(spark, read_record_stream(spark, topic), root, database=database)
    before = multiset(rows(old.read_wide(spark)))
    new = lasting.rebuild(spark, root, database=database)
    assert new.generation != old.generation
    assert multiset(rows(new.read_wide(spark))) == before
    append_records(feed.where("partition >= 2"), topic)
    now = lasting.bring_up_to_date(spark, read_record_stream(spark, topic), root, database=database)
    assert now == new
    assert multiset(rows(old.read_wide(spark))) == before
    kept = spark.table(f"{database}.sales_raw_delta").count()
    assert kept == spark.table(f"{database}.sales_transformed_mv").count() > len(before)
    assert [r[2] for r in counts(spark, root) if r[1] == "raw"][-1] == feed.count()


def test_tables_have_names_before_their_first_rows(spark, scratch):
    topic, root, database = os.path.join(scratch, "topic"), os.path.join(scratch, "tables"), "lasting_names_test"
    append_records(spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"), topic)
    # Live metrics leave views in the session, which every database lists.
    for view in spark.catalog.listTables():
        if view.isTemporary:
            spark.catalog.dropTempView(view.name)
    run = lasting.keep_up_to_date(spark, read_record_stream(spark, topic), root, database=database, every="1 second")
    try:
        assert {t.name for t in spark.catalog.listTables(database)} == set(lasting.SQL_NAMES.values())
        assert all(spark.table(f"{database}.{name}").count() == 0 for name in lasting.SQL_NAMES.values())
    finally:
        for query in run.queries:
            query.stop()

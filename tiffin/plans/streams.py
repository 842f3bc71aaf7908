"""Streaming jobs over ``order_feed`` read as the order topic.

The registered jobs run each stream until it has caught up with the
records present (trigger ``availableNow``) and return the resulting table;
the same functions in :mod:`tiffin.streaming` run continuously with a
processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.menu import DEFAULT_MENU
from tiffin.operators import parse as parsing
from tiffin.operators.quality import VALID_ORDER_ID, expect_or_drop
from tiffin.operators.widen import wide_orders
from tiffin.schemas import ORDER_SCHEMA, RAW_SCHEMA, RECOVERED_SCHEMA, wide_schema
from tiffin.sources.files import read_record_stream
from tiffin.sources.kafka import KafkaTopic
from tiffin.sources.tables import (
    DATABASE,
    ORDER_FEED,
    ORDER_HISTORY,
    OrderTables,
    job_database,
    new_run_dir,
    read_table,
    register_table,
    rule_properties,
    table_path,
)
from tiffin.streaming import closed_hours, jobs, lasting, live, replay


__all__ = [
    "land_raw_records",
    "parse_order_records",
    "raw_to_wide_orders",
    "full_refresh_order_tables",
    "stream_wide_orders",
    "stream_total_revenue",
    "stream_popular_items",
    "stream_payment_split",
    "stream_valid_json_rule_counts",
    "stream_hourly_sales",
    "update_order_tables",
    "hourly_sales_closed",
    "replay_quarantined_orders",
]


def feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_feed as a stream of topic records."""
    return read_record_stream(spark, table_path(tables_dir, ORDER_FEED))


def land_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every topic record unchanged in the raw table; return the table."""
    tables = OrderTables(new_run_dir(spark, "land_raw_records"))
    jobs.await_all([jobs.land_raw(feed_stream(spark, tables_dir), tables)])
    register_table(spark, "kafka_raw_bronze", tables.raw, schema=RAW_SCHEMA)
    return tables.read_raw(spark)


def parse_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse topic records and append those with an order id to the parsed
    table; return the table."""
    tables = OrderTables(new_run_dir(spark, "parse_order_records"))
    jobs.await_all([jobs.append_parsed(feed_stream(spark, tables_dir), tables)])
    counts = jobs.rule_totals(read_table(spark, tables_dir, ORDER_FEED), tables.read_parsed(spark))
    properties = rule_properties({jobs.VALID_JSON_PARSE.name: counts})
    register_table(spark, "sales_raw_delta", tables.parsed, properties=properties, schema=ORDER_SCHEMA)
    return tables.read_parsed(spark)


def raw_to_wide_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain from topic records: land, parse and validate, widen.
    Returns the wide table."""
    tables = OrderTables(new_run_dir(spark, "raw_to_wide_orders"))
    run = jobs.run_chain(spark, feed_stream(spark, tables_dir), tables, DEFAULT_MENU)
    register_chain_tables(spark, tables, run)
    return tables.read_wide(spark, run.wide_path)


def register_chain_tables(
    spark: SparkSession, tables: OrderTables, run: jobs.ChainRun, database: str = DATABASE
) -> None:
    """Register the raw, parsed and wide tables in ``database`` with their
    descriptions and the rows each table's quality rule has dropped."""
    parse_rule = {k: v for k, v in run.rule_counts.items() if k == jobs.VALID_JSON_PARSE.name}
    wide_rule = {k: v for k, v in run.rule_counts.items() if k == jobs.VALID_ORDER_ID.name}
    register_table(spark, "kafka_raw_bronze", tables.raw, database=database, source=tables.format, schema=RAW_SCHEMA)
    register_table(
        spark,
        "sales_raw_delta",
        tables.parsed,
        database=database,
        source=tables.format,
        properties=rule_properties(parse_rule),
        schema=ORDER_SCHEMA,
    )
    register_table(
        spark,
        "sales_transformed_mv",
        run.wide_path,
        database=database,
        source=tables.format,
        properties=rule_properties(wide_rule),
        schema=wide_schema(DEFAULT_MENU),
    )


def full_refresh(spark: SparkSession, tables: OrderTables) -> tuple[OrderTables, str, dict]:
    """Rebuild the parsed and wide tables from scratch out of the raw table.

    A new generation of both tables is written with fresh stream
    checkpoints: the parse stream re-reads the whole raw table once, so
    afterwards it resumes from the raw table's end, and the wide table is
    rebuilt from the new parsed table. The registered tables are pointed at
    the new generation; the old one is left for its owner to remove.
    Returns the new layout, the rebuilt wide table's path and the kept and
    dropped counts per rule.
    """
    fresh = tables.next_generation()
    raw_format = "parquet" if tables.raw_path else fresh.format
    raw = jobs.read_table_stream(spark, fresh.raw, RAW_SCHEMA, fmt=raw_format)
    parse = jobs.append_parsed(raw, fresh)
    jobs.await_all([parse])
    counts = {jobs.VALID_JSON_PARSE.name: jobs.rule_totals(fresh.read(spark, fresh.raw, RAW_SCHEMA), fresh.read_parsed(spark))}
    wide_path, counts[jobs.VALID_ORDER_ID.name] = jobs.refresh_wide(spark, fresh, DEFAULT_MENU)
    parse_rule = {jobs.VALID_JSON_PARSE.name: counts[jobs.VALID_JSON_PARSE.name]}
    wide_rule = {jobs.VALID_ORDER_ID.name: counts[jobs.VALID_ORDER_ID.name]}
    register_table(
        spark,
        "sales_raw_delta",
        fresh.parsed,
        source=fresh.format,
        properties=rule_properties(parse_rule),
        schema=ORDER_SCHEMA,
    )
    register_table(
        spark,
        "sales_transformed_mv",
        wide_path,
        source=fresh.format,
        properties=rule_properties(wide_rule),
        schema=wide_schema(DEFAULT_MENU),
    )
    return fresh, wide_path, counts


def full_refresh_order_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treat order_feed as the complete raw table and rebuild the parsed and
    wide tables from it; return the rebuilt wide table."""
    tables = OrderTables(
        new_run_dir(spark, "full_refresh_order_tables"), raw_path=table_path(tables_dir, ORDER_FEED)
    )
    fresh, wide_path, _ = full_refresh(spark, tables)
    return fresh.read_wide(spark, wide_path)


def stream_wide_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widen parsed orders (order_history read as a stream) as they arrive,
    appending to the wide table; return the table."""
    tables = OrderTables(new_run_dir(spark, "stream_wide_orders"))
    parsed = jobs.read_table_stream(spark, table_path(tables_dir, ORDER_HISTORY), ORDER_SCHEMA)
    jobs.await_all([jobs.append_wide(parsed, tables, DEFAULT_MENU)])
    counts = jobs.rule_totals(read_table(spark, tables_dir, ORDER_HISTORY), tables.read_wide(spark))
    properties = rule_properties({VALID_ORDER_ID.name: counts})
    register_table(
        spark,
        "sales_transformed_mv",
        tables.wide,
        database=job_database("stream_wide_orders"),
        properties=properties,
        schema=wide_schema(DEFAULT_MENU),
    )
    return tables.read_wide(spark)


def _live(spark: SparkSession, tables_dir: str, job: str, build) -> DataFrame:
    root = new_run_dir(spark, job)
    name = f"{job}_{uuid.uuid4().hex[:8]}"
    records = feed_stream(spark, tables_dir)
    query = live.start_live_metric(build(records), name, f"{root}/checkpoints/{job}")
    jobs.await_all([query])
    return live.read_live(spark, name)


def _wide_stream(records: DataFrame, fields: list[str]) -> DataFrame:
    """Wide rows of a record stream, parsing only the order ``fields`` a
    metric reads. Without ``items`` no item column is needed, and the
    columns wide rows pass through unchanged are read straight from the
    parsed rows that the wide table's rule keeps."""
    parsed = parsing.parse_order_records(records, fields=fields)
    if "items" in fields:
        return wide_orders(parsed, DEFAULT_MENU)
    return expect_or_drop(parsed, [VALID_ORDER_ID])


def stream_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live revenue and order count over the topic records read so far."""
    return _live(
        spark,
        tables_dir,
        "stream_total_revenue",
        lambda r: live.live_total_revenue(_wide_stream(r, ["amount"])),
    )


def stream_payment_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders and revenue per payment mode."""
    return _live(
        spark,
        tables_dir,
        "stream_payment_split",
        lambda r: live.live_payment_split(_wide_stream(r, ["payment_mode", "amount"])),
    )


def stream_popular_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live quantity sold per menu item, best sellers first."""
    result = _live(
        spark,
        tables_dir,
        "stream_popular_items",
        lambda r: live.live_item_sales(_wide_stream(r, ["items", "timestamp"])),
    )
    return result.orderBy(F.desc("quantity"), F.asc("item"))


def stream_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders and revenue per hour of the orders' own clock (UTC)."""
    return _live(
        spark,
        tables_dir,
        "stream_hourly_sales",
        lambda r: live.live_hourly_sales(_wide_stream(r, ["amount", "timestamp"])),
    )


def stream_valid_json_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running kept and dropped counts of rule valid_json_parse."""
    return _live(spark, tables_dir, "stream_valid_json_rule_counts", live.live_rule_counts)


def update_order_tables(spark: SparkSession, tables_dir: str, root: str | None = None, broker: KafkaTopic | None = None) -> DataFrame:
    """Bring the raw, parsed and wide tables kept under ``root`` up to date with the
    topic, continuing where the last run stopped; return the record of all runs.

    Records come from ``broker`` if given, and from order_feed otherwise. Without
    ``root`` the tables are new and belong to this run alone.
    """
    records = broker.records(spark) if broker else feed_stream(spark, tables_dir)
    database = DATABASE if root else job_database("update_order_tables")
    tables = lasting.bring_up_to_date(spark, records, root or new_run_dir(spark, "update_order_tables"), database=database)
    return lasting.read_runs(spark, tables.root)


def hourly_sales_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue of each hour whose totals can no longer change, written
    once; orders that arrive over 72 hours late go to a table of their own."""
    root = new_run_dir(spark, "hourly_sales_closed")
    jobs.await_all(closed_hours.append_closed_hours(feed_stream(spark, tables_dir), root))
    hours = closed_hours.read_closed_hours(spark, root)
    register_table(spark, "sales_hours_closed", f"{root}/hours", schema=hours.schema)
    return hours


def replay_quarantined_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that parsing drops only because of how their id was sent, such as in
    quotes or under a name in capitals, recovered into the parsed table."""
    tables = OrderTables(new_run_dir(spark, "replay_quarantined_orders"))
    jobs.await_all(replay.append_recovered(feed_stream(spark, tables_dir), tables))
    replay.register_recovered(spark, tables, job_database("replay_quarantined_orders"))
    return tables.read(spark, tables.recovered, RECOVERED_SCHEMA)

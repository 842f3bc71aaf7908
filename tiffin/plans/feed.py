"""Batch jobs over ``order_feed``, the topic records as landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.menu import DEFAULT_MENU
from tiffin.operators import audits, metrics
from tiffin.operators import parse as parsing
from tiffin.operators.quality import VALID_JSON_PARSE, rule_counts
from tiffin.operators import widen as widening
from tiffin.operators.widen import item_quantities_long, widen_orders
from tiffin.schemas import RAW_SCHEMA
from tiffin.sources.tables import (
    ORDER_FEED,
    OrderTables,
    new_run_dir,
    read_table,
    register_table,
    shared_root,
)


__all__ = [
    "verify_latest_orders",
    "decode_payloads",
    "parse_payloads",
    "valid_json_rule_counts",
    "quarantine_invalid_records",
    "order_item_quantities",
    "format_order_times",
    "off_menu_items",
    "order_id_collisions",
    "repeated_deliveries",
    "approx_distinct_order_ids",
    "late_arrivals",
    "quarantine_reasons",
    "lost_topic_records",
    "wide_orders_once",
]

# The restaurant's local time zone.
LOCAL_ZONE = "Asia/Kolkata"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_feed, parsed where it is read."""
    return read_table(spark, tables_dir, ORDER_FEED)


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's message bytes as UTF-8 text, for inspection."""
    return parsing.decode_payloads(feed(spark, tables_dir))


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record parsed, failures kept, with a valid flag: what validation drops."""
    return parsing.parse_payloads(feed(spark, tables_dir))


def valid_json_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the valid_json_parse rule keeps and drops."""
    return rule_counts(parsing.order_ids(feed(spark, tables_dir)), VALID_JSON_PARSE)


def quarantine_invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records parsing drops, unchanged, to their own table; return it."""
    tables = OrderTables(new_run_dir(spark, "quarantine_invalid_records"))
    parsing.invalid_records(feed(spark, tables_dir)).write.parquet(tables.quarantine)
    register_table(spark, "sales_quarantine", tables.quarantine, schema=RAW_SCHEMA)
    return tables.read_quarantine(spark)


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the parsing stage drops, counted by why: null or empty value,
    bytes that are not UTF-8, text that is not one JSON value, JSON that is
    not an object, or an order id that is missing, null, quoted, fractional,
    out of range or of another type."""
    return audits.drop_reason_counts(feed(spark, tables_dir))


def kept_records(
    spark: SparkSession, tables_dir: str, keep: list[str], fields: list[str] | None = None
) -> DataFrame:
    """Parsed orders of the records rule valid_json_parse keeps, with ``keep``
    raw columns and the order ``fields`` the job reads."""
    return parsing.parse_order_records(feed(spark, tables_dir), keep=keep, fields=fields)


def order_item_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept record and menu item, the item's quantity total, in long form."""
    kept = kept_records(spark, tables_dir, ["partition", "offset"], ["items"])
    return item_quantities_long(kept, DEFAULT_MENU, keep=["partition", "offset"])


def format_order_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept order's own time as text in UTC and in local time."""
    kept = kept_records(spark, tables_dir, ["partition", "offset"], ["timestamp"])
    return audits.format_order_times(kept, LOCAL_ZONE, keep=["partition", "offset"])


def off_menu_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item names in kept orders that match no menu item exactly."""
    return audits.off_menu_items(kept_records(spark, tables_dir, [], ["items"]))


def order_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids shared by different message bodies."""
    return audits.order_id_collisions(kept_records(spark, tables_dir, ["value"], ["order_id"]))


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bodies delivered at more than one topic position."""
    kept = kept_records(spark, tables_dir, ["value", "topic", "partition", "offset"], ["order_id"])
    return audits.repeated_deliveries(kept)


def approx_distinct_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records and an estimate of the distinct order ids among them."""
    return audits.approx_distinct_order_ids(kept_records(spark, tables_dir, [], ["order_id"]))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker day, kept records that reached the topic over an hour after
    the order's own time, and the longest such delay."""
    kept = parsing.parse_order_records(
        feed(spark, tables_dir).withColumnRenamed("timestamp", "broker_time"),
        keep=["broker_time"],
        fields=["timestamp"],
    )
    return audits.late_arrivals(kept)


def lost_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, how many records between the first and the last
    landed one are missing: the broker had deleted them before they were read."""
    return audits.lost_records(feed(spark, tables_dir))


def wide_orders_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows with each order message counted once, so that messages
    delivered or landed twice do not inflate sales."""
    return widening.wide_orders_once(kept_records(spark, tables_dir, ["value"]), DEFAULT_MENU)


def feed_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows of every kept record, as the streaming chain would write them."""
    return widening.wide_orders(parsing.parse_order_records(feed(spark, tables_dir)), DEFAULT_MENU)


def verify_latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verification query answered from topic records: every order's
    time, payment mode, amount and two item quantities, newest first."""
    shared_root(spark)  # the sort's input is checkpointed there
    kept = parsing.parse_order_records(
        feed(spark, tables_dir), fields=["payment_mode", "items", "amount", "timestamp"]
    )
    return metrics.latest_orders(widen_orders(kept, DEFAULT_MENU), materialize=True)

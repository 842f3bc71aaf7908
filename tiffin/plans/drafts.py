"""Jobs over the order form's drafts: ``draft_headers`` and ``draft_lines``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tiffin.menu import DEFAULT_MENU
from tiffin.operators import drafts as forms
from tiffin.operators.encode import encode_orders
from tiffin.plans.streams import register_chain_tables
from tiffin.sources.files import FileTopic, read_record_stream
from tiffin.sources.kafka import KafkaTopic
from tiffin.sources.tables import (
    DRAFT_HEADERS,
    DRAFT_LINES,
    OrderTables,
    job_database,
    new_run_dir,
    read_table,
    register_table,
)
from tiffin.streaming.jobs import run_chain


__all__ = [
    "apply_draft_defaults",
    "parse_typed_quantities",
    "check_draft_domains",
    "price_draft_lines",
    "draft_totals",
    "nest_order_items",
    "reject_empty_drafts",
    "reconcile_draft_totals",
    "stamp_orders",
    "reject_reason_counts",
    "assemble_orders",
    "publish_orders",
    "draft_payment_split",
    "drafts_to_wide_orders",
]

# Name of the order topic that accepted drafts are published to.
ORDER_TOPIC = "restaurant-sales"


def headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DRAFT_HEADERS)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DRAFT_LINES)


def apply_draft_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft headers with the form's defaults filled where nothing was chosen."""
    return forms.apply_draft_defaults(headers(spark, tables_dir))


def parse_typed_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each draft line's typed quantity as a whole number, with a bad flag."""
    return forms.parse_typed_quantities(lines(spark, tables_dir))


def check_draft_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per draft, flags for values outside the form's lists and limits."""
    return forms.check_draft_domains(headers(spark, tables_dir), lines(spark, tables_dir))


def price_draft_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu lines of drafts with their menu price."""
    return forms.price_draft_lines(lines(spark, tables_dir))


def draft_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The total the form displays for each draft."""
    return forms.draft_totals(headers(spark, tables_dir), lines(spark, tables_dir))


def nest_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each draft's item list in menu order, with its amount."""
    return forms.nest_order_items(headers(spark, tables_dir), lines(spark, tables_dir))


def reject_empty_drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drafts that would send an empty order."""
    return forms.reject_empty_drafts(headers(spark, tables_dir), lines(spark, tables_dir))


def reconcile_draft_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drafts whose displayed total differs from the amount that would be sent."""
    return forms.reconcile_draft_totals(headers(spark, tables_dir), lines(spark, tables_dir))


def stamp_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each draft's order id and send time, filled where the header lacks them."""
    return forms.stamp_orders(headers(spark, tables_dir))


def assemble_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drafts turned into sendable orders, or rejected with a reason."""
    return forms.assemble_orders(headers(spark, tables_dir), lines(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled drafts per outcome."""
    return forms.reject_reason_counts(assemble_orders(spark, tables_dir))


def draft_payment_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted drafts and revenue per payment mode, before publishing."""
    return forms.draft_payment_split(assemble_orders(spark, tables_dir))


def publish_assembled(
    spark: SparkSession, tables_dir: str, root: str, target: FileTopic | KafkaTopic | None = None
) -> tuple[DataFrame, FileTopic | KafkaTopic]:
    """Assemble drafts and publish the accepted ones as keyless JSON messages.

    Every draft is first written with its outcome to ``<root>/drafts`` and
    registered as ``restaurant_sales.order_drafts``, so rejected drafts are
    reported with their reasons instead of being sent, and the assembly runs
    once. The accepted rows are then encoded from that table and published
    to ``target``: a Kafka topic over mutual TLS, or by default the
    file-backed topic at ``<root>/topic``. Returns the assembled drafts and
    the target.
    """
    drafts_path = os.path.join(root, "drafts")
    target = target or FileTopic(os.path.join(root, "topic"), ORDER_TOPIC)
    assembled = forms.assemble_orders(headers(spark, tables_dir), lines(spark, tables_dir))
    assembled.write.parquet(drafts_path)
    register_table(spark, "order_drafts", drafts_path, schema=assembled.schema)
    assembled = spark.read.parquet(drafts_path)
    target.publish(encode_orders(forms.accepted_orders(assembled)))
    return assembled, target


def publish_orders(spark: SparkSession, tables_dir: str, broker: KafkaTopic | None = None) -> DataFrame:
    """Publish every accepted draft as one message, to ``broker`` if given; return
    the messages sent."""
    assembled, topic = publish_assembled(spark, tables_dir, new_run_dir(spark, "publish_orders"), broker)
    if broker:
        return encode_orders(forms.accepted_orders(assembled))
    return spark.read.parquet(topic.path).select("value")


def drafts_to_wide_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip: assemble and publish drafts, then land, parse, validate and
    widen the published messages; return the wide table."""
    root = new_run_dir(spark, "drafts_to_wide_orders")
    _, topic = publish_assembled(spark, tables_dir, root)
    tables = OrderTables(root)
    run = run_chain(spark, read_record_stream(spark, topic.path), tables, DEFAULT_MENU)
    register_chain_tables(spark, tables, run, job_database("drafts_to_wide_orders"))
    return tables.read_wide(spark, run.wide_path)

"""Order assembly: the order form's rules applied to tables of drafts.

A draft is a header (table, party size, payment mode, optional id and time)
plus one line per item typed into the form. Where the form would refuse to
send, these operators keep the draft and give a reason instead, so one bad
draft never stops a job.

All line-level work is one aggregation keyed by ``draft_id`` that produces
a bounded summary per draft (a few flags, one total, at most one value per
menu item); it is partial per task before the shuffle, so a draft with very
many lines costs no more than any other on the wire. The summary is then
joined to the headers, which are unique per ``draft_id``.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.ids import stable_order_id
from tiffin.functions.typed import parse_typed_quantity
from tiffin.menu import (
    DEFAULT_MENU,
    DEFAULT_PARTY_SIZE,
    DEFAULT_PAYMENT_MODE,
    DEFAULT_TABLE_ID,
    PARTY_SIZE_RANGE,
    PAYMENT_MODES,
    QUANTITY_RANGE,
    TABLE_IDS,
    Menu,
)
from tiffin.schemas import ITEM_SCHEMA

# Rejection reasons, in the order they are checked.
BAD_QUANTITY = "bad_quantity"
BAD_DOMAIN = "bad_domain"
EMPTY_ORDER = "empty_order"
TOTAL_MISMATCH = "total_mismatch"

def apply_draft_defaults(headers: DataFrame) -> DataFrame:
    """Fill only what was never chosen: table T1, one customer, CASH.

    Non-null values are kept exactly, odd case, spaces and out-of-range
    numbers included. ``order_id`` and ``timestamp`` pass through.
    """
    return headers.select(
        "draft_id",
        "order_id",
        F.coalesce(F.col("table_id"), F.lit(DEFAULT_TABLE_ID)).alias("table_id"),
        F.coalesce(F.col("customer_per_order"), F.lit(DEFAULT_PARTY_SIZE)).alias(
            "customer_per_order"
        ),
        F.coalesce(F.col("payment_mode"), F.lit(DEFAULT_PAYMENT_MODE)).alias("payment_mode"),
        "timestamp",
    )


def parse_typed_quantities(lines: DataFrame) -> DataFrame:
    """Per line: draft_id, item, the typed quantity as a whole number, and
    ``bad`` for text that is not a number (see
    :func:`tiffin.functions.typed.parse_typed_quantity`)."""
    typed = parse_typed_quantity(F.col("quantity"))
    return lines.select(
        "draft_id",
        "item",
        typed.getField("quantity").alias("quantity"),
        typed.getField("bad").alias("bad"),
    )


def price_draft_lines(lines: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """Lines naming exactly a menu item, with the item's menu price.

    The menu is a handful of literals, so this is a filter and a CASE
    expression rather than a join.
    """
    typed = parse_typed_quantities(lines)
    return typed.where(menu.contains(F.col("item"))).select(
        "draft_id", "item", "quantity", menu.price(F.col("item")).alias("price")
    )


def stamp_orders(headers: DataFrame, now: int | None = None) -> DataFrame:
    """draft_id, order_id and timestamp, filling what the header lacks.

    A missing id becomes a six-digit id derived from ``draft_id``; a missing
    time becomes ``now`` (epoch seconds, default: when the plan is built),
    the same for every row of a run.
    """
    now = int(time.time()) if now is None else int(now)
    return headers.select("draft_id", *_stamps(now))


def _stamps(now: int) -> list[Column]:
    return [
        F.coalesce(F.col("order_id"), stable_order_id(F.col("draft_id"))).alias("order_id"),
        F.coalesce(F.col("timestamp"), F.lit(now).cast("bigint")).alias("timestamp"),
    ]


def _line_aggregates(menu: Menu, is_line: Column) -> list[Column]:
    """Per-draft aggregates over typed line rows (rows where ``is_line``)."""
    q_low, q_high = QUANTITY_RANGE
    quantity = F.col("quantity")
    bad = F.col("bad")
    numeric_menu_line = is_line & (~bad) & menu.contains(F.col("item"))
    aggs = [
        F.bool_or(F.when(is_line, bad)).alias("any_bad"),
        F.bool_or(F.when(is_line, ~F.coalesce(menu.contains(F.col("item")), F.lit(False)))).alias(
            "any_off_menu"
        ),
        F.bool_or(F.when(is_line, (~bad) & ~F.coalesce(menu.contains(F.col("item")), F.lit(False)))).alias(
            "any_counted_off_menu"
        ),
        F.bool_or(F.when(is_line, (~bad) & ((quantity < q_low) | (quantity > q_high)))).alias(
            "any_quantity_out_of_range"
        ),
    ]
    for pos, item in enumerate(menu):
        is_item = F.col("item") == F.lit(item.name)
        aggs.append(F.max(F.when(numeric_menu_line & is_item, quantity)).alias(f"__all_{pos}"))
    return aggs


def _summary_columns(menu: Menu) -> list[Column]:
    """draft_total, items and amount from the per-item ``__all_<pos>`` values."""
    kept_qty = [F.when(F.col(f"__all_{p}") > 0, F.col(f"__all_{p}")) for p in range(len(menu))]
    zero = F.lit(0).cast("bigint")
    draft_total: Column = zero
    amount: Column = zero
    for pos, item in enumerate(menu):
        draft_total = draft_total + F.coalesce(F.col(f"__all_{pos}").cast("bigint") * F.lit(item.price), zero)
        amount = amount + F.coalesce(kept_qty[pos].cast("bigint") * F.lit(item.price), zero)
    elements = F.array(
        *[
            F.struct(
                F.lit(item.name).alias("name"),
                kept_qty[pos].alias("quantity"),
                F.lit(item.price).alias("price"),
            )
            for pos, item in enumerate(menu)
        ]
    )
    items = F.filter(elements, lambda e: e.getField("quantity").isNotNull())
    has_items = F.size(items) > 0
    return [
        "any_bad",
        "any_off_menu",
        "any_counted_off_menu",
        "any_quantity_out_of_range",
        draft_total.alias("draft_total"),
        F.when(has_items, items).cast(T.ArrayType(ITEM_SCHEMA)).alias("items"),
        F.when(has_items, amount).alias("amount"),
    ]


def summarize_draft_lines(lines: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """One row per draft_id that has lines.

    Columns: ``any_bad`` (a quantity is not a number), ``any_off_menu`` (an
    item is not exactly on the menu), ``any_quantity_out_of_range`` (a
    numeric quantity outside the form's range), ``draft_total`` (what the
    form displays: quantity × menu price over numeric menu lines, zero and
    negative included, null as 0), ``items`` (lines above 0 as name,
    quantity, price in menu order; null when none) and ``amount`` (their sum).

    Lines repeated for the same (draft, item) are copies, so each menu item
    contributes one value (the maximum) rather than a sum of copies.
    """
    typed = parse_typed_quantities(lines)
    summary = typed.groupBy("draft_id").agg(*_line_aggregates(menu, F.lit(True)))
    return summary.select("draft_id", *_summary_columns(menu))


def _headers_with_summary(headers: DataFrame, lines: DataFrame, menu: Menu) -> DataFrame:
    """Each header, after defaults, with its line summary (null when the
    draft has no lines). Headers are unique per draft, so the join matches
    at most one summary row per header and cannot fan out."""
    return apply_draft_defaults(headers).join(summarize_draft_lines(lines, menu), "draft_id", "left")


def draft_totals(headers: DataFrame, lines: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """Per header: the total the form displays over all its lines (0 when none)."""
    return _headers_with_summary(headers, lines, menu).select(
        "draft_id",
        F.coalesce(F.col("draft_total"), F.lit(0)).try_cast("int").alias("draft_total"),
    )


def nest_order_items(headers: DataFrame, lines: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """Per header: the message's item list (lines above 0, menu order) and amount."""
    return _headers_with_summary(headers, lines, menu).select(
        "draft_id", "items", F.col("amount").try_cast("int").alias("amount")
    )


def reject_empty_drafts(headers: DataFrame, lines: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """Drafts with no menu line above 0: the form would send an empty order."""
    non_empty = summarize_draft_lines(lines, menu).where(F.col("items").isNotNull())
    return headers.select("draft_id").join(non_empty.select("draft_id"), "draft_id", "left_anti")


def reconcile_draft_totals(
    headers: DataFrame, lines: DataFrame, menu: Menu = DEFAULT_MENU
) -> DataFrame:
    """Drafts with items whose amount differs from the displayed total."""
    return (
        _headers_with_summary(headers, lines, menu)
        .where(F.col("items").isNotNull() & (F.col("amount") != F.col("draft_total")))
        .select(
            "draft_id",
            F.col("amount").try_cast("int").alias("amount"),
            F.col("draft_total").try_cast("int").alias("draft_total"),
        )
    )


def check_draft_domains(headers: DataFrame, lines: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """Per header, never-null flags for values outside the form's closed
    lists (exact comparison) and its soft numeric limits. Lines whose quantity
    is no number set none of them."""
    low, high = PARTY_SIZE_RANGE
    joined = _headers_with_summary(headers, lines, menu)
    return joined.select(
        "draft_id",
        (~F.col("table_id").isin(TABLE_IDS)).alias("bad_table"),
        (~F.col("payment_mode").isin(PAYMENT_MODES)).alias("bad_payment"),
        F.coalesce(F.col("any_counted_off_menu"), F.lit(False)).alias("bad_item"),
        (~F.col("customer_per_order").between(low, high)).alias("party_out_of_range"),
        F.coalesce(F.col("any_quantity_out_of_range"), F.lit(False)).alias("quantity_out_of_range"),
    )


def assemble_orders(
    headers: DataFrame, lines: DataFrame, menu: Menu = DEFAULT_MENU, now: int | None = None
) -> DataFrame:
    """Turn drafts into sendable orders, one row per header.

    ``reject_reason`` is the first that applies: bad_quantity, bad_domain,
    empty_order, total_mismatch; null means accepted. Accepted rows carry
    the stamped order_id and timestamp, the items and the amount; rejected
    rows have those four null. ``out_of_range`` flags soft-limit breaches.
    """
    now = int(time.time()) if now is None else int(now)
    low, high = PARTY_SIZE_RANGE
    joined = _headers_with_summary(headers, lines, menu)
    bad_quantity = F.coalesce(F.col("any_bad"), F.lit(False))
    bad_domain = (
        ~F.col("table_id").isin(TABLE_IDS)
        | ~F.col("payment_mode").isin(PAYMENT_MODES)
        | F.coalesce(F.col("any_off_menu"), F.lit(False))
    )
    empty = F.col("items").isNull()
    # A message's amount is an int; an order beyond that cannot be sent as its total says.
    mismatch = (F.col("amount") != F.col("draft_total")) | F.col("amount").try_cast("int").isNull()
    reason = (
        F.when(bad_quantity, F.lit(BAD_QUANTITY))
        .when(bad_domain, F.lit(BAD_DOMAIN))
        .when(empty, F.lit(EMPTY_ORDER))
        .when(mismatch, F.lit(TOTAL_MISMATCH))
    )
    order_id, timestamp = _stamps(now)
    with_reason = joined.withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()
    return with_reason.select(
        "draft_id",
        F.when(accepted, order_id).alias("order_id"),
        "table_id",
        "customer_per_order",
        "payment_mode",
        F.when(accepted, F.col("items")).alias("items"),
        F.when(accepted, F.col("amount").try_cast("int")).alias("amount"),
        F.when(accepted, timestamp).alias("timestamp"),
        (
            ~F.col("customer_per_order").between(low, high)
            | F.coalesce(F.col("any_quantity_out_of_range"), F.lit(False))
        ).alias("out_of_range"),
        "reject_reason",
    )


def accepted_orders(assembled: DataFrame) -> DataFrame:
    """The seven message fields of accepted drafts."""
    return assembled.where(F.col("reject_reason").isNull()).select(
        "order_id", "table_id", "customer_per_order", "payment_mode", "items", "amount", "timestamp"
    )


def reject_reason_counts(assembled: DataFrame) -> DataFrame:
    """Drafts per outcome; a null reason stands for accepted drafts."""
    return assembled.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("drafts"))


def draft_payment_split(assembled: DataFrame) -> DataFrame:
    """Accepted drafts and their revenue per payment mode, before publishing."""
    return (
        assembled.where(F.col("reject_reason").isNull())
        .groupBy("payment_mode")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("amount").cast("bigint")).alias("revenue"),
        )
    )

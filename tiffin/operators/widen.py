"""The wide table: one flat row per parsed order, one quantity and one
price column per menu item.

Widening stays within the row: no explode, group or pivot on ``order_id``,
which is not a key, so colliding ids never merge and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tiffin.functions.items import item_quantity_totals
from tiffin.functions.payload import body_digest
from tiffin.functions.times import format_epoch
from tiffin.menu import DEFAULT_MENU, Menu
from tiffin.operators.quality import VALID_ORDER_ID, expect_or_drop

_TOTALS = "__item_totals"


def widen_orders(
    parsed: DataFrame,
    menu: Menu = DEFAULT_MENU,
    zone: str = "UTC",
    keep: list[str] | None = None,
) -> DataFrame:
    """Flatten parsed orders into the wide columns, one row out per row in.

    ``<Item>_Q`` is the item's quantity total (see
    :func:`tiffin.functions.items.item_quantity_totals`), ``<Item>_P`` the
    item's current menu price (the order's own prices are never used),
    ``amount`` passes through unchecked and ``timestamp_standard`` is the
    order's epoch seconds as text in ``zone``. ``keep`` names extra input
    columns to carry in front. Pass-through columns missing from the input
    (parsed with only some fields) are left out of the result.
    """
    keep = keep or []
    passed = [c for c in ["order_id", "table_id", "customer_per_order", "payment_mode"] if c in parsed.columns]
    tail = [c for c in ["amount"] if c in parsed.columns]
    # The fold is computed once into a struct column; the next projection
    # only reads its fields, so the array is scanned once per row.
    with_totals = parsed.select(
        *keep,
        *passed,
        item_quantity_totals(F.col("items"), menu).alias(_TOTALS),
        *tail,
        "timestamp",
    )
    per_item = []
    for item in menu:
        per_item.append(
            F.coalesce(F.col(_TOTALS).getField(item.quantity_column), F.lit(0)).alias(
                item.quantity_column
            )
        )
        per_item.append(F.lit(item.price).alias(item.price_column))
    return with_totals.select(
        *keep,
        *passed,
        *per_item,
        *tail,
        format_epoch(F.col("timestamp"), zone).alias("timestamp_standard"),
    )


def wide_orders(
    parsed: DataFrame,
    menu: Menu = DEFAULT_MENU,
    observation: Observation | str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """The wide table's rows: rule valid_order_id, then :func:`widen_orders`."""
    return widen_orders(expect_or_drop(parsed, [VALID_ORDER_ID], observation), menu, zone)


def wide_orders_once(kept: DataFrame, menu: Menu = DEFAULT_MENU, zone: str = "UTC") -> DataFrame:
    """One wide row per distinct message body, however often the topic or the
    raw table holds it.

    ``kept`` has the parsed order fields and the raw ``value``. Orders with
    the same id, or even the same wide row, stay apart if their bodies differ.
    Copies collapse in the tasks that read them, before anything is shuffled.
    """
    orders = kept.withColumn("__body", body_digest(F.col("value")))
    return widen_orders(orders, menu, zone, keep=["__body"]).distinct().drop("__body")


def item_quantities_long(
    parsed: DataFrame, menu: Menu = DEFAULT_MENU, keep: list[str] | None = None
) -> DataFrame:
    """Per row and menu item, the item's quantity total, in long form:
    ``keep`` columns, ``item`` (the menu name) and ``quantity``.

    Ten rows per input row, produced by a generator within the row.
    """
    keep = keep or []
    totals = parsed.select(*keep, item_quantity_totals(F.col("items"), menu).alias(_TOTALS))
    pairs = F.array(
        *[
            F.struct(
                F.lit(item.name).alias("item"),
                F.coalesce(F.col(_TOTALS).getField(item.quantity_column), F.lit(0)).alias(
                    "quantity"
                ),
            )
            for item in menu
        ]
    )
    return totals.select(*keep, F.inline(pairs))

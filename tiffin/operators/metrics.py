"""Dashboard metrics over the wide table.

Each takes a batch or streaming DataFrame of wide rows. Aggregations are
partial per partition before any shuffle, so a hot group (a payment mode
holding most orders) costs one row per task on the wire.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import format_epoch_hour
from tiffin.menu import DEFAULT_MENU, Menu


def total_revenue(wide: DataFrame) -> DataFrame:
    """One row: revenue (sum of ``amount``, nulls ignored) and orders (rows).

    Revenue comes from the amount as sent, never from the item columns.
    """
    return wide.agg(
        F.sum(F.col("amount").cast("bigint")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def item_sales(wide: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """One row per menu item, unordered: item (menu name) and quantity
    (sum of its ``_Q`` column; 0 when there are no rows)."""
    sums = wide.agg(
        *[
            F.coalesce(F.sum(F.col(i.quantity_column).cast("bigint")), F.lit(0)).alias(
                i.quantity_column
            )
            for i in menu
        ]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(i.name).alias("item"), F.col(i.quantity_column).alias("quantity"))
            for i in menu
        ]
    )
    return sums.select(F.inline(pairs))


def popular_items(wide: DataFrame, menu: Menu = DEFAULT_MENU, k: int | None = None) -> DataFrame:
    """Best sellers first: quantity descending, then item ascending.

    With ``k``, only the first ``k`` rows (the top-k report); ties at the
    cut are broken by item name, so the kept rows are well defined.
    """
    ranked = item_sales(wide, menu).orderBy(F.desc("quantity"), F.asc("item"))
    return ranked.limit(k) if k is not None else ranked


def top_items(wide: DataFrame, k: int, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """The ``k`` best-selling menu items."""
    if k < 0:
        raise ValueError("k must not be negative")
    return popular_items(wide, menu, k)


def item_pairs(wide: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """One row per pair of menu items, ``item_a`` before ``item_b``: orders
    that hold both, and ``lift``, how many times more often than if the two
    were ordered independently (null when no order holds one of them).

    All counts come from one pass that sends one row per task; no order is
    turned into pairs.
    """
    items = sorted(menu, key=lambda i: i.name)
    pairs = list(itertools.combinations(range(len(items)), 2))
    held = [F.col(i.quantity_column) > 0 for i in items]
    counts = wide.agg(
        F.count(F.lit(1)).alias("all"),
        *[F.count_if(held[a]).alias(f"n{a}") for a in range(len(items))],
        *[F.count_if(held[a] & held[b]).alias(f"n{a}_{b}") for a, b in pairs],
    )

    def pair(a: int, b: int) -> Column:
        both = F.col(f"n{a}_{b}")
        alone = F.col(f"n{a}").cast("double") * F.col(f"n{b}")
        return F.struct(
            F.lit(items[a].name).alias("item_a"),
            F.lit(items[b].name).alias("item_b"),
            both.alias("orders"),
            F.try_divide(both.cast("double") * F.col("all"), alone).alias("lift"),
        )

    return counts.select(F.inline(F.array(*[pair(a, b) for a, b in pairs])))


def payment_split(wide: DataFrame) -> DataFrame:
    """Orders and revenue per payment mode, compared exactly (null is a group)."""
    return wide.groupBy("payment_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("amount").cast("bigint")).alias("revenue"),
    )


def latest_orders(
    wide: DataFrame,
    item_columns: tuple[str, ...] = ("Masala_Dosa_Q", "Coffee_Q"),
    materialize: bool = False,
) -> DataFrame:
    """Time, payment mode, amount and two item quantities of every order,
    newest first by ``timestamp_standard`` compared as text, nulls last.

    Rows with equal times are ordered by the other columns (ascending,
    nulls first), so the order is fully determined by the values shown. A
    hidden row id ends the sort key, so that a time shared by very many
    identical rows (nulls, or one busy second) is still spread across range
    partitions instead of landing in one task.

    A global sort reads its input twice: once to sample range boundaries,
    once to shuffle. With ``materialize`` the few sorted columns are first
    checkpointed to the session's checkpoint folder, so expensive upstream
    work (parsing messages) runs once instead of twice.
    """
    selected = wide.select(
        "timestamp_standard",
        "payment_mode",
        "amount",
        *item_columns,
        F.monotonically_increasing_id().alias("__tie"),
    )
    if materialize:
        selected = selected.checkpoint(eager=True)
    order = [F.desc_nulls_last("timestamp_standard")]
    order += [F.asc_nulls_first(c) for c in ["payment_mode", "amount", *item_columns]]
    return selected.orderBy(*order, F.asc("__tie")).drop("__tie")


def hourly_sales(parsed: DataFrame, zone: str = "UTC") -> DataFrame:
    """Orders and revenue per hour of the order's own clock (``hour`` as
    ``yyyy-MM-dd HH:00:00`` in ``zone``; null times form their own group).

    Takes parsed orders, since the wide table keeps only the rendered time.
    """
    hour = format_epoch_hour(F.col("timestamp"), zone)
    return parsed.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("amount").cast("bigint")).alias("revenue"),
    )


def table_split(wide: DataFrame) -> DataFrame:
    """Orders, revenue and guests (sum of party sizes) per dining table,
    compared exactly; null is its own group."""
    return wide.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("amount").cast("bigint")).alias("revenue"),
        F.sum(F.col("customer_per_order").cast("bigint")).alias("guests"),
    )

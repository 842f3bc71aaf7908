"""Per-item quantity totals over an order's nested item list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.menu import DEFAULT_MENU, Menu


def item_quantity_totals(items: Column, menu: Menu = DEFAULT_MENU) -> Column:
    """A struct with one int field per menu item (named by its ``_Q`` column):
    the sum of ``quantity`` over the elements whose ``name`` equals the item.

    One fold over the array computes all items at once. Rules:

    * names compare exactly (case, spaces and script count); other names
      and null elements add nothing;
    * repeated items add up and negative quantities count;
    * a matching element with a null quantity makes that item's total 0;
    * an empty or null array gives 0 for every item;
    * the sum is 32-bit, so an overflow fails the query under ANSI mode.
    """
    zero = F.struct(*[F.lit(0).alias(i.quantity_column) for i in menu])

    def step(acc: Column, element: Column) -> Column:
        name = element.getField("name")
        quantity = element.getField("quantity")
        return F.struct(
            *[
                (
                    acc.getField(i.quantity_column)
                    + F.when(name == F.lit(i.name), quantity).otherwise(F.lit(0))
                ).alias(i.quantity_column)
                for i in menu
            ]
        )

    return F.aggregate(items, zero, step)

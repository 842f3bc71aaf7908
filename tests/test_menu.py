"""Menus are parameters: the wide columns, prices and item lists follow them."""

import pytest

from tiffin.menu import DEFAULT_MENU, Menu
from tiffin.operators.drafts import assemble_orders
from tiffin.operators.metrics import popular_items
from tiffin.operators.widen import wide_orders
from tiffin.schemas import DRAFT_HEADER_SCHEMA, DRAFT_LINE_SCHEMA, ORDER_SCHEMA, wide_columns

# A menu made up for the test.
SMALL_MENU = Menu([("Vada Pav", 30), ("Chai", 12), ("Filter Coffee", 20)])


def test_columns_follow_the_menu(spark):
    orders = spark.createDataFrame(
        [(1, "T1", 2, "UPI", [("Chai", 2, 10), ("Filter Coffee", 1, 20), ("Tea", 5, 10)], 44, 1700000000)],
        ORDER_SCHEMA,
    )
    wide = wide_orders(orders, SMALL_MENU)
    assert wide.columns == wide_columns(SMALL_MENU)
    [row] = wide.collect()
    assert (row["Vada_Pav_Q"], row["Chai_Q"], row["Chai_P"], row["Filter_Coffee_Q"]) == (0, 2, 12, 1)
    sales = [tuple(r) for r in popular_items(wide, SMALL_MENU).collect()]
    assert sales == [("Chai", 2), ("Filter Coffee", 1), ("Vada Pav", 0)]


def test_assembly_uses_the_menu_order_and_prices(spark):
    headers = spark.createDataFrame([(1, None, "T2", 1, "CARD", None)], DRAFT_HEADER_SCHEMA)
    lines = spark.createDataFrame(
        [(1, "Filter Coffee", "1"), (1, "Vada Pav", "2"), (1, "Chai", "0")], DRAFT_LINE_SCHEMA
    )
    [row] = assemble_orders(headers, lines, SMALL_MENU, now=0).collect()
    assert row["reject_reason"] is None
    assert [(i["name"], i["quantity"], i["price"]) for i in row["items"]] == [
        ("Vada Pav", 2, 30),
        ("Filter Coffee", 1, 20),
    ]
    assert row["amount"] == 80
    # an item of the default menu is off this menu
    lines2 = lines.union(spark.createDataFrame([(1, "Tea", "1")], DRAFT_LINE_SCHEMA))
    [row2] = assemble_orders(headers, lines2, SMALL_MENU, now=0).collect()
    assert row2["reject_reason"] == "bad_domain"


@pytest.mark.parametrize(
    "items",
    [
        [],
        [("Tea", 10), ("Tea", 12)],
        [("Cold Drink", 20), ("Cold_Drink", 20)],
        [("a.b", 1)],
        [("Big", 2**31)],
    ],
)
def test_invalid_menus_are_rejected(items):
    with pytest.raises(ValueError):
        Menu(items)


def test_repricing_keeps_names_and_order():
    repriced = DEFAULT_MENU.with_prices({"Tea": 12, "Coffee": 18})
    assert repriced.names == DEFAULT_MENU.names
    assert [i.price for i in repriced][6:8] == [12, 18]
    with pytest.raises(KeyError):
        DEFAULT_MENU.with_prices({"Pizza": 100})

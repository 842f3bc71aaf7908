"""The menu: an ordered list of (item, unit price) pairs.

Every per-item column of the wide table is generated from a menu when the
plan is built, never from the data, so the output schema is fixed for a
given menu. The menu is a parameter everywhere; ``DEFAULT_MENU`` is the
restaurant's current card.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MenuItem:
    name: str
    price: int

    @property
    def column_base(self) -> str:
        """Column stem: the item name with spaces turned into underscores."""
        return self.name.replace(" ", "_")

    @property
    def quantity_column(self) -> str:
        return f"{self.column_base}_Q"

    @property
    def price_column(self) -> str:
        return f"{self.column_base}_P"


class Menu:
    """An ordered, validated menu.

    Item order is significant: it fixes the wide table's column order and
    the order of items inside an order message.
    """

    def __init__(self, items: list[tuple[str, int]] | list[MenuItem]):
        parsed = [i if isinstance(i, MenuItem) else MenuItem(str(i[0]), int(i[1])) for i in items]
        if not parsed:
            raise ValueError("a menu needs at least one item")
        names = [i.name for i in parsed]
        if len(set(names)) != len(names):
            raise ValueError(f"duplicate menu item names: {names}")
        stems = [i.column_base.lower() for i in parsed]
        if len(set(stems)) != len(stems):
            raise ValueError(
                "menu items map to colliding column names (spaces become underscores, "
                f"and Spark resolves columns case-insensitively): {names}"
            )
        for i in parsed:
            if not re.fullmatch(r"[^`.]+", i.column_base):
                raise ValueError(f"menu item name cannot become a column name: {i.name!r}")
            if not -(2**31) <= i.price < 2**31:
                raise ValueError(f"price of {i.name!r} is outside the int range")
        self.items: tuple[MenuItem, ...] = tuple(parsed)

    def __iter__(self):
        return iter(self.items)

    def __len__(self) -> int:
        return len(self.items)

    def __repr__(self) -> str:
        return f"Menu({[(i.name, i.price) for i in self.items]})"

    @property
    def names(self) -> list[str]:
        return [i.name for i in self.items]

    def with_prices(self, changes: dict[str, int]) -> "Menu":
        """A copy of this menu with some prices changed; order and names stay."""
        unknown = set(changes) - set(self.names)
        if unknown:
            raise KeyError(f"not on the menu: {sorted(unknown)}")
        return Menu([(i.name, changes.get(i.name, i.price)) for i in self.items])

    # Column expressions over the menu. They are literals, so Catalyst folds
    # them and nothing is joined or broadcast at run time.

    def contains(self, name: Column) -> Column:
        """True when ``name`` is exactly a menu item (case, spaces and script count)."""
        return name.isin(self.names)

    def price(self, name: Column) -> Column:
        """Menu price of ``name``; null when it is not on the menu."""
        expr = F.lit(None).cast("int")
        for item in reversed(self.items):
            expr = F.when(name == F.lit(item.name), F.lit(item.price)).otherwise(expr)
        return expr


# The restaurant's menu, in card order: item name and unit price in whole rupees.
DEFAULT_MENU = Menu(
    [
        ("Masala Dosa", 70),
        ("Idli", 40),
        ("Idli Vada", 70),
        ("Poori", 50),
        ("Chapati", 50),
        ("Plain Dosa", 50),
        ("Tea", 10),
        ("Coffee", 15),
        ("Cold Drink", 20),
        ("Lassi", 25),
    ]
)

# The order form's closed lists: dining tables T1 to T10 and the three payment modes.
TABLE_IDS = ["T1", "T2", "T3", "T4", "T5", "T6", "T7", "T8", "T9", "T10"]
PAYMENT_MODES = ["CASH", "CARD", "UPI"]

# The order form's defaults for a field that was never chosen.
DEFAULT_TABLE_ID = "T1"
DEFAULT_PARTY_SIZE = 1
DEFAULT_PAYMENT_MODE = "CASH"

# The order form's soft numeric limits (spin box ranges).
PARTY_SIZE_RANGE = (1, 10)
QUANTITY_RANGE = (0, 50)

# Order ids are random six-digit numbers.
ORDER_ID_RANGE = (100000, 999999)

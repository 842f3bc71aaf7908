"""Menu prices over time: what each item cost when an order was placed.

The price list is a table of changes (``item``, ``price``, ``valid_from`` in epoch
seconds); a price holds until the item's next change. Matching every order with
the latest change before it would compare each order with the whole list. Instead,
the changes are laid out by day, a row with everything that held on it, so that an
order finds its prices by one equal key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.menu import DEFAULT_MENU, Menu
from tiffin.schemas import wide_columns

_DAY = 24 * 3600
# Days exist from year 1 to year 9999; times beyond count towards the first or last.
_FIRST_SECOND, _LAST_SECOND = -62135596800, 253402300799


def _day(seconds: Column) -> Column:
    within = F.greatest(F.least(seconds, F.lit(_LAST_SECOND)), F.lit(_FIRST_SECOND))  # these skip nulls
    return F.when(seconds.isNotNull(), F.floor(within / _DAY))


def price_calendar(history: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """A row per ``day`` (since 1970) from the first price change to the last, with
    a column per menu item (named like its price in the wide table): the changes
    that held at some time of the day, as (valid_from, price).

    Copied rows change nothing, and items that are not on the menu are left out.
    """
    changes = history.where(menu.contains(F.col("item"))).select("item", "price", "valid_from").distinct()
    last_day = changes.agg(_day(F.max("valid_from"))).first()[0]
    until = F.lead("valid_from").over(Window.partitionBy("item").orderBy("valid_from"))
    days = F.sequence(_day(F.col("valid_from")), F.coalesce(_day(F.col("until") - 1), F.lit(last_day).cast("long")))
    held = F.struct("valid_from", "price")
    return (
        changes.withColumn("until", until)
        .withColumn("day", F.explode(days))
        .groupBy("day")
        .agg(*[F.collect_list(F.when(F.col("item") == item.name, held)).alias(item.price_column) for item in menu])
    )


def at_sale_price(wide: DataFrame, calendar: DataFrame, placed_at: str, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """``wide`` rows with each price column set to what the item cost at
    ``placed_at``, a column of epoch seconds that the result leaves out.

    A price is null without a time, and before the item's first price. The last
    prices hold for ever. No row is lost or doubled: the calendar has one row a day.
    """
    last_day = calendar.agg(F.max("day")).first()[0]
    day = F.least(_day(F.col(placed_at)), F.lit(last_day).cast("long"))
    dated = wide.withColumn("__day", F.when(F.col(placed_at).isNotNull(), day)).alias("wide")  # least() skips nulls
    joined = dated.join(calendar.alias("calendar"), F.col("__day") == F.col("calendar.day"), "left")
    prices = {item.price_column for item in menu}

    def latest(column: str) -> Column:
        before = F.filter(F.col(f"calendar.{column}"), lambda change: change["valid_from"] <= F.col(placed_at))
        return F.array_max(before)["price"].alias(column)

    return joined.select(*[latest(c) if c in prices else F.col(f"wide.{c}") for c in wide_columns(menu)])

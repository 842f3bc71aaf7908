"""DuckDB SQL stating what the order_history jobs return.

Computed from the flat item elements (one row per element via UNNEST), so
it shares nothing with the Spark jobs' array folds. Views are named after
the source tables. Times are rendered in UTC.
"""

from __future__ import annotations

from tiffin.menu import DEFAULT_MENU, PARTY_SIZE_RANGE, PAYMENT_MODES, TABLE_IDS, Menu

# Epoch seconds of 10000-01-01T00:00:00Z: later times print with a leading '+'.
_YEAR_10000 = 253402300800


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in_list(values: list[str]) -> str:
    return ", ".join(_quote(v) for v in values)


def wide_ctes(menu: Menu = DEFAULT_MENU, source: str = "order_history") -> str:
    """CTEs ending in ``wide``: the wide rows of ``source`` under ``menu``."""
    per_item = ",\n    ".join(
        f"CASE WHEN count(*) FILTER (WHERE e.name = {_quote(i.name)} AND e.quantity IS NULL) > 0 THEN 0 "
        f"ELSE coalesce(sum(e.quantity) FILTER (WHERE e.name = {_quote(i.name)}), 0) END AS {i.quantity_column}"
        for i in menu
    )
    columns = ",\n    ".join(
        f"CAST(coalesce(q.{i.quantity_column}, 0) AS INTEGER) AS {i.quantity_column}, "
        f"CAST({i.price} AS INTEGER) AS {i.price_column}"
        for i in menu
    )
    return f"""h AS (
  SELECT row_number() OVER () AS rid, * FROM {source} WHERE order_id IS NOT NULL
), elements AS (
  SELECT rid, unnest(items) AS e FROM h
), q AS (
  SELECT rid,
    {per_item}
  FROM elements GROUP BY rid
), wide AS (
  SELECT h.rid, order_id, table_id, customer_per_order, payment_mode,
    {columns},
    amount,
    CASE WHEN h.timestamp IS NULL THEN NULL
         WHEN h.timestamp >= {_YEAR_10000} THEN '+' || strftime(make_timestamp(h.timestamp * 1000000), '%Y-%m-%d %H:%M:%S')
         ELSE strftime(make_timestamp(h.timestamp * 1000000), '%Y-%m-%d %H:%M:%S') END AS timestamp_standard
  FROM h LEFT JOIN q USING (rid)
)"""


def _wide_select(menu: Menu) -> str:
    cols = ["order_id", "table_id", "customer_per_order", "payment_mode"]
    for i in menu:
        cols += [i.quantity_column, i.price_column]
    return ", ".join(cols + ["amount", "timestamp_standard"])


WIDE_ORDERS_SQL = f"WITH {wide_ctes(DEFAULT_MENU)}\nSELECT {_wide_select(DEFAULT_MENU)} FROM wide"

REPRICED_WIDE_ORDERS_SQL = (
    f"WITH {wide_ctes(DEFAULT_MENU.with_prices({'Tea': 12, 'Coffee': 18}))}\n"
    f"SELECT {_wide_select(DEFAULT_MENU)} FROM wide"
)

TOTAL_REVENUE_SQL = f"""WITH {wide_ctes()}
SELECT CAST(sum(amount) AS BIGINT) AS revenue, CAST(count(*) AS BIGINT) AS orders FROM wide"""


def _item_sales(menu: Menu) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT {_quote(i.name)} AS item, CAST(coalesce(sum({i.quantity_column}), 0) AS BIGINT) AS quantity FROM wide"
        for i in menu
    )


POPULAR_ITEMS_SQL = f"""WITH {wide_ctes()}, sales AS (
  {_item_sales(DEFAULT_MENU)}
)
SELECT item, quantity FROM sales ORDER BY quantity DESC, item ASC"""

TOP_ITEMS_SQL = POPULAR_ITEMS_SQL + "\nLIMIT 3"

PAYMENT_SPLIT_SQL = f"""WITH {wide_ctes()}
SELECT payment_mode, CAST(count(*) AS BIGINT) AS orders, CAST(sum(amount) AS BIGINT) AS revenue
FROM wide GROUP BY payment_mode"""

LATEST_ORDERS_SQL = f"""WITH {wide_ctes()}
SELECT timestamp_standard, payment_mode, amount, Masala_Dosa_Q, Coffee_Q
FROM wide
ORDER BY timestamp_standard DESC NULLS LAST, payment_mode ASC NULLS FIRST, amount ASC NULLS FIRST,
  Masala_Dosa_Q ASC NULLS FIRST, Coffee_Q ASC NULLS FIRST"""

_ITEMS_TOTAL = " + ".join(
    f"CAST({i.quantity_column} AS BIGINT) * {i.price_column}" for i in DEFAULT_MENU
)

AMOUNT_MISMATCHES_SQL = f"""WITH {wide_ctes()}, totals AS (
  SELECT *, CAST({_ITEMS_TOTAL} AS BIGINT) AS items_total FROM wide
)
SELECT order_id, table_id, payment_mode, amount, items_total, timestamp_standard
FROM totals WHERE amount IS NULL OR amount <> items_total"""

_LOW, _HIGH = PARTY_SIZE_RANGE

FLAG_ORDER_DOMAINS_SQL = f"""WITH h AS (
  SELECT row_number() OVER () AS rid, * FROM order_history WHERE order_id IS NOT NULL
), elements AS (
  SELECT rid, unnest(items) AS e FROM h
), per_order AS (
  SELECT rid,
    bool_or(e IS NOT NULL) AS has_element,
    bool_or(e IS NULL OR e.name IS NULL OR e.name NOT IN ({_in_list(DEFAULT_MENU.names)})) AS bad_item,
    bool_or(e IS NOT NULL AND (e.quantity IS NULL OR e.quantity < 1 OR e.quantity > 50)) AS bad_quantity
  FROM elements GROUP BY rid
)
SELECT order_id,
  coalesce(table_id NOT IN ({_in_list(TABLE_IDS)}), TRUE) AS bad_table,
  coalesce(payment_mode NOT IN ({_in_list(PAYMENT_MODES)}), TRUE) AS bad_payment,
  coalesce(customer_per_order NOT BETWEEN {_LOW} AND {_HIGH}, TRUE) AS party_out_of_range,
  NOT coalesce(p.has_element, FALSE) AS empty_items,
  coalesce(p.bad_item, FALSE) AS bad_item,
  coalesce(p.bad_quantity, FALSE) AS bad_quantity
FROM h LEFT JOIN per_order p USING (rid)"""

VALID_ORDER_ID_RULE_COUNTS_SQL = """SELECT 'valid_order_id' AS rule,
  CAST(count(*) FILTER (WHERE order_id IS NOT NULL) AS BIGINT) AS kept,
  CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS dropped
FROM order_history"""

HOURLY_SALES_SQL = f"""SELECT
  CASE WHEN timestamp IS NULL THEN NULL
       WHEN timestamp >= {_YEAR_10000} THEN '+' || strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:00:00')
       ELSE strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:00:00') END AS hour,
  CAST(count(*) AS BIGINT) AS orders, CAST(sum(amount) AS BIGINT) AS revenue
FROM order_history WHERE order_id IS NOT NULL GROUP BY 1"""

TABLE_SITTINGS_SQL = """WITH taken AS (
  SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY table_id ORDER BY timestamp) > 1800 AS apart
  FROM order_history WHERE order_id IS NOT NULL AND table_id IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY table_id ORDER BY timestamp) AS sitting FROM taken
)
SELECT table_id, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS orders,
  max(customer_per_order) AS guests, CAST(sum(amount) AS BIGINT) AS revenue
FROM numbered GROUP BY table_id, sitting"""

REVENUE_BY_TABLE_SQL = f"""WITH {wide_ctes()}
SELECT table_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(amount) AS BIGINT) AS revenue,
  CAST(sum(customer_per_order) AS BIGINT) AS guests
FROM wide GROUP BY table_id"""


def _sale_price(item: str, column: str) -> str:
    """The price of ``item`` when order ``o`` was placed: that of its latest change."""
    latest = f"SELECT arg_max(price, valid_from) FROM menu_history m WHERE m.item = {_quote(item)} AND m.valid_from <= o.timestamp"
    return f"({latest}) AS {column}"


# refresh_wide_orders with the prices in force when each order was placed.
WIDE_ORDERS_AT_SALE_PRICE_SQL = f"""WITH {wide_ctes(DEFAULT_MENU)}
SELECT order_id, table_id, customer_per_order, payment_mode,
  {", ".join(f"{i.quantity_column}, {i.price_column}" for i in DEFAULT_MENU)},
  amount, timestamp_standard
FROM (SELECT rid, timestamp, {", ".join(_sale_price(i.name, i.price_column) for i in DEFAULT_MENU)} FROM h o) prices
JOIN (SELECT * EXCLUDE ({", ".join(i.price_column for i in DEFAULT_MENU)}) FROM wide) quantities USING (rid)"""

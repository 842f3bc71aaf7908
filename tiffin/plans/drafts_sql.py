"""DuckDB SQL stating what the draft jobs return.

Lines are typed with a regular expression and a cast through DOUBLE, then
joined to the menu as a table, independently of the Spark jobs' literal
expressions. Repeated (draft, item) lines are copies and count once.
"""

from __future__ import annotations

from tiffin.menu import DEFAULT_MENU, PARTY_SIZE_RANGE, PAYMENT_MODES, QUANTITY_RANGE, TABLE_IDS

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_MENU_ROWS = ", ".join(f"({p}, '{i.name}', {i.price})" for p, i in enumerate(DEFAULT_MENU))
_NAMES = ", ".join(f"'{n}'" for n in DEFAULT_MENU.names)
_TABLES = ", ".join(f"'{t}'" for t in TABLE_IDS)
_PAYMENTS = ", ".join(f"'{p}'" for p in PAYMENT_MODES)
_P_LOW, _P_HIGH = PARTY_SIZE_RANGE
_Q_LOW, _Q_HIGH = QUANTITY_RANGE

_TYPED = f"""CASE WHEN quantity IS NULL THEN 0
       WHEN regexp_full_match(trim(quantity), '{_NUMBER}')
       THEN TRY_CAST(trunc(CAST(trim(quantity) AS DOUBLE)) AS INTEGER) END"""

PARSE_TYPED_QUANTITIES_SQL = f"""SELECT draft_id, item, q AS quantity, (quantity IS NOT NULL AND q IS NULL) AS bad
FROM (SELECT *, {_TYPED} AS q FROM draft_lines)"""

APPLY_DRAFT_DEFAULTS_SQL = """SELECT draft_id, order_id, coalesce(table_id, 'T1') AS table_id,
  coalesce(customer_per_order, 1) AS customer_per_order, coalesce(payment_mode, 'CASH') AS payment_mode,
  timestamp
FROM draft_headers"""

PRICE_DRAFT_LINES_SQL = f"""WITH menu(pos, item, price) AS (VALUES {_MENU_ROWS})
SELECT t.draft_id, t.item, t.quantity, menu.price
FROM ({PARSE_TYPED_QUANTITIES_SQL}) t JOIN menu USING (item)"""

_SUMMARY = f"""menu(pos, item, price) AS (VALUES {_MENU_ROWS}),
headers AS ({APPLY_DRAFT_DEFAULTS_SQL}),
typed AS (
  SELECT draft_id, item, q AS quantity, (quantity IS NOT NULL AND q IS NULL) AS bad
  FROM (SELECT *, {_TYPED} AS q FROM (SELECT DISTINCT draft_id, item, quantity FROM draft_lines))
),
flags AS (
  SELECT draft_id, bool_or(bad) AS any_bad, bool_or(item NOT IN ({_NAMES})) AS any_off_menu,
    bool_or(item NOT IN ({_NAMES}) AND NOT bad) AS any_counted_off_menu,
    bool_or(NOT bad AND (quantity < {_Q_LOW} OR quantity > {_Q_HIGH})) AS any_out_of_range
  FROM typed GROUP BY draft_id
),
per_item AS (
  SELECT t.draft_id, menu.pos, menu.item, menu.price, max(t.quantity) AS q
  FROM typed t JOIN menu USING (item) WHERE NOT t.bad GROUP BY ALL
),
totals AS (
  SELECT draft_id,
    sum(CAST(q AS BIGINT) * price) AS draft_total,
    sum(CAST(q AS BIGINT) * price) FILTER (WHERE q > 0) AS amount,
    list({{'name': item, 'quantity': q, 'price': price}} ORDER BY pos) FILTER (WHERE q > 0) AS items
  FROM per_item GROUP BY draft_id
),
drafts AS (
  SELECT h.*, f.any_bad, f.any_off_menu, f.any_counted_off_menu, f.any_out_of_range, t.draft_total, t.amount, t.items
  FROM headers h LEFT JOIN flags f USING (draft_id) LEFT JOIN totals t USING (draft_id)
),
assembled AS (
  SELECT *, CASE
      WHEN coalesce(any_bad, FALSE) THEN 'bad_quantity'
      WHEN table_id NOT IN ({_TABLES}) OR payment_mode NOT IN ({_PAYMENTS}) OR coalesce(any_off_menu, FALSE) THEN 'bad_domain'
      WHEN items IS NULL THEN 'empty_order'
      WHEN amount <> draft_total THEN 'total_mismatch' END AS reject_reason
  FROM drafts
)"""

DRAFT_TOTALS_SQL = f"""WITH {_SUMMARY}
SELECT draft_id, CAST(coalesce(draft_total, 0) AS INTEGER) AS draft_total FROM drafts"""

NEST_ORDER_ITEMS_SQL = f"""WITH {_SUMMARY}
SELECT draft_id, items, CAST(amount AS INTEGER) AS amount FROM drafts"""

REJECT_EMPTY_DRAFTS_SQL = f"""WITH {_SUMMARY}
SELECT draft_id FROM drafts WHERE items IS NULL"""

RECONCILE_DRAFT_TOTALS_SQL = f"""WITH {_SUMMARY}
SELECT draft_id, CAST(amount AS INTEGER) AS amount, CAST(draft_total AS INTEGER) AS draft_total
FROM drafts WHERE items IS NOT NULL AND amount <> draft_total"""

CHECK_DRAFT_DOMAINS_SQL = f"""WITH {_SUMMARY}
SELECT draft_id,
  table_id NOT IN ({_TABLES}) AS bad_table,
  payment_mode NOT IN ({_PAYMENTS}) AS bad_payment,
  coalesce(any_counted_off_menu, FALSE) AS bad_item,
  customer_per_order NOT BETWEEN {_P_LOW} AND {_P_HIGH} AS party_out_of_range,
  coalesce(any_out_of_range, FALSE) AS quantity_out_of_range
FROM drafts"""

REJECT_REASON_COUNTS_SQL = f"""WITH {_SUMMARY}
SELECT reject_reason, CAST(count(*) AS BIGINT) AS drafts FROM assembled GROUP BY reject_reason"""

DRAFT_PAYMENT_SPLIT_SQL = f"""WITH {_SUMMARY}
SELECT payment_mode, CAST(count(*) AS BIGINT) AS orders, CAST(sum(amount) AS BIGINT) AS revenue
FROM assembled WHERE reject_reason IS NULL GROUP BY payment_mode"""

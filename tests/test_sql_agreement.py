"""Jobs agree with SQL that states their result, on a clean and a dirty table set."""

import pytest

from tests.helpers import duck_rows, multiset, rows
from tiffin.plans import drafts, history, history_sql, drafts_sql, streams

UNORDERED = [
    ("refresh_wide_orders", history.refresh_wide_orders, history_sql.WIDE_ORDERS_SQL),
    ("reprice_wide_orders", history.reprice_wide_orders, history_sql.REPRICED_WIDE_ORDERS_SQL),
    ("stream_wide_orders", streams.stream_wide_orders, history_sql.WIDE_ORDERS_SQL),
    ("total_revenue", history.total_revenue, history_sql.TOTAL_REVENUE_SQL),
    ("payment_split", history.payment_split, history_sql.PAYMENT_SPLIT_SQL),
    ("amount_mismatches", history.amount_mismatches, history_sql.AMOUNT_MISMATCHES_SQL),
    ("flag_order_domains", history.flag_order_domains, history_sql.FLAG_ORDER_DOMAINS_SQL),
    ("valid_order_id_rule_counts", history.valid_order_id_rule_counts, history_sql.VALID_ORDER_ID_RULE_COUNTS_SQL),
    ("apply_draft_defaults", drafts.apply_draft_defaults, drafts_sql.APPLY_DRAFT_DEFAULTS_SQL),
    ("parse_typed_quantities", drafts.parse_typed_quantities, drafts_sql.PARSE_TYPED_QUANTITIES_SQL),
    ("price_draft_lines", drafts.price_draft_lines, drafts_sql.PRICE_DRAFT_LINES_SQL),
    ("draft_totals", drafts.draft_totals, drafts_sql.DRAFT_TOTALS_SQL),
    ("nest_order_items", drafts.nest_order_items, drafts_sql.NEST_ORDER_ITEMS_SQL),
    ("reject_empty_drafts", drafts.reject_empty_drafts, drafts_sql.REJECT_EMPTY_DRAFTS_SQL),
    ("reconcile_draft_totals", drafts.reconcile_draft_totals, drafts_sql.RECONCILE_DRAFT_TOTALS_SQL),
    ("check_draft_domains", drafts.check_draft_domains, drafts_sql.CHECK_DRAFT_DOMAINS_SQL),
    ("reject_reason_counts", drafts.reject_reason_counts, drafts_sql.REJECT_REASON_COUNTS_SQL),
    ("draft_payment_split", drafts.draft_payment_split, drafts_sql.DRAFT_PAYMENT_SPLIT_SQL),
    ("hourly_sales", history.hourly_sales, history_sql.HOURLY_SALES_SQL),
    ("wide_orders_at_sale_price", history.wide_orders_at_sale_price, history_sql.WIDE_ORDERS_AT_SALE_PRICE_SQL),
    ("table_sittings", history.table_sittings, history_sql.TABLE_SITTINGS_SQL),
    ("revenue_by_table", history.revenue_by_table, history_sql.REVENUE_BY_TABLE_SQL),
]

ORDERED = [
    ("popular_items", history.popular_items, history_sql.POPULAR_ITEMS_SQL),
    ("top_items", history.top_items, history_sql.TOP_ITEMS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name,job,sql", UNORDERED, ids=[u[0] for u in UNORDERED])
def test_unordered_results_match_sql(spark, tables_dir, name, job, sql):
    got = rows(job(spark, tables_dir))
    want = duck_rows(tables_dir, sql)
    assert len(got) == len(want)
    assert multiset(got) == multiset(want)


@pytest.mark.parametrize("name,job,sql", ORDERED, ids=[o[0] for o in ORDERED])
def test_ordered_results_match_sql(spark, tables_dir, name, job, sql):
    assert rows(job(spark, tables_dir)) == duck_rows(tables_dir, sql)


def test_latest_orders_order_and_rows(spark, tables_dir):
    got = rows(history.latest_orders(spark, tables_dir))
    assert got == duck_rows(tables_dir, history_sql.LATEST_ORDERS_SQL)
    times = [r[0] for r in got]
    present = [t for t in times if t is not None]
    assert times == present + [None] * (len(times) - len(present))
    assert present == sorted(present, reverse=True)

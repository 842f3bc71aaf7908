"""Jobs over ``order_history``, the table of orders parsed earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tiffin.menu import DEFAULT_MENU, Menu
from tiffin.operators import audits, metrics
from tiffin.operators.encode import encode_orders as encode_order_rows
from tiffin.operators.prices import at_sale_price, price_calendar
from tiffin.operators.quantiles import amount_quantiles, day_of, hourly_amounts
from tiffin.operators.quality import VALID_ORDER_ID, expect_or_drop, rule_counts
from tiffin.operators.sittings import table_sittings as sittings_of
from tiffin.operators.widen import wide_orders, widen_orders
from tiffin.schemas import wide_schema
from tiffin.sources.tables import (
    MENU_HISTORY,
    ORDER_HISTORY,
    OrderTables,
    job_database,
    new_run_dir,
    read_table,
    register_table,
    rule_properties,
)


__all__ = [
    "refresh_wide_orders",
    "reprice_wide_orders",
    "total_revenue",
    "popular_items",
    "top_items",
    "payment_split",
    "latest_orders",
    "amount_mismatches",
    "flag_order_domains",
    "valid_order_id_rule_counts",
    "encode_orders",
    "hourly_sales",
    "revenue_by_table",
    "items_bought_together",
    "wide_orders_at_sale_price",
    "table_sittings",
    "order_amount_quantiles",
]

# The menu after the price change that reprice_wide_orders applies.
REPRICED_MENU = DEFAULT_MENU.with_prices({"Tea": 12, "Coffee": 18})


def history_wide(spark: SparkSession, tables_dir: str, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """Wide rows of order_history (rule valid_order_id applied), not stored."""
    return wide_orders(read_table(spark, tables_dir, ORDER_HISTORY), menu)


def rebuild_wide_table(
    spark: SparkSession, tables_dir: str, menu: Menu = DEFAULT_MENU, job: str = "refresh_wide_orders"
) -> DataFrame:
    """Rebuild the wide table from order_history into a fresh folder, count
    what valid_order_id drops, point the registered table at the new
    folder (with the counts as table properties), and return it."""
    tables = OrderTables(new_run_dir(spark, job))
    observation = Observation(VALID_ORDER_ID.name)
    parsed = read_table(spark, tables_dir, ORDER_HISTORY)
    wide_orders(parsed, menu, observation=observation).write.parquet(tables.wide)
    observed = observation.get  # complete once the write has finished
    rule = VALID_ORDER_ID.name
    counts = {rule: (observed[f"{rule}_kept"], observed[f"{rule}_dropped"])}
    register_table(
        spark,
        "sales_transformed_mv",
        tables.wide,
        database=job_database(job),
        properties=rule_properties(counts),
        schema=wide_schema(menu),
    )
    return tables.read_wide(spark)


def refresh_wide_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the wide table from the parsed orders: one flat row per order
    with a quantity and a price column per menu item."""
    return rebuild_wide_table(spark, tables_dir, DEFAULT_MENU, "refresh_wide_orders")


def reprice_wide_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the wide table at a new menu (Tea 12, Coffee 18): every row,
    old orders included, carries the new prices."""
    return rebuild_wide_table(spark, tables_dir, REPRICED_MENU, "reprice_wide_orders")


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue (from amounts as sent) and number of orders."""
    return metrics.total_revenue(history_wide(spark, tables_dir))


def popular_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity sold per menu item, best sellers first."""
    return metrics.popular_items(history_wide(spark, tables_dir))


def top_items(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k best-selling menu items (k = 3)."""
    return metrics.top_items(history_wide(spark, tables_dir), k)


def payment_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per payment mode."""
    return metrics.payment_split(history_wide(spark, tables_dir))


def latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's time, payment mode, amount and two item quantities, newest first."""
    return metrics.latest_orders(history_wide(spark, tables_dir))


def hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per hour of the orders' own clock, in UTC."""
    parsed = expect_or_drop(read_table(spark, tables_dir, ORDER_HISTORY), [VALID_ORDER_ID])
    return metrics.hourly_sales(parsed)


def revenue_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and guests per dining table."""
    return metrics.table_split(history_wide(spark, tables_dir))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of menu items, the orders that hold both and how much more
    often than chance, for combo offers and the menu's layout."""
    return metrics.item_pairs(history_wide(spark, tables_dir))


def amount_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows whose amount differs from their items at menu prices."""
    return audits.amount_mismatches(history_wide(spark, tables_dir))


def flag_order_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed orders flagged for values outside the order form's lists and limits."""
    parsed = expect_or_drop(read_table(spark, tables_dir, ORDER_HISTORY), [VALID_ORDER_ID])
    return audits.flag_order_domains(parsed)


def valid_order_id_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows kept and dropped by the wide table's valid_order_id rule."""
    return rule_counts(read_table(spark, tables_dir, ORDER_HISTORY), VALID_ORDER_ID)


def encode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed orders serialized as UTF-8 JSON message bodies."""
    return encode_order_rows(read_table(spark, tables_dir, ORDER_HISTORY))


def wide_orders_at_sale_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows priced at the menu in force when each order was placed, so that
    a price change leaves earlier orders as they were."""
    path = new_run_dir(spark, "price_calendar")
    price_calendar(read_table(spark, tables_dir, MENU_HISTORY), DEFAULT_MENU).write.parquet(path)
    # Read back, its size is known: Spark sends it to every task if it is small, and sorts both sides otherwise.
    calendar = spark.read.parquet(path)
    orders = expect_or_drop(read_table(spark, tables_dir, ORDER_HISTORY), [VALID_ORDER_ID])
    wide = widen_orders(orders.withColumn("placed_at", F.col("timestamp")), DEFAULT_MENU, keep=["placed_at"])
    return at_sale_price(wide, calendar, "placed_at", DEFAULT_MENU)


def table_sittings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders of each dining table grouped into sittings, parted by more than half
    an hour without an order: how long guests stay and what they spend."""
    return sittings_of(read_table(spark, tables_dir, ORDER_HISTORY))


def order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile order amount per UTC day, from stored hourly summaries."""
    path = new_run_dir(spark, "hourly_amounts")
    hourly_amounts(read_table(spark, tables_dir, ORDER_HISTORY)).write.parquet(path)
    days = amount_quantiles(spark.read.parquet(path), day_of(F.col("hour")), {"median": 0.5, "p95": 0.95})
    return days.withColumnRenamed("period", "day")

"""Live dashboard metrics: streaming aggregations kept in complete mode.

Each metric's state (one row, one per payment mode, or one per menu item)
lives in the query's checkpoint, so a restart resumes the running totals
instead of recounting. Every update re-emits the whole, small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.menu import DEFAULT_MENU, Menu
from tiffin.operators import metrics
from tiffin.operators.parse import order_ids
from tiffin.operators.quality import VALID_JSON_PARSE, Expectation


def start_live_metric(
    result: DataFrame,
    name: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in complete mode into an in-memory table
    ``name`` that dashboards query with SQL."""
    return (
        result.writeStream.format("memory")
        .queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def live_total_revenue(wide: DataFrame) -> DataFrame:
    return metrics.total_revenue(wide).select("revenue", "orders")


def live_payment_split(wide: DataFrame) -> DataFrame:
    return metrics.payment_split(wide)


def live_item_sales(wide: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """Per menu item quantity sold. Sorting happens when the in-memory
    result is read, since a stream is only sortable after aggregation."""
    return metrics.item_sales(wide, menu)


def live_hourly_sales(parsed: DataFrame) -> DataFrame:
    """Orders and revenue per hour of the orders' own clock (UTC). State is
    one row per hour, so no watermark is needed and late records always
    count."""
    return metrics.hourly_sales(parsed)


def live_rule_counts(records: DataFrame, rule: Expectation = VALID_JSON_PARSE) -> DataFrame:
    """Running kept and dropped counts of a parsing rule over topic records.

    Per-micro-batch counts are also published as observed metrics named
    after the rule in each progress report.
    """
    parsed = order_ids(records)
    ok = rule.holds()
    observed = parsed.observe(
        rule.name, F.count_if(ok).alias(f"{rule.name}_kept"), F.count_if(~ok).alias(f"{rule.name}_dropped")
    )
    return observed.agg(
        F.count_if(ok).alias("kept"), F.count_if(~ok).alias("dropped")
    ).select(F.lit(rule.name).alias("rule"), "kept", "dropped")


def read_live(spark: SparkSession, name: str) -> DataFrame:
    """The latest complete result of a live metric."""
    return spark.table(name)


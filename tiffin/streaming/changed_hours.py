"""Wide orders kept by hour, each message once; a run rewrites only changed hours.

Copies of a message carry the same order time, so they always fall in the same hour
and the other hours need no look. Nothing is overwritten: a changed hour is written
anew beside its old rows, and an index, written last, says which version of each hour
counts. So a run that is cut off leaves the table as it was, and the next one completes
it. Superseded files stay for their owner to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.functions.payload import body_digest
from tiffin.menu import DEFAULT_MENU, Menu
from tiffin.operators.parse import parse_order_records
from tiffin.operators.widen import widen_orders
from tiffin.schemas import wide_schema
from tiffin.streaming.jobs import CATCH_UP, await_all

INDEX = "run int, version string, hour long, orders long, revenue long"
"""``hour`` is its start in epoch seconds; orders without a time share the hour null."""


def _stored_schema(menu: Menu) -> StructType:
    return StructType(list(wide_schema(menu).fields)).add("message", "binary").add("hour", "long")


def _index(spark: SparkSession, root: str) -> DataFrame:
    """The present version of each hour."""
    entries = spark.read.schema(INDEX).parquet(f"{root}/hours")
    latest = F.max_by(F.struct("run", "version", "orders", "revenue"), "run").alias("latest")
    return entries.groupBy("hour").agg(latest).select("hour", "latest.*")


def _stored(spark: SparkSession, root: str, menu: Menu, hours: DataFrame) -> DataFrame:
    """The present rows of ``hours`` (``hour``, ``version``)."""
    rows = spark.read.schema(_stored_schema(menu).add("version", "string")).parquet(f"{root}/wide")
    present = rows["hour"].eqNullSafe(hours["hour"]) & (rows["version"] == hours["version"])
    return rows.join(hours, present, "left_semi").drop("version")


def refresh_changed_hours(spark: SparkSession, records: DataFrame, root: str, menu: Menu = DEFAULT_MENU) -> int:
    """Add what ``records``, a stream of topic records, holds beyond the last run to the
    table under ``root``; return the run's number.

    One run at a time may work on a root, always with the same menu.
    """
    # Both are there from the first run on, so that every run reads them alike.
    spark.createDataFrame([], INDEX).write.mode("ignore").parquet(f"{root}/hours")
    spark.createDataFrame([], _stored_schema(menu)).write.mode("ignore").parquet(f"{root}/wide/version=first")
    run = (spark.read.schema(INDEX).parquet(f"{root}/hours").agg(F.max("run")).first()[0] or 0) + 1

    hour = F.try_subtract(F.col("timestamp"), F.pmod("timestamp", F.lit(3600)))
    orders = parse_order_records(records, keep=["value"]).withColumns({"message": body_digest(F.col("value")), "hour": hour})
    arrived = widen_orders(orders, menu, keep=["message", "hour"]).withColumn("run", F.lit(run))
    stream = arrived.writeStream.format("parquet").partitionBy("run").option("checkpointLocation", f"{root}/checkpoints/arrived")
    await_all([stream.trigger(**CATCH_UP).start(f"{root}/arrived")])

    new = spark.read.schema(_stored_schema(menu).add("run", "integer")).parquet(f"{root}/arrived").where(F.col("run") == run).drop("run")
    if new.isEmpty():
        return run
    version = f"{run}-{uuid.uuid4().hex[:8]}"
    index, touched = _index(spark, root), new.select("hour").distinct()
    changed = index.join(touched, index["hour"].eqNullSafe(touched["hour"]), "left_semi")
    rows = _stored(spark, root, menu, changed).unionByName(new).dropDuplicates(["hour", "message"])
    # In order of hours, so that a reader of some hours skips most files; a large hour takes several.
    rows.repartitionByRange("hour", "message").sortWithinPartitions("hour").write.parquet(f"{root}/wide/version={version}")

    written = spark.read.schema(_stored_schema(menu)).parquet(f"{root}/wide/version={version}")
    totals = written.groupBy("hour").agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("amount").cast("bigint")).alias("revenue"))
    entries = totals.select(F.lit(run).alias("run"), F.lit(version).alias("version"), "hour", "orders", "revenue")
    entries.coalesce(1).write.mode("append").parquet(f"{root}/hours")  # one file, so that it appears as a whole
    return run


def read_wide_once(spark: SparkSession, root: str, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """The wide table under ``root``: one row per distinct message."""
    return _stored(spark, root, menu, _index(spark, root)).select(*wide_schema(menu).fieldNames())


def read_hours(spark: SparkSession, root: str, run: int) -> DataFrame:
    """Per hour (epoch seconds of its start, null for orders without a time) its orders
    and revenue, and whether ``run`` has rewritten it."""
    return _index(spark, root).select("hour", "orders", "revenue", (F.col("run") == run).alias("rewritten"))

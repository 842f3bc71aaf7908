"""Bringing back orders that parsing dropped.

Dropped records are read as a stream with a position of its own, so each is tried
once, however often a replay runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.recover import recovered_orders, unrecovered_records
from tiffin.schemas import ORDER_FIELDS, RAW_SCHEMA, RECOVERED_SCHEMA
from tiffin.sources.tables import DATABASE, OrderTables, register_table
from tiffin.streaming import jobs, lasting


def append_recovered(records: DataFrame, tables: OrderTables, trigger: dict = jobs.CATCH_UP) -> list[StreamingQuery]:
    """Append the dropped orders whose id can be read after all to the recovered
    part of the parsed table, and all other dropped records to the quarantine."""
    parts = {"recover": (recovered_orders(records), tables.recovered), "quarantine": (unrecovered_records(records), tables.quarantine)}
    return [
        part.writeStream.format(tables.format).outputMode("append").option("checkpointLocation", tables.checkpoint(name)).trigger(**trigger).start(path)
        for name, (part, path) in parts.items()
    ]


def register_recovered(spark: SparkSession, tables: OrderTables, database: str = DATABASE) -> None:
    """Make the recovered orders and the quarantine readable by name."""
    register_table(spark, "sales_recovered", tables.recovered, database=database, source=tables.format, schema=RECOVERED_SCHEMA)
    register_table(spark, "sales_quarantine", tables.quarantine, database=database, source=tables.format, schema=RAW_SCHEMA)


def replay(spark: SparkSession, root: str, database: str = DATABASE) -> OrderTables:
    """Recover what the lasting tables under ``root`` have dropped since the last
    replay. The view ``sales_orders`` then has all parsed orders, recovered ones
    included; the file log of a streamed table allows no second writer to it."""
    tables = lasting.open_tables(spark, root)
    jobs.await_all(append_recovered(jobs.read_table_stream(spark, tables.raw, RAW_SCHEMA), tables))
    lasting.register_tables(spark, tables, database=database)
    register_recovered(spark, tables, database)
    fields = ", ".join(f"`{f}`" for f in ORDER_FIELDS)
    parts = " UNION ALL ".join(f"SELECT {fields} FROM `{database}`.{name}" for name in (lasting.SQL_NAMES["parsed"], "sales_recovered"))
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.sales_orders AS {parts}")
    return tables

"""Order tables that last: every run continues where the last one stopped.

The tables, the stream positions and a record of all runs lie under one root
folder. The record says which generation of the parsed and wide tables is the
present one and how many rows each table had, so a new process needs nothing but
the root.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.menu import DEFAULT_MENU, Menu
from tiffin.operators.quality import VALID_JSON_PARSE, VALID_ORDER_ID
from tiffin.schemas import ORDER_SCHEMA, RAW_SCHEMA, wide_schema
from tiffin.sources.tables import DATABASE, OrderTables, register_table, rule_properties
from tiffin.streaming import jobs

RUN_COLUMNS = "run int, table_name string, row_count long, added long, dropped long, generation string"
"""The record of runs: per run and table its rows, how many the run added, and how
many its quality rule has dropped over all runs."""

# The registered name of each table.
SQL_NAMES = {"raw": "kafka_raw_bronze", "parsed": "sales_raw_delta", "wide": "sales_transformed_mv"}
_RULES = {"raw": None, "parsed": VALID_JSON_PARSE.name, "wide": VALID_ORDER_ID.name}


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The record of all runs that changed the tables under ``root``."""
    try:
        return spark.read.schema(RUN_COLUMNS).parquet(os.path.join(root, "runs"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUN_COLUMNS)


def _last_run(spark: SparkSession, root: str) -> dict:
    """The latest recorded row of each table."""
    runs = read_runs(spark, root)
    return {r.table_name: r for r in runs.where(F.col("run") == (runs.agg(F.max("run")).first()[0] or 0)).collect()}  # three rows


def open_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> OrderTables:
    """The tables under ``root``, in their present generation."""
    last = _last_run(spark, root)
    return OrderTables(root, last["raw"].generation, format=fmt) if last else OrderTables(root, format=fmt)


def register_tables(
    spark: SparkSession, tables: OrderTables, menu: Menu = DEFAULT_MENU, database: str = DATABASE, counts: dict[str, tuple[int, int]] | None = None
) -> None:
    """Make the three tables readable by name, before their first rows arrive too.

    ``counts`` are the rows that each quality rule kept and dropped, recorded as
    table properties.
    """
    schemas = {"raw": RAW_SCHEMA, "parsed": ORDER_SCHEMA, "wide": wide_schema(menu)}
    for name, schema in schemas.items():
        rule = {k: v for k, v in (counts or {}).items() if k == _RULES[name]}
        register_table(spark, SQL_NAMES[name], getattr(tables, name), database=database, source=tables.format, properties=rule_properties(rule), schema=schema)


def _record(spark: SparkSession, tables: OrderTables, menu: Menu, database: str) -> None:
    """Add a run to the record if it changed anything, and publish its counts."""
    last = _last_run(spark, tables.root)
    rows = {"raw": tables.read_raw(spark), "parsed": tables.read_parsed(spark), "wide": tables.read(spark, tables.wide, wide_schema(menu))}
    rows = {name: table.count() for name, table in rows.items()}  # from the files' row counts
    dropped = {"raw": 0, "parsed": rows["raw"] - rows["parsed"], "wide": rows["parsed"] - rows["wide"]}
    if not last or any(last[n].row_count != rows[n] for n in rows) or last["raw"].generation != tables.generation:
        run = last["raw"].run + 1 if last else 1
        added = {n: rows[n] - (last[n].row_count if last else 0) for n in rows}
        record = [(run, n, rows[n], added[n], dropped[n], tables.generation) for n in rows]
        spark.createDataFrame(record, RUN_COLUMNS).coalesce(1).write.mode("append").parquet(os.path.join(tables.root, "runs"))
    register_tables(spark, tables, menu, database, {_RULES[n]: (rows[n], dropped[n]) for n in ("parsed", "wide")})


def bring_up_to_date(spark: SparkSession, records: DataFrame, root: str, menu: Menu = DEFAULT_MENU, database: str = DATABASE, fmt: str = "parquet") -> OrderTables:
    """Land, parse and widen what ``records``, a stream, holds beyond the last run.

    Rows that are there already are neither read again nor rewritten; a run that
    finds nothing new changes nothing. A run that was cut off is completed by the
    next one. One run at a time may work on a root.
    """
    tables = open_tables(spark, root, fmt)
    register_tables(spark, tables, menu, database)
    jobs.run_chain(spark, records, tables, menu, wide_as_stream=True)
    _record(spark, tables, menu, database)
    return tables


def keep_up_to_date(
    spark: SparkSession, records: DataFrame, root: str, menu: Menu = DEFAULT_MENU, database: str = DATABASE, every: str = "10 seconds", fmt: str = "parquet"
) -> jobs.ChainRun:
    """Start the three streams and leave them running; the tables can be read by
    name meanwhile (a session that has read one before sees newer rows after
    REFRESH TABLE). The next :func:`bring_up_to_date` records what they added."""
    tables = open_tables(spark, root, fmt)
    register_tables(spark, tables, menu, database)
    return jobs.run_chain(spark, records, tables, menu, trigger={"processingTime": every}, wide_as_stream=True)


def rebuild(spark: SparkSession, root: str, menu: Menu = DEFAULT_MENU, database: str = DATABASE, fmt: str = "parquet") -> OrderTables:
    """Build new parsed and wide tables from the whole raw table under ``root``,
    after lost stream positions, a changed parser or a new menu.

    They form a new generation, which later runs continue. The names point to the
    old one until the new one is complete. The old files stay for their owner to remove.
    """
    tables = open_tables(spark, root, fmt).next_generation()
    jobs.await_all([jobs.append_parsed(jobs.read_table_stream(spark, tables.raw, RAW_SCHEMA, fmt=fmt), tables)])
    jobs.await_all([jobs.append_wide(jobs.read_table_stream(spark, tables.parsed, ORDER_SCHEMA, fmt=fmt), tables, menu)])
    _record(spark, tables, menu, database)
    return tables

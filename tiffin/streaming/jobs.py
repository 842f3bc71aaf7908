"""The three-table chain as streams: raw records, parsed orders, wide rows.

Every stage is its own query with its own checkpoint, appending to a
Parquet table through the file sink. The sink's commit log makes each
micro-batch's files visible exactly once, and the next stage reads the
table through that log, so stopping and restarting any stage at any point
gives the same tables as one uninterrupted run. Nothing here needs state:
every stage works within the row, so no watermark is set and late records
are always kept.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.menu import DEFAULT_MENU, Menu
from tiffin.operators.parse import invalid_records, parse_order_records
from tiffin.operators.quality import VALID_JSON_PARSE, VALID_ORDER_ID
from tiffin.operators.widen import wide_orders
from tiffin.schemas import ORDER_SCHEMA, RAW_SCHEMA
from tiffin.sources.files import read_parquet_stream
from tiffin.sources.tables import OrderTables

CATCH_UP = {"availableNow": True}


def _start(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict,
    name: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def land_raw(records: DataFrame, tables: OrderTables, trigger: dict = CATCH_UP) -> StreamingQuery:
    """Append every topic record, unchanged, to the raw table.

    Nothing is parsed, filtered, deduplicated or reordered: malformed,
    empty and null values are kept.
    """
    return _start(records, tables.raw, tables.checkpoint("land_raw"), trigger, fmt=tables.format)


def read_table_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger=None, fmt: str = "parquet"
) -> DataFrame:
    """Rows appended to the table at ``path`` since this stream last read it."""
    if fmt == "parquet":
        return read_parquet_stream(spark, path, schema, max_files_per_trigger)
    return spark.readStream.format(fmt).load(path)


def append_parsed(
    records: DataFrame, tables: OrderTables, trigger: dict = CATCH_UP
) -> StreamingQuery:
    """Parse topic records and append those with an order id to the parsed
    table. Kept and dropped counts of rule valid_json_parse appear in every
    micro-batch's progress report under ``valid_json_parse``."""
    parsed = parse_order_records(records, observation=VALID_JSON_PARSE.name)
    return _start(parsed, tables.parsed, tables.checkpoint("parse"), trigger, fmt=tables.format)


def append_quarantine(
    records: DataFrame, tables: OrderTables, trigger: dict = CATCH_UP
) -> StreamingQuery:
    """Set aside, unchanged, the records the parsing stage drops."""
    return _start(
        invalid_records(records), tables.quarantine, tables.checkpoint("quarantine"), trigger, fmt=tables.format
    )


def append_wide(
    parsed: DataFrame, tables: OrderTables, menu: Menu = DEFAULT_MENU, trigger: dict = CATCH_UP
) -> StreamingQuery:
    """Widen parsed orders as they arrive and append them to the wide table.

    Rows already written are never rewritten; while the menu is unchanged
    the result equals a full refresh. Counts of rule valid_order_id appear
    in progress reports under ``valid_order_id``.
    """
    wide = wide_orders(parsed, menu, observation=VALID_ORDER_ID.name)
    return _start(wide, tables.wide, tables.checkpoint("widen"), trigger, fmt=tables.format)


def refresh_wide(
    spark: SparkSession, tables: OrderTables, menu: Menu = DEFAULT_MENU
) -> tuple[str, tuple[int, int]]:
    """Rebuild the wide table from the whole parsed table into a new
    version folder. Returns its path and the kept and dropped counts of
    rule valid_order_id; point the registered table at the path to publish it.
    """
    path = tables.wide_version()
    observation = Observation(VALID_ORDER_ID.name)
    wide = wide_orders(tables.read_parsed(spark), menu, observation=observation)
    wide.write.format(tables.format).save(path)
    counts = observation.get
    return path, (
        int(counts.get(f"{VALID_ORDER_ID.name}_kept", 0)),
        int(counts.get(f"{VALID_ORDER_ID.name}_dropped", 0)),
    )


def rule_totals(read: DataFrame, kept: DataFrame) -> tuple[int, int]:
    """Kept and dropped counts of the rule between two tables, over all runs.

    ``kept`` is what a stage that has caught up wrote for the rows of
    ``read``. Progress reports would not do: Spark keeps only the latest of
    them, and none from before a restart. The counts read no columns.
    """
    n = kept.count()
    return n, read.count() - n


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for catch-up queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


@dataclass
class ChainRun:
    """Outcome of one run of the chain: counts per rule, the queries, and
    the path of the wide table (a rebuilt version, or the streamed table)."""

    rule_counts: dict[str, tuple[int, int]] = field(default_factory=dict)
    queries: list[StreamingQuery] = field(default_factory=list)
    wide_path: str = ""


def run_chain(
    spark: SparkSession,
    records: DataFrame,
    tables: OrderTables,
    menu: Menu = DEFAULT_MENU,
    trigger: dict = CATCH_UP,
    wide_as_stream: bool = False,
    quarantine: bool = False,
) -> ChainRun:
    """Land, parse and widen: the whole chain from topic records.

    With a catch-up trigger each stage runs to the end of its input before
    the next starts, and the wide table is refreshed from the parsed table
    (or appended to by a third stream with ``wide_as_stream``). With a
    continuous trigger all three stages run as concurrent streams, the wide
    one appending as the parsed table grows, and the call returns at once.
    Rule counts cover the whole tables, earlier runs included.
    """
    run = ChainRun(wide_path=tables.wide)
    continuous = "availableNow" not in trigger and "once" not in trigger
    land = land_raw(records, tables, trigger)
    run.queries.append(land)
    if not continuous:
        await_all([land])
    raw_stream = read_table_stream(spark, tables.raw, RAW_SCHEMA, fmt=tables.format)
    parse = append_parsed(raw_stream, tables, trigger)
    run.queries.append(parse)
    if quarantine:
        raw_again = read_table_stream(spark, tables.raw, RAW_SCHEMA, fmt=tables.format)
        run.queries.append(append_quarantine(raw_again, tables, trigger))
    if not continuous:
        await_all(run.queries[1:])
        run.rule_counts[VALID_JSON_PARSE.name] = rule_totals(tables.read_raw(spark), tables.read_parsed(spark))
    if wide_as_stream or continuous:
        parsed_stream = read_table_stream(spark, tables.parsed, ORDER_SCHEMA, fmt=tables.format)
        widen = append_wide(parsed_stream, tables, menu, trigger)
        run.queries.append(widen)
        if not continuous:
            await_all([widen])
            run.rule_counts[VALID_ORDER_ID.name] = rule_totals(tables.read_parsed(spark), tables.read_wide(spark))
    else:
        run.wide_path, run.rule_counts[VALID_ORDER_ID.name] = refresh_wide(spark, tables, menu)
    return run

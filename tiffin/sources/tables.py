"""Table locations, reads and writes.

Tables are Parquet folders by default; the format is a parameter so the
same jobs can target another table format where it is installed.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiffin.schemas import ORDER_SCHEMA, RAW_SCHEMA

# Source tables, by name, as stored under a tables folder.
ORDER_FEED = "order_feed"
ORDER_HISTORY = "order_history"
DRAFT_HEADERS = "draft_headers"
DRAFT_LINES = "draft_lines"
MENU_HISTORY = "menu_history"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table, read as a batch."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The folder jobs write their tables and stream checkpoints under.

    This is the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
    Only a local-mode session, where every task runs on this machine, may
    lack one; it then gets a fresh private folder for this application.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "jobs keep their tables and checkpoints there"
        )
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`shared_root`."""
    return os.path.join(shared_root(spark), "tiffin", f"{job}-{uuid.uuid4().hex[:12]}")


@dataclass(frozen=True)
class OrderTables:
    """Where the order tables and their stream checkpoints live.

    ``raw`` holds topic records unchanged, ``parsed`` the valid parsed
    orders, ``wide`` the flat per-item rows and ``quarantine`` the records
    parsing drops. Each stream has its own checkpoint folder.

    The parsed and wide tables belong to a ``generation``: a full rebuild
    writes a new generation with fresh stream checkpoints beside the old
    one instead of deleting anything, and the registered tables are pointed
    at the new one. ``raw_path`` may name an existing raw table elsewhere.

    ``format`` is the table format, Parquet by default. The Parquet file
    sink keeps a commit log listing every file it wrote, which grows with
    the table; for very large, long-running tables pass a table format
    with its own transaction log (such as ``delta``) where it is installed.
    """

    root: str
    generation: str = "g0"
    raw_path: str | None = None
    format: str = "parquet"

    @property
    def raw(self) -> str:
        return self.raw_path or os.path.join(self.root, "tables", "raw")

    @property
    def parsed(self) -> str:
        return os.path.join(self.root, "tables", self.generation, "parsed")

    @property
    def wide(self) -> str:
        return os.path.join(self.root, "tables", self.generation, "wide")

    def wide_version(self, version: str | None = None) -> str:
        """A new folder for one full rebuild of the wide table.

        Rebuilds never overwrite: each writes its own version and the
        registered table is pointed at it, so readers switch atomically.
        """
        version = version or f"v{time.time_ns()}-{uuid.uuid4().hex[:6]}"
        return os.path.join(self.root, "tables", self.generation, "wide_versions", version)

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "tables", self.generation, "quarantine")

    @property
    def recovered(self) -> str:
        return os.path.join(self.root, "tables", self.generation, "recovered")

    def checkpoint(self, stream: str) -> str:
        if stream == "land_raw":
            return os.path.join(self.root, "checkpoints", stream)
        return os.path.join(self.root, "checkpoints", self.generation, stream)

    def next_generation(self) -> "OrderTables":
        return OrderTables(self.root, f"g{uuid.uuid4().hex[:8]}", self.raw_path, self.format)

    def read(self, spark: SparkSession, path: str, schema=None) -> DataFrame:
        reader = spark.read.format(self.format)
        if schema is not None and self.format == "parquet":
            reader = reader.schema(schema)
        return reader.load(path)

    def read_raw(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, self.raw, RAW_SCHEMA)

    def read_parsed(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, self.parsed, ORDER_SCHEMA)

    def read_wide(self, spark: SparkSession, path: str | None = None) -> DataFrame:
        """The streamed wide table, or the rebuilt version at ``path``."""
        return self.read(spark, path or self.wide)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, self.quarantine, RAW_SCHEMA)


# Descriptions registered with each table.
TABLE_DESCRIPTIONS = {
    "kafka_raw_bronze": "Order topic records, landed unchanged, malformed ones included.",
    "sales_raw_delta": "Parsed orders: one typed row per topic record that has an order id.",
    "sales_transformed_mv": "Wide orders: one flat row per parsed order with a quantity and a price column per menu item.",
    "sales_recovered": "Orders parsed after all from records that the parsing stage had dropped.",
    "sales_hours_closed": "Orders and revenue per hour, written once the hour's totals can no longer change.",
    "sales_quarantine": "Topic records the parsing stage drops, unchanged.",
    "order_drafts": "Assembled order-form drafts with their outcome: accepted ones were published, rejected ones carry a reason and were not sent.",
}


DATABASE = "restaurant_sales"


def job_database(job: str) -> str:
    """The database of a job that fills the order tables from another source
    than the topic, so that the topic's own tables stay as they are."""
    return f"{DATABASE}_{job}"


def _is_like(spark: SparkSession, qualified: str, source: str, schema: StructType | None) -> bool:
    """Whether a registered table has this format and these columns."""
    if schema is None:
        return False
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}
    columns = [(f.name, f.dataType.simpleString()) for f in spark.table(qualified).schema]
    return described.get("Provider", "").lower() == source.lower() and columns == [
        (f.name, f.dataType.simpleString()) for f in schema
    ]


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    description: str | None = None,
    database: str = DATABASE,
    source: str = "parquet",
    properties: dict[str, str] | None = None,
    schema: StructType | None = None,
) -> str:
    """Expose the table at ``path`` to SQL as ``database.name`` with a description.

    The table is external: re-registering or dropping it never touches the
    files. A table that is registered already with the same ``schema`` is
    pointed at ``path`` in one step, so readers always find it; one with other
    columns, or without a given schema, is registered anew. The database, when it has to be created, lives in the shared
    checkpoint folder. ``properties`` become table properties, for example
    how many rows each quality rule dropped while building the table. A
    known ``schema`` spares reading the files to infer it. Returns the
    qualified name.
    """
    catalog = spark.catalog
    if not catalog.databaseExists(database):
        location = os.path.join(shared_root(spark), "catalog", f"{database}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    qualified = f"`{database}`.`{name}`"
    exists = catalog.tableExists(f"{database}.{name}")
    if exists and _is_like(spark, qualified, source, schema):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        catalog.refreshTable(qualified)
    else:
        if exists:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        options = {"path": path}
        if schema is not None:
            options["schema"] = schema
        catalog.createTable(
            f"{database}.{name}",
            source=source,
            description=description or TABLE_DESCRIPTIONS.get(name, ""),
            **options,
        )
    if properties:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({pairs})")
    return f"{database}.{name}"


def rule_properties(counts: dict[str, tuple[int, int]]) -> dict[str, str]:
    """Table properties recording kept and dropped rows per quality rule."""
    props = {}
    for rule, (kept, dropped) in counts.items():
        props[f"tiffin.rule.{rule}.kept"] = str(kept)
        props[f"tiffin.rule.{rule}.dropped"] = str(dropped)
    return props

"""Schemas of the order tables.

The order message schema is fixed and declared: JSON is parsed against it,
never inferred, so a malformed message cannot change a table's schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tiffin.menu import DEFAULT_MENU, Menu

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("price", T.IntegerType(), True),
    ]
)

# One order message, as the till sends it and as the parsed table stores it.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.IntegerType(), True),
        T.StructField("table_id", T.StringType(), True),
        T.StructField("customer_per_order", T.IntegerType(), True),
        T.StructField("payment_mode", T.StringType(), True),
        T.StructField("items", T.ArrayType(ITEM_SCHEMA, True), True),
        T.StructField("amount", T.IntegerType(), True),
        T.StructField("timestamp", T.LongType(), True),
    ]
)
ORDER_FIELDS = [f.name for f in ORDER_SCHEMA.fields]


def order_schema(fields: list[str] | None = None) -> T.StructType:
    """The order schema restricted to ``fields`` (in schema order); all by default."""
    if fields is None:
        return ORDER_SCHEMA
    unknown = set(fields) - set(ORDER_FIELDS)
    if unknown:
        raise ValueError(f"not order fields: {sorted(unknown)}")
    return T.StructType([f for f in ORDER_SCHEMA.fields if f.name in fields])

# A topic record: the envelope a Kafka source produces, and the raw table's schema.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
RAW_FIELDS = [f.name for f in RAW_SCHEMA.fields]

# An order recovered from a record that parsing dropped, with its place in the topic.
RECOVERED_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name in ("topic", "partition", "offset")] + ORDER_SCHEMA.fields)

DRAFT_HEADER_SCHEMA = T.StructType(
    [
        T.StructField("draft_id", T.LongType(), False),
        T.StructField("order_id", T.IntegerType(), True),
        T.StructField("table_id", T.StringType(), True),
        T.StructField("customer_per_order", T.IntegerType(), True),
        T.StructField("payment_mode", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
    ]
)

DRAFT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("draft_id", T.LongType(), False),
        T.StructField("item", T.StringType(), False),
        T.StructField("quantity", T.StringType(), True),
    ]
)


def wide_columns(menu: Menu = DEFAULT_MENU) -> list[str]:
    """Column names of the wide table, in order, for ``menu``."""
    cols = ["order_id", "table_id", "customer_per_order", "payment_mode"]
    for item in menu:
        cols += [item.quantity_column, item.price_column]
    return cols + ["amount", "timestamp_standard"]


def wide_schema(menu: Menu = DEFAULT_MENU) -> T.StructType:
    fields = [
        T.StructField("order_id", T.IntegerType(), True),
        T.StructField("table_id", T.StringType(), True),
        T.StructField("customer_per_order", T.IntegerType(), True),
        T.StructField("payment_mode", T.StringType(), True),
    ]
    for item in menu:
        fields.append(T.StructField(item.quantity_column, T.IntegerType(), False))
        fields.append(T.StructField(item.price_column, T.IntegerType(), False))
    fields.append(T.StructField("amount", T.IntegerType(), True))
    fields.append(T.StructField("timestamp_standard", T.StringType(), True))
    return T.StructType(fields)

"""Orders that parsing drops only because of how their id was sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.payload import JSON_WHITESPACE, decode_payload, is_single_json_object, parse_order
from tiffin.operators.parse import POSITION, invalid_records
from tiffin.schemas import ORDER_FIELDS, RAW_FIELDS, order_schema

_ID_KEY = r'(?i)"order_id"(?=[ \t\n\r]*:)'


def _body(text: Column) -> Column:
    """The text of the order: the message, or what a top-level array holds."""
    trimmed = F.trim(text, F.lit(JSON_WHITESPACE))
    in_array = trimmed.startswith("[") & trimmed.endswith("]")
    return F.when(in_array, F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)).otherwise(text)


def _order_id(body: Column, key: Column) -> Column:
    """The id under ``key``: a plain integer, or a string of digits, in the int range."""
    digits = F.call_function("get_json_object", body, F.concat(F.lit("$['"), key, F.lit("']")))
    # Only a number can be negative, and only the parser can tell it from a string.
    number = parse_order(F.regexp_replace(body, _ID_KEY, '"order_id"'), order_schema(["order_id"]))["order_id"]
    return F.coalesce(number, F.when(digits.rlike("^[0-9]+$"), digits.try_cast("int")))


def _with_recovered(dropped: DataFrame) -> DataFrame:
    """``dropped`` with the order's text and the id it was meant to have, null
    where none can be read."""
    body = dropped.withColumn("__body", _body(decode_payload(F.col("value"))))
    body = body.withColumn("__body", F.when(is_single_json_object(F.col("__body")), F.col("__body")))
    keys = F.filter(F.json_object_keys("__body"), lambda k: F.lower(k) == "order_id")
    return body.withColumn("__keys", keys).withColumn("__id", F.when(F.size("__keys") == 1, _order_id(F.col("__body"), F.get("__keys", F.lit(0)))))


def recovered_orders(raw: DataFrame) -> DataFrame:
    """Orders among the records that parsing drops whose id can be read after all.

    The message must be one complete JSON object, or an array of just one, with one
    top-level field named order_id in any case, that holds a plain integer or a
    string of digits within the int range. All other fields are read as ever, and
    nothing else is repaired. A row per recovered record: its position in the topic
    and the order's fields. Records that parsing keeps never appear.
    """
    found = _with_recovered(invalid_records(raw)).where("__id is not null")
    others = [f for f in ORDER_FIELDS if f != "order_id"]
    order = found.withColumn("order", parse_order(F.col("__body"), order_schema(others)))
    return order.select(*POSITION, F.col("__id").alias("order_id"), *[F.col("order")[f].alias(f) for f in others])


def unrecovered_records(raw: DataFrame) -> DataFrame:
    """The dropped records that :func:`recovered_orders` can't help, unchanged."""
    return _with_recovered(invalid_records(raw)).where("__id is null").select(*RAW_FIELDS)

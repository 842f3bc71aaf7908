"""From topic records to parsed orders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tiffin.functions.payload import decode_payload, parse_order
from tiffin.operators.quality import VALID_JSON_PARSE, Expectation, expect_or_drop
from tiffin.schemas import ORDER_FIELDS, RAW_FIELDS, order_schema

POSITION = ["topic", "partition", "offset"]


def decode_payloads(raw: DataFrame) -> DataFrame:
    """Each record's position and its message bytes read as UTF-8 text."""
    return raw.select(*POSITION, decode_payload(F.col("value")).alias("text"))


def with_parsed_order(raw: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """``raw`` plus a struct column ``order`` parsed from ``value``.

    ``fields`` limits the parse to the order fields a job reads; the others
    are skipped by the parser instead of being converted and dropped. A
    field's value does not depend on which other fields are parsed.
    """
    return raw.withColumn("order", parse_order(decode_payload(F.col("value")), order_schema(fields)))


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Every record, none dropped: position, the seven parsed fields and
    ``valid`` (whether rule valid_json_parse keeps it), for auditing."""
    parsed = with_parsed_order(raw)
    return parsed.select(
        *POSITION,
        *[F.col("order").getField(f).alias(f) for f in ORDER_FIELDS],
    ).withColumn("valid", VALID_JSON_PARSE.holds())


def parse_order_records(
    raw: DataFrame,
    observation: Observation | str | None = None,
    keep: list[str] | None = None,
    rules: list[Expectation] | None = None,
    fields: list[str] | None = None,
) -> DataFrame:
    """The parsed table's rows: records whose text parses to an order id.

    ``keep`` names raw columns to carry next to the seven order fields (for
    example ``partition`` and ``offset``); the parsed table itself has none.
    ``fields`` limits the order fields returned (``order_id`` is always
    parsed, since the rule reads it).

    The rule's kept and dropped counts are always observed, under
    ``observation`` when given (a streaming query reports them in its
    progress under that name) and otherwise under a name unique to this
    call. Observing also keeps the rule's filter above the parse: pushed
    below it, the filter would make Spark parse every message twice.
    """
    keep = keep or []
    rules = rules or [VALID_JSON_PARSE]
    wanted = ORDER_FIELDS if fields is None else [f for f in ORDER_FIELDS if f in set(fields) | {"order_id"}]
    parsed = with_parsed_order(raw, wanted).select(
        *keep, *[F.col("order").getField(f).alias(f) for f in wanted]
    )
    name = observation or "_".join([r.name for r in rules] + [uuid.uuid4().hex[:8]])
    return expect_or_drop(parsed, rules, name)


def invalid_records(raw: DataFrame) -> DataFrame:
    """The raw records rule valid_json_parse drops, unchanged, all columns."""
    with_id = with_parsed_order(raw, ["order_id"]).withColumn("order_id", F.col("order.order_id"))
    return with_id.where(~VALID_JSON_PARSE.holds()).select(*RAW_FIELDS)


def order_ids(raw: DataFrame) -> DataFrame:
    """Each record's parsed ``order_id`` (null where rule valid_json_parse
    would drop it), parsing nothing else."""
    return with_parsed_order(raw, ["order_id"]).select(F.col("order.order_id").alias("order_id"))

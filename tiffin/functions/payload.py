"""Message bodies: bytes to text, text to an order struct, and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.schemas import ORDER_SCHEMA

# The JSON white space characters (space, tab, line feed, carriage return).
JSON_WHITESPACE = " \t\n\r"

# Parser options that make from_json accept standard JSON only. Spark's
# defaults also take single-quoted strings and NaN/Infinity, which are not JSON.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def decode_payload(value: Column) -> Column:
    """Message bytes read as UTF-8 text, unchanged: nothing trimmed or unescaped."""
    return value.cast("string")


def body_digest(value: Column) -> Column:
    """32 bytes that stand for a message body wherever bodies are compared, so
    that a shuffle carries no whole message."""
    return F.unhex(F.sha2(value, 256))


def is_single_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON object, with optional
    surrounding JSON white space; false for anything else, null included.

    Write the text as ``V R``: its first JSON value ``V`` and the rest
    ``R``. Wrapped as ``[V R]`` it is a one-element array only when ``R`` is
    blank or starts with ``]``; wrapped as ``[V R,0]`` it is a two-element
    array only when ``R`` is blank or starts with ``,``. Both hold exactly
    when ``R`` is blank, so the two counts reject cut-off text and any
    trailing content. The first non-blank character pins ``V`` to an object.
    Bytes that are not UTF-8 never count as JSON.
    """
    return F.coalesce(F.is_valid_utf8(text) & starts_an_object(text) & is_single_json_value(text), F.lit(False))


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON value of any kind
    (see :func:`is_single_json_object`); null for null text."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    nothing_after = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & nothing_after, F.lit(False))


def starts_an_object(text: Column) -> Column:
    """True when the first character after JSON white space is ``{``."""
    return F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith("{")


def parse_order(text: Column, schema: StructType = ORDER_SCHEMA) -> Column:
    """Parse order text into a struct with ``schema``'s fields.

    Only exactly one complete JSON object parses; for anything else every
    field is null. Names match case-sensitively, missing fields are null and
    extra fields are ignored. A value of the wrong type (a quoted or
    fractional number, an integer beyond the field's range) nulls that field
    alone, inside array elements too. The struct itself is null where the
    text does not parse, so each of its fields reads as null.

    Without the guard, ``from_json`` keeps the fields read before a cut in
    the text, so whether a cut-off message kept its id would depend on where
    it was cut and on how the optimizer split the parse. The guard tokenizes
    the text once more, the price of a result that does not depend on the plan.
    Reading a single field lets Spark prune the parse to that field.
    """
    return F.from_json(F.when(is_single_json_object(text), text), schema, STRICT_JSON_OPTIONS)


def encode_order(order: Column) -> Column:
    """Serialize an order struct as UTF-8 JSON bytes.

    Null fields are omitted and null array elements are written as null, so
    parsing the bytes with :func:`parse_order` gives back the same struct.
    """
    return F.encode(F.to_json(order), "UTF-8")

"""Column expressions: the per-row logic, built from Spark's own functions.

Everything here returns a ``Column`` and runs inside the JVM, so batch and
streaming plans share it and no row ever goes through Python.
"""

from tiffin.functions.payload import decode_payload, encode_order, is_single_json_object, parse_order
from tiffin.functions.items import item_quantity_totals
from tiffin.functions.times import format_epoch
from tiffin.functions.typed import parse_typed_quantity
from tiffin.functions.ids import stable_order_id

__all__ = [
    "decode_payload",
    "encode_order",
    "format_epoch",
    "is_single_json_object",
    "item_quantity_totals",
    "parse_order",
    "parse_typed_quantity",
    "stable_order_id",
]

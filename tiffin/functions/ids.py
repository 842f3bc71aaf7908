"""Order ids for drafts that do not carry one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.menu import ORDER_ID_RANGE


def stable_order_id(draft_id: Column) -> Column:
    """A six-digit order id that depends on ``draft_id`` alone.

    Reruns give the same id. Like the form's random ids, different drafts
    can share one: ids are not keys.
    """
    low, high = ORDER_ID_RANGE
    span = high - low + 1
    return (F.pmod(F.xxhash64(draft_id), F.lit(span)) + F.lit(low)).cast("int")

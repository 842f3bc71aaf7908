"""Reports on what the pipeline keeps silently: dirt it passes through,
ids that collide, messages delivered twice.

None of these change a table; they make the pipeline's blind spots visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.payload import (
    STRICT_JSON_OPTIONS,
    body_digest,
    decode_payload,
    is_single_json_value,
    starts_an_object,
)
from tiffin.functions.times import format_epoch, format_epoch_day
from tiffin.menu import DEFAULT_MENU, PARTY_SIZE_RANGE, PAYMENT_MODES, TABLE_IDS, Menu
from tiffin.operators.parse import invalid_records

QUANTITY_LIMITS = (1, 50)


def amount_mismatches(wide: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """Wide rows whose ``amount`` is null or differs from the sum of
    ``<Item>_Q × <Item>_P`` (``items_total``). Reports, corrects nothing."""
    items_total: Column = F.lit(0).cast("bigint")
    for i in menu:
        items_total = items_total + F.col(i.quantity_column).cast("bigint") * F.col(
            i.price_column
        ).cast("bigint")
    return (
        wide.withColumn("items_total", items_total)
        .where(F.col("amount").isNull() | (F.col("amount").cast("bigint") != F.col("items_total")))
        .select("order_id", "table_id", "payment_mode", "amount", "items_total", "timestamp_standard")
    )


def flag_order_domains(parsed: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """Per parsed row: order_id and six never-null flags for values the
    order form could not have produced. Comparisons are exact."""
    low, high = PARTY_SIZE_RANGE
    q_low, q_high = QUANTITY_LIMITS
    items = F.col("items")

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(True))

    bad_item = F.exists(
        items,
        lambda e: e.isNull() | e.getField("name").isNull() | ~e.getField("name").isin(menu.names),
    )
    bad_quantity = F.exists(
        items,
        lambda e: e.isNotNull()
        & (
            e.getField("quantity").isNull()
            | (e.getField("quantity") < q_low)
            | (e.getField("quantity") > q_high)
        ),
    )
    return parsed.select(
        "order_id",
        flag(~F.col("table_id").isin(TABLE_IDS)).alias("bad_table"),
        flag(~F.col("payment_mode").isin(PAYMENT_MODES)).alias("bad_payment"),
        flag(~F.col("customer_per_order").between(low, high)).alias("party_out_of_range"),
        (items.isNull() | ~F.exists(items, lambda e: e.isNotNull())).alias("empty_items"),
        F.coalesce(bad_item, F.lit(False)).alias("bad_item"),
        F.coalesce(bad_quantity, F.lit(False)).alias("bad_quantity"),
    )


def off_menu_items(parsed: DataFrame, menu: Menu = DEFAULT_MENU) -> DataFrame:
    """Per item name that is not exactly on the menu (null is its own group):
    elements using it and the sum of their non-null quantities."""
    elements = parsed.select(F.explode("items").alias("e")).where(F.col("e").isNotNull())
    off = elements.where(~F.coalesce(menu.contains(F.col("e.name")), F.lit(False)))
    return off.groupBy(F.col("e.name").alias("name")).agg(
        F.count(F.lit(1)).alias("elements"),
        F.sum(F.col("e.quantity").cast("bigint")).alias("quantity"),
    )


def order_id_collisions(kept: DataFrame) -> DataFrame:
    """Order ids carried by at least two different message bodies.

    ``kept`` has ``order_id`` and the raw ``value`` bytes. The first
    aggregation is keyed by (id, body), so a hot id is spread over many
    tasks and exact copies collapse map-side before any shuffle; the second
    one only counts small rows per id. Bodies are compared by their SHA-256
    digest, so the shuffle carries 32 bytes per body instead of the body
    itself; two different bodies sharing a digest is not a practical concern.
    """
    per_body = kept.groupBy("order_id", body_digest(F.col("value")).alias("body")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_body.groupBy("order_id")
        .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("payloads"))
        .where(F.col("payloads") >= 2)
    )


def repeated_deliveries(kept: DataFrame) -> DataFrame:
    """Message bodies (exact bytes) found at two or more distinct positions.

    Identical rows at one position (a record landed twice) count once.
    Positions are counted by the bodies' digests; only the few bodies found
    repeated are then looked up.
    """
    body = body_digest(F.col("value")).alias("body")
    positions = kept.select(body, "topic", "partition", "offset").distinct()
    repeated = positions.groupBy("body").agg(F.count(F.lit(1)).alias("deliveries")).where(F.col("deliveries") >= 2)
    return kept.select("value", body).join(repeated, "body").select("value", "deliveries").distinct()


def approx_distinct_order_ids(kept: DataFrame, log_size: int = 14) -> DataFrame:
    """records (exact row count) and ids (estimate of the distinct non-null
    order ids from a HyperLogLog sketch of ``2**log_size`` cells, by default
    within 1 % or so)."""
    sketch = F.hll_sketch_agg("order_id", log_size)
    return kept.agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("ids"),
    )


def lost_records(raw: DataFrame) -> DataFrame:
    """Per topic partition, the offsets missing between the first and the last
    one landed, and in how many unbroken runs (``gaps``) they lie.

    Each record marks its own offset and the next one. A landed offset that no
    record before it marks begins a run of landed ones, and there is one gap
    fewer than such runs. Marks are grouped by offset, so a partition that
    holds most records is spread over all tasks; nothing is sorted.
    """
    own = F.struct(F.col("offset"), F.lit(True).alias("landed"), F.lit(False).alias("follows"))
    following = F.struct(
        F.try_add(F.col("offset"), F.lit(1)).alias("offset"), F.lit(False).alias("landed"), F.lit(True).alias("follows")
    )
    marks = raw.select("topic", "partition", F.inline(F.array(own, following)))
    offsets = marks.groupBy("topic", "partition", "offset").agg(
        F.max("landed").alias("landed"), F.max("follows").alias("follows")
    )
    runs = (
        offsets.where("landed")
        .groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(~F.col("follows")).alias("runs"),
        )
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return runs.select(
        "topic", "partition", "first_offset", "last_offset", "records", missing.alias("missing"), (F.col("runs") - 1).alias("gaps")
    )


def format_order_times(kept: DataFrame, zone: str, keep: list[str] | None = None) -> DataFrame:
    """The order's own epoch seconds, uncorrected, as text in UTC and in ``zone``."""
    keep = keep or []
    return kept.select(
        *keep,
        "timestamp",
        format_epoch(F.col("timestamp"), "UTC").alias("time_utc"),
        format_epoch(F.col("timestamp"), zone).alias("time_local"),
    )


LATE_AFTER_SECONDS = 3600


def late_arrivals(kept: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of broker time: records, how many reached the topic more
    than ``late_after`` seconds after the order's own time, and the largest
    such delay in seconds. Records without an order time count as records
    only. ``kept`` has the raw ``timestamp`` (broker time) as ``broker_time``
    and the order's epoch seconds as ``timestamp``.
    """
    broker_seconds = F.unix_seconds(F.col("broker_time"))
    # Only an order time far before any calendar makes the difference overflow.
    longest = F.when(F.col("timestamp").isNotNull() & broker_seconds.isNotNull(), F.lit((1 << 63) - 1))
    delay = F.coalesce(F.try_subtract(broker_seconds, F.col("timestamp")), longest)
    late = delay > F.lit(late_after)
    day = format_epoch_day(broker_seconds, "UTC")
    return kept.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, delay)).alias("max_delay_seconds"),
    )


# Why rule valid_json_parse drops a record, checked in this order.
DROP_REASONS = [
    "null_value",
    "empty_value",
    "not_utf8",
    "not_json",
    "not_object",
    "order_id_missing",
    "order_id_null",
    "order_id_quoted",
    "order_id_not_whole",
    "order_id_out_of_range",
    "order_id_wrong_type",
]


def drop_reasons(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """For each record rule valid_json_parse drops: ``keep`` raw columns and
    ``reason``, the first of :data:`DROP_REASONS` that applies.

    The id's JSON type comes from parsing it as a VARIANT; a key that is
    present but cannot be read strictly (single quotes, NaN) counts as not
    JSON, as the strict parser rejects the whole text.
    """
    keep = keep or []
    value = F.col("value")
    text = decode_payload(value)
    id_as_variant = F.from_json(text, "order_id variant", STRICT_JSON_OPTIONS).getField("order_id")
    id_type = F.schema_of_variant(id_as_variant)
    has_id_key = F.array_contains(F.json_object_keys(text), F.lit("order_id"))
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.length(value) == 0, F.lit("empty_value"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(~is_single_json_value(text), F.lit("not_json"))
        .when(~starts_an_object(text), F.lit("not_object"))
        .when(~F.coalesce(has_id_key, F.lit(False)), F.lit("order_id_missing"))
        .when(id_as_variant.isNull(), F.lit("not_json"))
        .when(id_type == "VOID", F.lit("order_id_null"))
        .when(id_type == "STRING", F.lit("order_id_quoted"))
        .when(id_type.startswith("DECIMAL") | id_type.isin("DOUBLE", "FLOAT"), F.lit("order_id_not_whole"))
        .when(id_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("order_id_out_of_range"))
        .otherwise(F.lit("order_id_wrong_type"))
    )
    return invalid_records(raw).select(*keep, reason.alias("reason"))


def drop_reason_counts(raw: DataFrame) -> DataFrame:
    """Records dropped by rule valid_json_parse, per reason."""
    return drop_reasons(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))

"""Reading a quantity typed into the order form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal with optional fraction and optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_typed_quantity(text: Column) -> Column:
    """A struct (quantity int, bad boolean) for a typed quantity.

    A null entry is the form's default, 0, and not bad. Otherwise leading and
    trailing spaces are removed; a number is truncated toward zero (2.7 gives
    2, -1.5 gives -1, 1e2 gives 100). Any other text, and a number whose
    truncated value does not fit an int, is bad with a null quantity.
    """
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(NUMBER_PATTERN), _truncate_to_int(trimmed))
    quantity = F.when(text.isNull(), F.lit(0)).otherwise(value)
    return F.struct(quantity.alias("quantity"), (text.isNotNull() & value.isNull()).alias("bad"))


def _truncate_to_int(number_text: Column) -> Column:
    """Truncate validated number text toward zero; null when outside the int range.

    The digits before the decimal point are taken from the text, since a
    number type would round long fractions first.
    """
    mantissa = F.regexp_extract(number_text, r"^[+-]?([0-9.]+)", 1)
    before = F.substring_index(mantissa, ".", 1)
    digits = F.regexp_replace(mantissa, r"\.", "")
    significant = F.regexp_replace(digits, "^0+", "")
    exponent = F.regexp_extract(number_text, r"[eE]\+?(-?[0-9]+)$", 1)
    far = F.when(exponent.startswith("-"), F.lit(-(10**12))).otherwise(F.lit(10**12))
    shift = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(exponent.try_cast("int").cast("bigint"), far))
    n_whole = F.length(before) + shift - (F.length(digits) - F.length(significant))
    size = F.least(F.greatest(n_whole, F.lit(0)), F.lit(11)).cast("int")
    whole = F.rpad(significant.substr(F.lit(1), size), size, F.lit("0")).try_cast("bigint")
    value = F.when((significant == "") | (n_whole <= 0), F.lit(0)).when(n_whole <= 10, whole)
    return F.when(number_text.startswith("-"), -value).otherwise(value).try_cast("int")

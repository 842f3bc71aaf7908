"""Rendering epoch seconds as text in an explicit time zone.

Nothing here depends on the session time zone. Epoch seconds become the
UTC wall clock by plain arithmetic on a zone-less timestamp, are converted
from UTC (which has no gaps or repeated hours) to the target zone, and are
written out as text without passing through a zoned timestamp again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"

# Seconds in 400 years of the calendar, and a safe bound of the timestamp type.
_CYCLE_SECONDS = 12_622_780_800
_TIMESTAMP_SECONDS = 9_000_000_000_000


def wall_clock(seconds: Column, zone: str = "UTC") -> Column:
    """The wall-clock time in ``zone`` at epoch ``seconds``, as a TIMESTAMP_NTZ."""
    utc = F.timestamp_add("SECOND", seconds, F.to_timestamp_ntz(F.lit(_EPOCH)))
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def format_epoch(seconds: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in ``zone`` for epoch seconds. A null stays
    null; years past 9999 (epoch milliseconds read as seconds) are written
    with a leading ``+``.

    Any bigint has a text. The calendar repeats every 400 years, so a time
    beyond the timestamp type's range is written as the same time of an early
    cycle, with its own year.
    """
    near = F.when(seconds.between(-_TIMESTAMP_SECONDS, _TIMESTAMP_SECONDS), seconds)
    in_cycle = F.pmod(seconds, F.lit(_CYCLE_SECONDS))
    cycles = ((seconds.cast("decimal(20,0)") - in_cycle) / F.lit(_CYCLE_SECONDS)).cast("bigint")
    early = wall_clock(in_cycle, zone).cast("string")
    year = early.substr(1, 4).cast("bigint") + 400 * cycles
    far = F.concat(F.when(year > 0, "+").otherwise(""), year.cast("string"), early.substr(5, 15))
    return F.coalesce(wall_clock(near, zone).cast("string"), far)


def format_epoch_hour(seconds: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:00:00`` in ``zone``: the hour the time falls in."""
    text = format_epoch(seconds, zone)
    return F.concat(text.substr(F.lit(1), F.length(text) - 5), F.lit("00:00"))


def format_epoch_day(seconds: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd`` in ``zone``: the day the time falls on."""
    text = format_epoch(seconds, zone)
    return text.substr(F.lit(1), F.length(text) - 9)

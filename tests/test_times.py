"""Times render in an explicit zone, whatever the session's zone."""

import pytest
from pyspark.sql import functions as F

from tiffin.functions.times import format_epoch, format_epoch_day, format_epoch_hour

# (epoch seconds, UTC, New York, Kolkata)
CASES = [
    (1700000000, "2023-11-14 22:13:20", "2023-11-14 17:13:20", "2023-11-15 03:43:20"),
    (1700000000000, "+55840-11-08 22:13:20", "+55840-11-08 17:13:20", "+55840-11-09 03:43:20"),
    # the hour New York repeats when summer time ends
    (1699162200, "2023-11-05 05:30:00", "2023-11-05 01:30:00", "2023-11-05 11:00:00"),
    (1699165800, "2023-11-05 06:30:00", "2023-11-05 01:30:00", "2023-11-05 12:00:00"),
    # a UTC time whose digits fall in New York's spring-forward gap
    (1772937978, "2026-03-08 02:46:18", "2026-03-07 21:46:18", "2026-03-08 08:16:18"),
    # microseconds, beyond the timestamp type
    (1700000000000000, "+53872825-06-17 22:13:20", "+53872825-06-17 18:13:20", "+53872825-06-18 03:43:20"),
    (-1, "1969-12-31 23:59:59", "1969-12-31 18:59:59", "1970-01-01 05:29:59"),
    (None, None, None, None),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_format_epoch(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "ts long")
        ts = F.col("ts")
        got = df.select(
            format_epoch(ts),
            format_epoch(ts, "America/New_York"),
            format_epoch(ts, "Asia/Kolkata"),
            format_epoch_hour(ts),
            format_epoch_day(ts),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for (seconds, utc, ny, ist), row in zip(CASES, got):
        hour = None if utc is None else utc[:-5] + "00:00"
        day = None if utc is None else utc[:-9]
        assert tuple(row) == (utc, ny, ist, hour, day), seconds


def test_every_bigint_has_a_text(spark):
    df = spark.createDataFrame([(-(1 << 63),), ((1 << 63) - 1,)], "ts long")
    first, last = (r[0] for r in df.select(format_epoch(F.col("ts"), "Asia/Kolkata")).collect())
    assert first.startswith("-292277") and last.startswith("+292277")

"""Time conversions.  Every result is ``timestamp_ntz`` (wall-clock, no zone)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_ntz() -> Column:
    return F.lit(EPOCH).cast("timestamp_ntz")


def floor_div(col: Column, n: int) -> Column:
    """Exact integer floor division of a long column."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def from_epoch(col: Column, unit: str = "ms", positive_only: bool = True) -> Column:
    """Epoch milli- or microseconds to a UTC wall-clock time, truncated to seconds.

    Values that are NULL or, with ``positive_only``, zero or negative give NULL.
    Independent of the session time zone.
    """
    per_second = {"ms": 1000, "us": 1_000_000, "s": 1}[unit]
    seconds = floor_div(col, per_second)
    ts = F.timestamp_add("SECOND", seconds, epoch_ntz())
    return F.when(col > 0, ts) if positive_only else F.when(col.isNotNull(), ts)


def parse_event_time(col: Column) -> Column:
    """First 19 characters read strictly as ``yyyy-MM-dd HH:mm:ss``; else NULL.

    Parsed with an explicit UTC offset and rebuilt from epoch seconds, so the result
    does not depend on the session time zone.
    """
    head = F.substring(col, 1, 19)
    instant = F.try_to_timestamp(F.concat(head, F.lit(" +0000")), F.lit(TIME_FORMAT + " Z"))
    secs = F.unix_seconds(instant)
    return F.when(F.length(head) == 19, F.timestamp_add("SECOND", secs, epoch_ntz()))


def format_time(col: Column) -> Column:
    return F.date_format(col, TIME_FORMAT)


def elapsed(start: Column, end: Column, unit: str = "hour", floor_zero: bool = False) -> Column:
    """Time from ``start`` to ``end`` in hours or days, half-up to 2 places.

    Uses the exact difference in microseconds.
    """
    per_unit = {"hour": 3_600_000_000, "day": 86_400_000_000}[unit]
    micros = F.timestamp_diff("MICROSECOND", start, end).cast("decimal(20,0)")
    value = F.round(micros / F.lit(per_unit).cast("decimal(12,0)"), 2)
    if floor_zero:
        value = F.greatest(value, F.lit(0).cast("decimal(18,2)"))
    return value.cast("decimal(18,2)")


def day_text(col: Column) -> Column:
    """``yyyyMMdd`` text of a time."""
    return F.date_format(col, "yyyyMMdd")

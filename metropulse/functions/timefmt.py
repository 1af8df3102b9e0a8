"""Wall-clock time helpers. All feed times are local wall clock without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats the feeds send.
COMPACT_MINUTE = "yyyyMMddHHmm"      # air MSRDATE, warning tmFc
MINUTE = "yyyy-MM-dd HH:mm"          # crowd PPLTN_TIME, FCST_TIME
FRACTION = "yyyy-MM-dd HH:mm:ss.S"   # event STRTDATE, END_DATE
COMPACT_DATE = "yyyyMMdd"            # weather baseDate
COMPACT_TIME = "HHmm"                # weather baseTime


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(c: Column | str, fmt: str) -> Column:
    """Text to TIMESTAMP_NTZ under ``fmt``; null when the text does not match."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")


def day_text(c: Column | str) -> Column:
    """A timestamp's date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def time_text(c: Column | str) -> Column:
    """A timestamp's time of day as ``HH:mm:ss`` text."""
    return F.date_format(_col(c), "HH:mm:ss")


def truncate_to_hour(c: Column | str) -> Column:
    """A TIMESTAMP_NTZ truncated to the hour, still TIMESTAMP_NTZ."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def shift_hours(c: Column | str, hours: int) -> Column:
    """Add whole hours, keeping the timestamp type."""
    return F.timestamp_add("HOUR", F.lit(hours), _col(c))

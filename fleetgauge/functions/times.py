"""Epoch-millisecond arithmetic and formatting. Always uses UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import to_column, integer_divide

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first and last millisecond of the years 1 to 9999.
MIN_DATE_MS = -62_135_596_800_000
MAX_DATE_MS = 253_402_300_799_999


def period_start(time_ms: Column | str, width_ms: int, origin_ms: int = 0) -> Column:
    """Floor a timestamp to the start of its half-open period. Also handles timestamps before the origin."""
    if width_ms < 1:
        raise ValueError(f"a period must be at least 1 ms long, not {width_ms}")
    time_ms = to_column(time_ms)
    return time_ms - F.pmod(
        time_ms - origin_ms if origin_ms else time_ms, F.lit(width_ms)
    )


def utc_date(time_ms: Column | str) -> Column:
    """Return the UTC date, or null if the timestamp is out of range."""
    return F.date_from_unix_date(
        integer_divide(period_start(time_ms, DAY_MS), DAY_MS).try_cast("int")
    )


def _split_duration(span_ms: Column) -> tuple[Column, Column, Column]:
    return (
        integer_divide(span_ms, HOUR_MS),
        integer_divide(span_ms, MINUTE_MS) % 60,
        integer_divide(span_ms, SECOND_MS) % 60,
    )


def format_timestamp(time_ms: Column | str) -> Column:
    """Format as ``4-Oct-2024 01:05:09``, or ``N/A`` if the timestamp is null, non-positive or out of range."""
    time_ms = to_column(time_ms)
    date = utc_date(time_ms)
    parts = (
        F.day(date),
        F.monthname(date),
        F.year(date),
        *_split_duration(time_ms % DAY_MS),
    )
    formatted = F.format_string("%d-%s-%d %02d:%02d:%02d", *parts)
    return F.when((time_ms > 0) & date.isNotNull(), formatted).otherwise("N/A")


def format_duration(span_ms: Column | str) -> Column:
    """Format as ``26hrs, 2mins, 3sec``, omitting zero hours or minutes, or ``N/A`` for a null or negative duration."""
    span_ms = to_column(span_ms)
    hours, minutes, seconds = _split_duration(span_ms)
    formatted = F.concat_ws(
        ", ",
        F.when(hours > 0, F.concat(hours, F.lit("hrs"))),
        F.when(minutes > 0, F.concat(minutes, F.lit("mins"))),
        F.concat(seconds, F.lit("sec")),
    )
    return F.when(span_ms >= 0, formatted).otherwise("N/A")

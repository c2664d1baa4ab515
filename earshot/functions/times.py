"""Date and time expressions.

Timestamps in this package are timezone-naive and represent UTC. Unlike ``date_format`` or ``timestampdiff``,
nothing here depends on the session time zone, so results are the same on every cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from earshot.functions.columns import ColumnOrName, as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Epoch milliseconds of 0001-01-02 and 9999-12-31: the range with a four-digit year in every time zone.
_EPOCH_MS_RANGE = (-62_135_510_400_000, 253_402_214_400_000)
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(day_of(timestamp), "week")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


@cache
def _zone_names() -> str:
    """Return the comma-separated IANA time zones that Spark supports. Python's own list may differ."""
    java = SparkSession.active()._jvm.java
    return java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())


def zone_or_utc(tz: ColumnOrName) -> Column:
    """Return the time zone name if it is supported, otherwise ``UTC``."""
    return F.when(F.find_in_set(tz, F.lit(_zone_names())) > 0, as_column(tz)).otherwise(
        "UTC"
    )


def local_time(timestamp: ColumnOrName, tz: Column | str) -> Column:
    """Convert a UTC timestamp to local time in ``tz``, a time zone name or a column of names."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), timestamp)


def local_day(timestamp: ColumnOrName, tz: Column | str = "UTC") -> Column:
    """Convert a UTC timestamp to the local date in ``tz``."""
    is_utc = isinstance(tz, str) and tz == "UTC"
    return day_of(timestamp if is_utc else local_time(timestamp, tz))


def epoch_day(milliseconds: ColumnOrName, tz: Column | str = "UTC") -> Column:
    """Format epoch milliseconds as a ``yyyy-MM-dd`` date in ``tz``; return null if out of range."""
    epoch_ms = as_column(milliseconds)
    timestamp = F.expr(_EPOCH) + F.expr("INTERVAL 1 MILLISECOND") * epoch_ms
    return F.when(
        epoch_ms.between(*_EPOCH_MS_RANGE), local_day(timestamp, tz).cast("string")
    )


def clock_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``HH:mm``."""
    return F.substring(as_column(timestamp).cast("string"), 12, 5)


def time_tag(timestamp: ColumnOrName) -> Column:
    """The moment as ``yyyyMMdd-HHmmss``, the form in which runs are tagged."""
    return F.translate(
        F.substring(as_column(timestamp).cast("string"), 1, 19), " -:", "-"
    )


def parse_date(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any time and offset that follow.

    Falls back to ``formats``, which are Spark date patterns without a time zone. Returns
    null if no format matches or the date is invalid.
    """
    iso_date = F.regexp_extract(text, r"\A(?!0000)\d{4}-\d\d-\d\d", 0).try_cast("date")
    return F.coalesce(iso_date, *(F.try_to_date(text, pattern) for pattern in formats))


def parse_display_timestamp(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Parse strings like ``Mar 7, 2024`` and ``3:05 PM`` into a timestamp; return null if either is invalid."""
    date_pattern = rf"\A({'|'.join(_MONTHS)}) (\d\d?), (?!0000)(\d{{4}})\z"
    time_pattern = r"\A(1[0-2]|0?[1-9]):([0-5]\d) ([AP]M)\z"
    month, day, year = (
        F.regexp_extract(date, date_pattern, group) for group in (1, 2, 3)
    )
    hour, minute, am_pm = (
        F.regexp_extract(time, time_pattern, group) for group in (1, 2, 3)
    )
    timestamp = F.try_make_timestamp_ntz(
        year.cast("int"),
        F.find_in_set(month, F.lit(",".join(_MONTHS))),
        day.cast("int"),
        hour.cast("int") % 12 + F.when(am_pm == "PM", 12).otherwise(0),
        minute.cast("int"),
        F.lit(0),
    )
    return F.when(
        as_column(date).rlike(date_pattern) & as_column(time).rlike(time_pattern),
        timestamp,
    )

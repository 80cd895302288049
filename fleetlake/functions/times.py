"""Timestamp expressions that are independent of the session time zone.

Feeds report times without a zone, so all timestamps are ``timestamp_ntz``. Spark's ``date_trunc``,
``date_format`` and ``timestampdiff`` use the session time zone and shift values around daylight
saving transitions; the expressions here return the same result in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    format_string,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    try_make_timestamp_ntz,
    unix_date,
    when,
    year,
)

CALENDAR_PARTS = {
    "year": year,
    "month": month,
    "day": dayofmonth,
    "hour": hour,
    "minute": minute,
}


def parse_compact_minute(text: Column) -> Column:
    """Parse a timestamp in the exact format ``yyyyMMdd HH:mm``; return null if invalid."""
    matches_format = text.rlike(r"^(?!0000)\d{8} \d\d:\d\d\z")
    spans = [(1, 4), (5, 2), (7, 2), (10, 2), (13, 2)]
    parts = [text.substr(start, length).try_cast("int") for start, length in spans]
    return when(matches_format, try_make_timestamp_ntz(*parts, lit(0)))


def parse_iso_minute(text: Column) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-ddTHH:mm``; return null if invalid."""
    matches_format = text.rlike(r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z")
    return when(matches_format, text.try_cast("timestamp_ntz"))


def calendar_parts(time: Column) -> dict[str, Column]:
    """Return the integer columns ``year`` through ``minute`` as a dict for ``withColumns``."""
    return {name: extract_part(time) for name, extract_part in CALENDAR_PARTS.items()}


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return make_dt_interval(lit(0), lit(count))


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + hours(hour(time))


def epoch_day(time: Column) -> Column:
    """Return days since the Unix epoch. Unlike a date, this converts to Python for any year."""
    return unix_date(time.cast("date"))


def hour_number(time: Column) -> Column:
    """Return whole hours since the Unix epoch, for window range frames and compact keys."""
    return epoch_day(time).cast("long") * 24 + hour(time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, rounded towards negative infinity."""
    return floor((end - start).cast("decimal(20,6)") / 60).cast("long")


def day_folder(time: Column) -> Column:
    """Return a zero-padded partition path such as ``year=2026/month=07/day=05``."""
    return format_string(
        "year=%04d/month=%02d/day=%02d", year(time), month(time), dayofmonth(time)
    )


def hour_folder(time: Column) -> Column:
    """Return a zero-padded partition path such as ``year=2026/month=07/day=05/hour=09``."""
    return format_string("%s/hour=%02d", day_folder(time), hour(time))

"""Helpers for the registers' time formats: epoch days, epoch seconds and YYYYMMDD strings.

Only numeric and date arithmetic is used, so results are independent of the session time zone.
Functions take a column name, or any SQL expression, and return a SQL expression.
"""

from __future__ import annotations

HOUR = 3600
DAY = 24 * HOUR

# Eight digits at the start of the string, with month 01-12 and day 01-31.
_COMPACT_DATE_PATTERN = "^[0-9]{4}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])"


def utc_day(epoch_seconds: str) -> str:
    """Convert epoch seconds to an epoch day in UTC."""
    return f"floor(({epoch_seconds}) / {DAY})"


def within_hours(epoch_seconds: str, hour_range: tuple[int, int]) -> str:
    """Check whether a timestamp falls in the inclusive `hour_range`, which may span midnight."""
    start_hour, end_hour = hour_range
    seconds_since_start = (
        f"pmod({epoch_seconds} % {DAY} - {start_hour * HOUR:d}, {DAY})"
    )
    return f"({seconds_since_start} < {((end_hour - start_hour) % 24 + 1) * HOUR:d})"


def is_weekend(epoch_day: str) -> str:
    """Check whether an epoch day is a Saturday or Sunday. Day 0 was a Thursday."""
    return f"(pmod({epoch_day}, 7) IN (2, 3))"


def date_of(epoch_day: str) -> str:
    """Convert an epoch day to a date; null if the value overflows an int."""
    return f"date_from_unix_date(try_cast({epoch_day} AS int))"


def year_of(epoch_day: str) -> str:
    """Extract the year from an epoch day."""
    return f"year({date_of(epoch_day)})"


def parse_compact_date(text: str) -> str:
    """Parse a leading YYYYMMDD date. Malformed input yields null, never an error.

    The day is an offset from the first of the month, so a day past the month's end rolls over:
    20150431 becomes 2015-05-01.
    """
    year, month, day = (
        f"try_cast(substr({text}, {start}, {length}) AS int)"
        for start, length in ((1, 4), (5, 2), (7, 2))
    )
    date = f"date_add(make_date({year}, {month}, 1), {day} - 1)"
    return f"CASE WHEN {text} RLIKE '{_COMPACT_DATE_PATTERN}' THEN {date} END"

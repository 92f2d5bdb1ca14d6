"""Date and event time helpers. Both are stored as strings, independent of the session time zone."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    replace,
    timestamp_add,
    unix_seconds,
    when,
)

DateLike = str | dt.date

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
_SECONDS_PER_DAY = 86_400


def date_text(date: DateLike) -> str:
    """Format a date as the ``yyyy-MM-dd`` string used for snapshot partitions.

    Converting the argument instead of the column allows predicate pushdown.
    """
    text = date.strftime("%Y-%m-%d") if isinstance(date, dt.date) else date
    if not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(f"Expected a date as yyyy-MM-dd, got {date!r}")
    return text


def today() -> str:
    """Return the current date in UTC."""
    return date_text(dt.datetime.now(dt.UTC))


def matches_date_pattern(text: Column) -> Column:
    """Whether a folder value looks like a date, as opposed to ``tmp`` or ``2025-08-26_copy``."""
    return text.rlike(rf"\A{DATE_PATTERN}\z")


def epoch_second(timestamp: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` string into Unix epoch seconds, or null if invalid."""
    return when(
        timestamp.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"),
        unix_seconds(timestamp.try_cast("timestamp")),
    )


def epoch_day(seconds: Column) -> Column:
    """Convert an :func:`epoch_second` value to whole UTC days since the Unix epoch."""
    return floor(seconds / _SECONDS_PER_DAY)


def format_epoch_day(days: Column) -> Column:
    """Format an :func:`epoch_day` value as ``yyyy-MM-dd``."""
    return date_from_unix_date(days).cast("string")


def format_epoch_second(seconds: Column) -> Column:
    """Format epoch seconds as a UTC timestamp string; the inverse of :func:`epoch_second`."""
    timestamp = timestamp_add(
        "SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(replace(timestamp.cast("string"), lit(" "), lit("T")), lit("Z"))

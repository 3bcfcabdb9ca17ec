"""Date and time helpers. Timestamps are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    datediff,
    lit,
    localtimestamp,
    make_dt_interval,
    to_date,
    trunc,
    year,
)

from shelfwise.functions.columns import ColumnOrName

DateLike = date | str
TimestampLike = datetime | date | str


def moment(value: TimestampLike | None) -> Column:
    """Convert a datetime, date (at midnight) or ISO string to a timestamp; ``None`` means now."""
    if value is None:
        return localtimestamp()
    return lit(str(value)).cast("timestamp_ntz")


def day(value: DateLike | None) -> Column:
    """Convert a date or ISO string to a date column; ``None`` becomes null."""
    return lit(None if value is None else str(value)).cast("date")


def start_of_day(date_col: Column) -> Column:
    return date_col.cast("timestamp_ntz")


def days_before(timestamp: Column, days: int) -> Column:
    """Subtract ``days`` from a timestamp, preserving the time of day."""
    return timestamp - make_dt_interval(lit(days))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(to_date(timestamp), "month")


def month_number(timestamp: ColumnOrName) -> Column:
    """Return the number of months since year 0, so that calendar months can be subtracted."""
    date_col = to_date(timestamp)
    return year(date_col) * 12 + F.month(date_col) - 1


def month_label(month: ColumnOrName) -> Column:
    """Format a date as a year-month string, such as 2023-07."""
    return date_format(month, "yyyy-MM")

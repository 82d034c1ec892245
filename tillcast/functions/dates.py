"""Calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_today() -> date:
    """Return today's date in UTC."""
    return datetime.now(timezone.utc).date()


def shift_month(base_date: date, months: int) -> date:
    """Add `months` to `base_date` and return the first day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of `start` to the month of `end`, inclusive."""
    return [
        shift_month(start, offset)
        for offset in range(12 * (end.year - start.year) + end.month - start.month + 1)
    ]


def month_index(date_col: Column) -> Column:
    """Convert a date to a month index in which consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def utc_date(timestamp_col: Column) -> Column:
    """Convert a timestamp to its UTC calendar date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )

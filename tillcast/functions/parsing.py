"""Strict parsers for raw string columns. Values that do not match the expected format become null.

Spark's casts are too permissive on their own (`2021-1`, `NaN`, `12d`), so a regex validates the format
and the cast validates the value. Results are independent of the session time zone and ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, rtrim, when

_MONTH_PATTERN = r"(?!0000)\d{4}-\d\d"
_DATE_PATTERN = _MONTH_PATTERN + r"-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d(?:\.\d{1,6})?"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Other values, including whitespace-only strings, are unchanged."""
    return when(text != "", text)


def parse_month(text: Column) -> Column:
    """Parse a `yyyy-MM` string as the first day of that month."""
    return when(text.rlike(rf"\A{_MONTH_PATTERN}\z"), text.try_cast("date"))


def parse_day(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` string as a date."""
    return when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string with up to six fractional digits as a UTC timestamp."""
    return when(
        _matches_pattern(text, _TIMESTAMP_PATTERN),
        concat(rtrim(text), lit("Z")).try_cast("timestamp"),
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent."""
    number = text.try_cast("double")
    return when(
        (F.abs(number) < float("inf")) & _matches_pattern(text, _NUMBER_PATTERN), number
    )


def parse_columns(schema: Mapping[str, str]) -> list[Column]:
    """Parse each raw column to its type in `schema`. Integer columns are already typed and pass through."""
    parsers = {
        "string": blank_to_null,
        "date": parse_day,
        "double": parse_number,
        "timestamp": parse_utc_time,
    }
    return [
        parsers[dtype](col(name)).alias(name) if dtype in parsers else col(name)
        for name, dtype in schema.items()
    ]


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")

"""Rounding, forecast error metrics and label formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, rint, try_divide, when

# Sales are stored in thousands of dollars.
THOUSANDS_PER_BILLION = 1_000_000

# A few ULPs: enough to correct a value that floating-point error left just below a rounding midpoint.
_ROUNDING_CORRECTION_FACTOR = 1 + 2.0**-50

# At or above this magnitude, the correction would be a significant fraction of the last digit.
_MAX_CORRECTED_VALUE = 1e14


def round_half_up(value: Column, digits: int) -> Column:
    """Round half away from zero, correcting for floating-point error: 100 * 0.04685 gives 4.69 at two digits.

    Spark's built-in `round` converts each double to a decimal via a string, which is slow, and rounds
    a midpoint down when it was computed as 4.68499... It is only used as a fallback for very large values.
    """
    scale = 10.0**digits
    # Adding zero normalizes -0.0 to 0.0.
    rounded = rint(value * (scale * _ROUNDING_CORRECTION_FACTOR)) / scale + 0.0
    return when(F.abs(value) < _MAX_CORRECTED_VALUE / scale, rounded).otherwise(
        F.round(value, digits)
    )


def relative_error(actual_col: str, predicted_col: str) -> Column:
    """Return |actual - predicted| / |actual| as a fraction, or null if the actual is null or zero."""
    return F.abs(try_divide(col(actual_col) - col(predicted_col), col(actual_col)))


def percent_error(actual_col: str, predicted_col: str) -> Column:
    """Return the absolute error as a percentage of the signed actual, or null if the actual is null or zero."""
    return try_divide(
        100 * F.abs(col(actual_col) - col(predicted_col)), col(actual_col)
    )


def relative_error_reduction(error_before: Column, error_after: Column) -> Column:
    """Return the fractional reduction in error, or null if the initial error is zero."""
    return try_divide(error_before - error_after, error_before)


def billions_label(thousands: Column) -> Column:
    """Format sales in thousands of dollars as billions, e.g. `$0.50B`."""
    billions = round_half_up(thousands / THOUSANDS_PER_BILLION, 2)
    return when(thousands.isNotNull(), format_string("$%.2fB", billions))


def plus_minus_label(fraction: Column) -> Column:
    """Format a fractional error as a percentage, e.g. `±2.0%`."""
    return when(
        fraction.isNotNull(), format_string("±%.1f%%", round_half_up(100 * fraction, 1))
    )

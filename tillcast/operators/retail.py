"""Transform raw retail sales (bronze) into one clean record per series and month (silver)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillcast.domain import (
    CATEGORIES,
    LEGACY_CODES,
    PROVINCES,
    SERIES_MONTH_KEY,
    USABLE_STATUSES,
)
from tillcast.functions.lookups import lookup
from tillcast.functions.parsing import parse_columns
from tillcast.operators.relational import max_per_key
from tillcast.sources import schemas

# Rank a month's pulls by recency; the other columns are only tie-breakers.
PULL_RANKING = ("pulled_at", "value", "status", "naics_description")


def cast_retail(raw: DataFrame) -> DataFrame:
    """Cast raw rows to the bronze schema. Unparseable fields become null and no rows are dropped."""
    return raw.select(*parse_columns(schemas.BRONZE_RETAIL))


def in_scope(
    categories: Sequence[str] = CATEGORIES, provinces: Sequence[str] = PROVINCES
) -> Column:
    """Return a predicate matching raw or typed rows that belong to a forecast series.

    The null checks are explicit because Spark infers them for joins. Including them keeps the filter
    identical for every use of the panel in a plan, so Spark reuses a single scan and shuffle.
    """
    code, geo = col("naics_code"), col("geo")
    return (
        code.isNotNull()
        & geo.isNotNull()
        & code.isin(*categories)
        & geo.isin(*provinces)
    )


def get_latest_pulls(
    bronze: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    provinces: Sequence[str] = PROVINCES,
) -> DataFrame:
    """Return the latest pull for each forecast series and month, regardless of status.

    Can be applied incrementally: running it on its own output plus new pulls matches a full recompute.
    """
    filtered = bronze.filter(
        in_scope(categories, provinces) & col("ref_date").isNotNull()
    )
    return max_per_key(filtered, SERIES_MONTH_KEY, PULL_RANKING).select(
        *schemas.LATEST_PULLS
    )


def find_newer_pulls(pulls: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the series-month keys of `pulls` that are new or outrank the `stored` pull."""
    combined = pulls.withColumn("is_stored", lit(False)).unionByName(
        stored.withColumn("is_stored", lit(True))
    )
    return (
        max_per_key(combined, SERIES_MONTH_KEY, (*PULL_RANKING, "is_stored"))
        .filter("NOT is_stored")
        .select(*SERIES_MONTH_KEY)
    )


def is_usable(statuses: Sequence[str] = USABLE_STATUSES) -> Column:
    """Return a predicate matching rows whose quality flag is null or in `statuses`."""
    return col("status").isNull() | col("status").isin(*statuses)


def filter_usable(
    pulls: DataFrame, statuses: Sequence[str] = USABLE_STATUSES
) -> DataFrame:
    """Keep rows whose quality flag is null or in `statuses`."""
    return pulls.filter(is_usable(statuses))


def clean_retail(
    bronze: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    provinces: Sequence[str] = PROVINCES,
) -> DataFrame:
    """Build the silver panel. Months whose latest pull is unusable are dropped, with no fallback to older pulls."""
    return filter_usable(get_latest_pulls(bronze, categories, provinces)).select(
        *schemas.SILVER_RETAIL
    )


def clean_with_legacy_codes(bronze: DataFrame) -> DataFrame:
    """Build the silver panel, backfilling months that exist only under a category's legacy code."""
    panel = clean_retail(bronze, categories=(*CATEGORIES, *LEGACY_CODES))
    mapped_code = lookup(col("naics_code"), LEGACY_CODES)
    remapped = panel.withColumns(
        {
            "original_code": col("naics_code"),
            "is_current": mapped_code.isNull(),
            "naics_code": coalesce(mapped_code, col("naics_code")),
        }
    )
    order_cols = ("is_current", "original_code", "naics_description", "value", "status")
    return max_per_key(remapped, SERIES_MONTH_KEY, order_cols).select(
        *schemas.SILVER_RETAIL, "original_code"
    )


def diff_batch_and_stream(batch: DataFrame, streamed: DataFrame) -> DataFrame:
    """Return the series and months where the batch panel and streaming view differ, including stream duplicates."""
    batch_values = batch.select(
        *SERIES_MONTH_KEY,
        lit(1).cast("bigint").alias("batch_rows"),
        col("value").alias("batch_value"),
    )
    stream_stats = streamed.groupBy(*SERIES_MONTH_KEY).agg(
        count("*").alias("stream_rows"),
        count("value").alias("known"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    value = col("batch_value")
    stream_rows = col("stream_rows")
    all_equal = (
        value.eqNullSafe(col("lowest"))
        & value.eqNullSafe(col("highest"))
        & (value.isNull() | (col("known") == stream_rows))
    )
    diff_type = (
        when(stream_rows == 0, "batch_only")
        .when(col("batch_rows") == 0, "stream_only")
        .when(~all_equal, "value_differs")
        .when(stream_rows > 1, "repeated")
    )
    return (
        batch_values.join(stream_stats, list(SERIES_MONTH_KEY), "full")
        .fillna(0, ["batch_rows", "stream_rows"])
        .select(
            *SERIES_MONTH_KEY,
            "batch_rows",
            "stream_rows",
            "batch_value",
            diff_type.alias("difference"),
        )
        .filter(col("difference").isNotNull())
    )

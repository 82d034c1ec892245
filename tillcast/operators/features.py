"""Feature engineering. Each month's features use only earlier months to prevent target leakage.

All inputs have one row per series and month. Series length is therefore bounded by the date
range, and window partitions stay small regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from tillcast.domain import (
    CATEGORIES,
    FEATURES,
    HOLDOUT_MONTHS,
    PROVINCES,
    SERIES_KEY,
    SERIES_MONTH_KEY,
)
from tillcast.functions.dates import month_index
from tillcast.functions.lookups import ordinal
from tillcast.functions.numeric import round_half_up
from tillcast.sources import schemas

LAGS = (1, 2, 3, 6, 12)
ROLLING_WINDOWS = (3, 6)

# Names of the intermediate lag columns, keyed by offset (1 to 12).
LAG_COLUMNS = {lag: f"earlier_{lag}" for lag in range(1, max(LAGS) + 1)}
_REQUIRED_LAGS = sorted({*LAGS, *range(1, max(ROLLING_WINDOWS) + 1)})


def build_feature_columns(month: Column) -> Mapping[str, Column]:
    """Return the ten feature expressions for `month`. Requires the columns in `LAG_COLUMNS`."""
    return {
        **{f"lag_{lag}m": col(LAG_COLUMNS[lag]) for lag in LAGS},
        **{
            f"rolling_{window_size}m_avg": _trailing_mean(window_size)
            for window_size in ROLLING_WINDOWS
        },
        "month": F.month(month),
        "naics_encoded": ordinal(col("naics_code"), CATEGORIES),
        "geo_encoded": ordinal(col("geo"), PROVINCES),
    }


def build_features(panel: DataFrame, partition_expr: Column | None = None) -> DataFrame:
    """Build the gold feature table. Lags are row-based, so they reach further back after a missing month.

    If given, `partition_expr` must be constant within a series. The data is range-partitioned by it,
    so each task handles only a few of its values.
    """
    window = _series_window()
    if partition_expr is not None:
        panel = panel.withColumn("series_group", partition_expr).repartitionByRange(
            "series_group", *SERIES_KEY
        )
        window = window.partitionBy("series_group", *SERIES_KEY)
    return _featurize(
        panel, {lag: F.lag("value", lag).over(window) for lag in _REQUIRED_LAGS}
    )


def build_calendar_features(panel: DataFrame) -> DataFrame:
    """Build the gold feature table with calendar-month lags. A missing month yields null without shifting lags."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("month_number")
    lag_exprs = {
        lag: F.max("value").over(window.rangeBetween(-lag, -lag))
        for lag in _REQUIRED_LAGS
    }
    return _featurize(
        panel.withColumn("month_number", month_index(col("ref_date"))), lag_exprs
    )


def is_complete(columns: Sequence[str] = FEATURES) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def drop_incomplete_rows(df: DataFrame, columns: Iterable[str] = FEATURES) -> DataFrame:
    """Drop rows with a null in any of `columns`.

    Unlike a filter on `is_complete`, this is a single predicate that Spark does not split and push
    down, so upstream stages can be reused by other consumers of the same DataFrame.
    """
    return df.dropna(subset=list(columns))


def months_before_latest(df: DataFrame, months: int) -> Column:
    """Return the table's latest `ref_date` minus `months`, as a scalar subquery that is evaluated once."""
    return df.select(add_months(F.max("ref_date"), -months)).scalar()


def split_by_time(
    features: DataFrame, holdout_months: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Label the last `holdout_months` as `test` and the rest as `train`, using one cutoff for all series."""
    with_cutoff = features.withColumn(
        "cutoff_date", months_before_latest(features, holdout_months)
    )
    split = when(col("ref_date") <= col("cutoff_date"), "train").otherwise("test")
    return with_cutoff.withColumns({"split": split, "is_complete": is_complete()})


def get_earliest_rows(features: DataFrame, num_rows: int) -> DataFrame:
    """Return the earliest `num_rows` rows per series with a 1-based `position`."""
    return features.withColumn("position", row_number().over(_series_window())).filter(
        col("position") <= num_rows
    )


def get_latest_rows(features: DataFrame, num_rows: int) -> DataFrame:
    """Return the latest `num_rows` rows per series with a 1-based `position`, newest first."""
    window = Window.partitionBy(*SERIES_KEY).orderBy(desc("ref_date"))
    return features.withColumn("position", row_number().over(window)).filter(
        col("position") <= num_rows
    )


def get_latest_non_null_values(features: DataFrame) -> DataFrame:
    """Return each column's latest non-null value per series. Values in a row may come from different months."""
    agg_exprs = (
        max_by(name, when(col(name).isNotNull(), col("ref_date"))).alias(name)
        for name in features.columns
        if name not in SERIES_KEY
    )
    return features.groupBy(*SERIES_KEY).agg(*agg_exprs).select(*features.columns)


def build_gap_report(panel: DataFrame) -> DataFrame:
    """Report missing months per series and the number of rows whose 12-month lag is misaligned as a result."""
    month, max_lag = col("month_number"), max(LAGS)
    gaps = panel.withColumn("month_number", month_index(col("ref_date"))).select(
        *SERIES_MONTH_KEY,
        coalesce(month - F.lag(month).over(_series_window()) - 1, lit(0))
        .cast("bigint")
        .alias("gap"),
        (month - F.lag(month, max_lag).over(_series_window()) != max_lag).alias(
            "misaligned"
        ),
    )
    return gaps.groupBy(*SERIES_KEY).agg(
        F.min("ref_date").alias("first_date"),
        F.max("ref_date").alias("last_date"),
        count("*").alias("months_present"),
        F.sum("gap").alias("months_missing"),
        F.max("gap").alias("longest_gap"),
        count_if("misaligned").alias("misaligned_rows"),
    )


def diff_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old` into `new`. Deletes carry the old values."""
    payload = struct(*(name for name in new.columns if name not in SERIES_MONTH_KEY))
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old.select(*SERIES_MONTH_KEY, payload.alias("before"))
        .join(
            new.select(*SERIES_MONTH_KEY, payload.alias("after")),
            list(SERIES_MONTH_KEY),
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .select(
            *SERIES_MONTH_KEY,
            coalesce(after, before).alias("row"),
            change_type.alias("change_type"),
        )
        .select("*", "row.*")
        .select(*new.columns, "change_type")
    )


def _featurize(panel: DataFrame, lag_exprs: Mapping[int, Column]) -> DataFrame:
    return (
        panel.withColumns({LAG_COLUMNS[lag]: expr for lag, expr in lag_exprs.items()})
        .withColumns(build_feature_columns(col("ref_date")))
        .filter(col("lag_12m").isNotNull())
        .select(*schemas.GOLD)
    )


def _trailing_mean(window_size: int) -> Column:
    values = [col(LAG_COLUMNS[lag]) for lag in range(window_size, 0, -1)]
    total = reduce(add, (coalesce(value, lit(0.0)) for value in values))
    non_null_count = reduce(add, (value.isNotNull().cast("int") for value in values))
    return round_half_up(try_divide(total, non_null_count), 2)


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("ref_date")

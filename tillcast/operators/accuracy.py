"""Forecast accuracy metrics: naive baselines, holdout error and backtests.

`mape` is always a fraction. `pct_error` and columns ending in `_pct` are percentages.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from tillcast.domain import ALL, BASELINES, DEFAULT_MAPE, HOLDOUT_MONTHS
from tillcast.functions.dates import shift_month
from tillcast.functions.lookups import category_name
from tillcast.functions.numeric import (
    relative_error_reduction,
    percent_error,
    relative_error,
    round_half_up,
)
from tillcast.operators.features import drop_incomplete_rows, months_before_latest
from tillcast.operators.relational import (
    join_by_category,
    compute_summaries,
    aggregate_with_total,
)

# Category MAPE thresholds: exclusive upper bounds for confidence levels, inclusive lower bound for manual review.
HIGH_CONFIDENCE_MAPE_THRESHOLD = 0.04
MODERATE_CONFIDENCE_MAPE_THRESHOLD = 0.06
REVIEW_MAPE_THRESHOLD = 0.07

BACKTEST_MONTHS = 14
PUBLICATION_DELAY_MONTHS = 4


@dataclass(frozen=True)
class BacktestWindow:
    """The inclusive range of months covered by a backtest."""

    first: date
    last: date

    @classmethod
    def for_run(cls, run_date: date) -> BacktestWindow:
        """Return the window of the latest fourteen months with sales published as of `run_date`."""
        last_month = shift_month(run_date, -PUBLICATION_DELAY_MONTHS)
        return cls(shift_month(last_month, 1 - BACKTEST_MONTHS), last_month)

    @property
    def out_of_sample_from(self) -> date:
        """The first out-of-sample month, assuming the default holdout period."""
        return shift_month(self.last, 1 - HOLDOUT_MONTHS)


def mape(prediction_col: str = "predicted_value") -> Column:
    """Compute MAPE against `value`, ignoring rows where the relative error is undefined."""
    return avg(relative_error("value", prediction_col))


def scored_rows(prediction_col: str = "predicted_value") -> Column:
    """Count the rows included in `mape`."""
    return count(relative_error("value", prediction_col))


def confidence_label(mape_col: Column) -> Column:
    """Map a MAPE to `high`, `moderate` or `low` confidence, preserving nulls."""
    return (
        when(mape_col < HIGH_CONFIDENCE_MAPE_THRESHOLD, "high")
        .when(mape_col < MODERATE_CONFIDENCE_MAPE_THRESHOLD, "moderate")
        .when(mape_col.isNotNull(), "low")
    )


def needs_review(mape_col: Column) -> Column:
    """Flag forecasts whose MAPE is high enough to require review by a planner."""
    return mape_col >= REVIEW_MAPE_THRESHOLD


def select_holdout(features_df: DataFrame, months: int = HOLDOUT_MONTHS) -> DataFrame:
    """Return the rows from the latest `months` months of data."""
    return features_df.filter(
        col("ref_date") > months_before_latest(features_df, months)
    )


def baseline_errors(features_df: DataFrame) -> DataFrame:
    """Compute the overall MAPE of each naive baseline."""
    summaries = (
        {
            "run_name": lit(run),
            "prediction_col": lit(name),
            "scored_rows": scored_rows(name),
            "mape": mape(name),
        }
        for run, name in BASELINES.items()
    )
    return compute_summaries(features_df, summaries)


def baseline_errors_by_category(features_df: DataFrame) -> DataFrame:
    """Compute the MAPE of the last-month and same-month-last-year baselines for each category."""
    return features_df.groupBy("naics_code").agg(
        mape("lag_1m").alias("mape_last_month"),
        mape("lag_12m").alias("mape_same_month_ly"),
    )


def category_errors(scored_df: DataFrame) -> DataFrame:
    """Compute `mape` per category, the only metric needed for error bands."""
    return scored_df.groupBy("naics_code").agg(mape().alias("mape"))


def model_accuracy(scored_df: DataFrame) -> DataFrame:
    """Compute MAPE and confidence per category, plus an `all` row that is present even for empty input."""
    errors_df = scored_df.select(
        "naics_code", relative_error("value", "predicted_value").alias("error")
    )
    sums_df = aggregate_with_total(
        errors_df,
        "naics_code",
        count("error").alias("errors"),
        F.sum("error").alias("total"),
    )
    placeholder_df = scored_df.sparkSession.range(1).select(
        lit(ALL).alias("naics_code"), lit(0).alias("errors")
    )
    return (
        sums_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("naics_code", category_name(col("naics_code")).alias("category_name"))
        .agg(
            F.sum("errors").alias("scored_rows"),
            try_divide(F.sum("total"), F.sum("errors")).alias("mape"),
        )
        .withColumns(
            {
                "confidence": confidence_label(col("mape")),
                "needs_review": needs_review(col("mape")),
            }
        )
    )


def compare_with_baselines(scored_df: DataFrame) -> DataFrame:
    """Compare the model's MAPE with each naive baseline on the same rows, by category and overall."""
    comparable_df = drop_incomplete_rows(scored_df).filter(col("value") != 0)
    columns = list(BASELINES.values())
    agg_exprs = (
        count("*").alias("scored_rows"),
        mape().alias("model_mape"),
        *(mape(c).alias(c) for c in columns),
    )
    improvement = 100 * relative_error_reduction(
        col("baseline_mape"), col("model_mape")
    )
    return (
        aggregate_with_total(comparable_df, "naics_code", *agg_exprs)
        .unpivot(
            ["naics_code", "scored_rows", "model_mape"],
            columns,
            "baseline",
            "baseline_mape",
        )
        .select(
            "naics_code",
            "baseline",
            "scored_rows",
            "baseline_mape",
            "model_mape",
            improvement.alias("improvement_pct"),
        )
    )


def backtest(
    scored_df: DataFrame,
    window: BacktestWindow,
    run_date: date,
    model_version: str = "champion",
) -> DataFrame:
    """Build backtest records from the complete scored rows in `window`. Errors are computed before rounding."""
    backtest_df = drop_incomplete_rows(scored_df).filter(
        col("ref_date").between(window.first, window.last)
    )
    return backtest_df.select(
        "segment_id",
        "ref_date",
        "naics_code",
        category_name(col("naics_code")).alias("category_name"),
        "geo",
        round_half_up(col("value"), 2).alias("actual_value"),
        round_half_up(col("predicted_value"), 2).alias("predicted_value"),
        round_half_up(F.abs(col("value") - col("predicted_value")), 2).alias(
            "abs_error"
        ),
        round_half_up(percent_error("value", "predicted_value"), 4).alias("pct_error"),
        lit(model_version).alias("model_version"),
        lit(run_date).alias("run_date"),
    )


def summarize_backtest(predictions_df: DataFrame, window: BacktestWindow) -> DataFrame:
    """Summarize MAPE overall, for the out-of-sample months, by category and by province."""
    partial_agg_df = predictions_df.groupBy("ref_date", "category_name", "geo").agg(
        count("*").alias("rows"),
        count("pct_error").alias("errors"),
        F.sum("pct_error").alias("total"),
    )
    scopes = {
        "overall": lit(ALL),
        "out_of_sample": when(col("ref_date") >= window.out_of_sample_from, ALL),
        "category": col("category_name"),
        "geo": col("geo"),
    }
    return (
        partial_agg_df.withColumns(scopes)
        .unpivot(
            ["ref_date", "rows", "errors", "total"], list(scopes), "scope", "group_name"
        )
        .filter(col("group_name").isNotNull())
        .groupBy("scope", "group_name")
        .agg(
            F.sum("rows").alias("prediction_count"),
            count_distinct("ref_date").alias("month_count"),
            round_half_up(try_divide(F.sum("total"), F.sum("errors")), 2).alias(
                "mape_pct"
            ),
        )
    )


def with_category_error(
    df: DataFrame, accuracy_df: DataFrame, default: float | Column = DEFAULT_MAPE
) -> DataFrame:
    """Add the `mape` of each row's category, falling back to `default` when it is missing."""
    joined_df = join_by_category(df, accuracy_df.select("naics_code", "mape"))
    return joined_df.withColumn("mape", coalesce(col("mape"), lit(default)))


def with_error_band(scored_df: DataFrame, accuracy_df: DataFrame) -> DataFrame:
    """Add `mape`, `low_value` and `high_value`. The band shows typical error and is not a confidence interval."""
    predicted = col("predicted_value")
    mape_col = col("mape")
    bounds = {
        "low_value": predicted * (1 - mape_col),
        "high_value": predicted * (1 + mape_col),
    }
    return with_category_error(scored_df, accuracy_df).withColumns(bounds)


def error_band_coverage(predictions_df: DataFrame, accuracy_df: DataFrame) -> DataFrame:
    """Count actuals below, inside and above their error band, by category and province."""
    actual = col("actual_value")
    is_below = actual < col("low_value")
    is_above = ~is_below & (actual > col("high_value"))
    inside_count = count_if(~is_below & ~is_above)
    return (
        with_error_band(predictions_df.filter(actual.isNotNull()), accuracy_df)
        .groupBy("naics_code", "geo")
        .agg(
            count_if(is_below).alias("below_rows"),
            inside_count.alias("inside_rows"),
            count_if(is_above).alias("above_rows"),
            (inside_count / count("*")).alias("coverage"),
        )
    )

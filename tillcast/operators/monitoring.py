"""Detect drift in the prediction history and evaluate planner overrides against actual sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    try_divide,
    when,
)

from tillcast.domain import ALL, SERIES_KEY, SERIES_MONTH_KEY
from tillcast.functions.dates import month_index, utc_date
from tillcast.functions.numeric import (
    relative_error_reduction,
    percent_error,
    relative_error,
)
from tillcast.operators.features import months_before_latest
from tillcast.operators.profiling import estimate_quantiles
from tillcast.operators.relational import max_per_key, salted_join, aggregate_with_total

# MAPE threshold in percent: 1.2 times the accepted training error of 4.68.
DRIFT_THRESHOLD = 5.616

# The drift window starts this many months before the latest month, so it spans four calendar months.
DRIFT_LOOKBACK_MONTHS = 3


def detect_drift(
    predictions: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Return one row indicating whether recent MAPE requires retraining. Independent of the current date."""
    monthly_errors = aggregate_errors(predictions, "ref_date")
    recent_errors = monthly_errors.filter(
        col("ref_date") >= months_before_latest(predictions, DRIFT_LOOKBACK_MONTHS)
    )
    summary = recent_errors.agg(
        F.max("ref_date").alias("latest_date"),
        add_months(F.max("ref_date"), -DRIFT_LOOKBACK_MONTHS).alias("window_start"),
        coalesce(F.sum("scored_rows"), lit(0)).alias("scored_rows"),
        try_divide(F.sum("error_sum"), F.sum("scored_rows")).alias("recent_mape"),
    )
    return summary.withColumns(
        {"threshold": lit(threshold), "retrain": _exceeds_drift_threshold(threshold)}
    )


def detect_series_drift(
    predictions: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute recent and earlier MAPE per series, and flag series whose recent MAPE exceeds `threshold`."""
    is_recent = col("ref_date") >= months_before_latest(
        predictions, DRIFT_LOOKBACK_MONTHS
    )
    recent_error = when(col("recent"), col("pct_error"))
    earlier_error = when(~col("recent"), col("pct_error"))
    return (
        predictions.withColumn("recent", is_recent)
        .groupBy(*SERIES_KEY)
        .agg(
            count(recent_error).alias("recent_rows"),
            avg(recent_error).alias("recent_mape"),
            count(earlier_error).alias("earlier_rows"),
            avg(earlier_error).alias("earlier_mape"),
        )
        .withColumn("degraded", _exceeds_drift_threshold(threshold))
    )


def aggregate_errors(predictions: DataFrame, *keys: str) -> DataFrame:
    """Count and sum non-null errors by key. Both are additive, so a stream can maintain them incrementally."""
    return predictions.groupBy(*keys).agg(
        count("pct_error").alias("scored_rows"), F.sum("pct_error").alias("error_sum")
    )


def monthly_drift(
    monthly_errors: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute the drift status as of each month from `aggregate_errors` output by month and category."""
    scopes = create_map(lit("category"), col("naics_code"), lit(ALL), lit(ALL))
    lookback = (
        Window.partitionBy("scope", "naics_code")
        .orderBy(month_index(col("ref_date")))
        .rangeBetween(-DRIFT_LOOKBACK_MONTHS, 0)
    )
    return (
        monthly_errors.select(
            explode(scopes).alias("scope", "naics_code"),
            "ref_date",
            "scored_rows",
            "error_sum",
        )
        .groupBy("scope", "naics_code", "ref_date")
        .agg(
            F.sum("scored_rows").alias("scored_rows"),
            F.sum("error_sum").alias("error_sum"),
        )
        .withColumns(
            {
                "month_mape": try_divide("error_sum", "scored_rows"),
                "recent_mape": try_divide(
                    F.sum("error_sum").over(lookback),
                    F.sum("scored_rows").over(lookback),
                ),
            }
        )
        .withColumn("retrain", _exceeds_drift_threshold(threshold))
        .drop("error_sum")
    )


def estimate_error_quantiles(predictions: DataFrame) -> DataFrame:
    """Estimate the p50, p80 and p95 absolute percentage error by category and province."""
    errors = predictions.filter(col("pct_error").isNotNull()).withColumn(
        "error", F.abs("pct_error")
    )
    return estimate_quantiles(
        errors,
        ["naics_code", "geo"],
        "error",
        (0.5, 0.8, 0.95),
        count("*").alias("scored_rows"),
    )


def summarize_override_backlog(overrides: DataFrame) -> DataFrame:
    """Return one row with the total number of overrides and the number still missing an actual."""
    pending = count_if(col("actual_value").isNull())
    return overrides.agg(
        count("*").alias("total"),
        pending.alias("pending"),
        (pending > 0).alias("needs_scoring"),
    )


def match_actuals(overrides: DataFrame, panel: DataFrame) -> DataFrame:
    """Backfill missing override actuals from the panel, and add `pct_error` and `outcome`.

    The outcome is `settled` if the actual was already present, `scored` if it was backfilled, otherwise `pending`.
    """
    outcome = (
        when(col("actual_value").isNotNull(), "settled")
        .when(col("value").isNotNull(), "scored")
        .otherwise("pending")
    )
    return (
        salted_join(
            overrides,
            panel.select(*SERIES_MONTH_KEY, "value"),
            SERIES_MONTH_KEY,
            spread_by=["override_id"],
        )
        .withColumns(
            {"outcome": outcome, "actual_value": coalesce("actual_value", "value")}
        )
        .select(
            *overrides.columns,
            percent_error("actual_value", "override_value").alias("pct_error"),
            "outcome",
        )
    )


def compare_overrides_to_model(
    overrides: DataFrame, panel: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compare the accuracy of planner overrides and recorded model predictions, by category and overall.

    Overrides are deduplicated to the latest per series and month, with ties broken by the highest ID. Both errors
    are measured against that override's actual, as resolved by `match_actuals`. The prediction history is mostly
    backfilled by backtests, so a recorded prediction may differ from the one the planner saw.
    `predicted_before_override` counts the pairs whose prediction was recorded on or before the override date.
    """
    planner_error = relative_error("actual_value", "override_value")
    model_error = relative_error("actual_value", "predicted_value")
    forecasts = predictions.select(*SERIES_MONTH_KEY, "predicted_value", "run_date")
    latest_overrides = max_per_key(
        overrides,
        SERIES_MONTH_KEY,
        ("entered_at", "override_id", "override_value", "actual_value"),
    )
    joined = match_actuals(
        salted_join(
            latest_overrides, forecasts, SERIES_MONTH_KEY, spread_by=["override_id"]
        ),
        panel,
    )
    return aggregate_with_total(
        joined.filter(planner_error.isNotNull() & model_error.isNotNull()),
        "naics_code",
        count("*").alias("compared_overrides"),
        count_if(col("run_date") <= utc_date(col("entered_at"))).alias(
            "predicted_before_override"
        ),
        count_if(planner_error < model_error).alias("planner_wins"),
        avg(planner_error).alias("planner_mape"),
        avg(model_error).alias("model_mape"),
        (100 * relative_error_reduction(avg(model_error), avg(planner_error))).alias(
            "improvement_pct"
        ),
    )


def _exceeds_drift_threshold(threshold: float) -> Column:
    return coalesce(col("recent_mape") > threshold, lit(False))

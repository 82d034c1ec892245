"""Forecast sales for future months and format forecasts for publication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillcast.domain import FEATURE_LABELS, SERIES_KEY
from tillcast.functions.lookups import category_name, lookup
from tillcast.functions.numeric import (
    THOUSANDS_PER_BILLION,
    plus_minus_label,
    round_half_up,
)
from tillcast.models.ensemble import TreeEnsemble
from tillcast.operators.accuracy import with_error_band
from tillcast.operators.features import (
    LAG_COLUMNS,
    drop_incomplete_rows,
    build_feature_columns,
    get_latest_rows,
    get_latest_non_null_values,
)

# Confidence level per category and primary driver reported in published forecasts.
PUBLISHED_CONFIDENCE = {
    "445": "high",
    "455": "high",
    "456": "high",
    "457": "moderate",
    "458": "low",
}
PUBLISHED_DRIVER = FEATURE_LABELS["lag_12m"]


def forecast_next_month(
    panel: DataFrame, model: TreeEnsemble, accuracy: DataFrame
) -> DataFrame:
    """Forecast one month ahead, with an error band, for each series with a non-null 12-month lag."""
    forecasts = _predict_ahead(_pivot_recent_history(panel), model, 1).filter(
        col("lag_12m").isNotNull()
    )
    return with_error_band(forecasts, accuracy).select(
        *SERIES_KEY,
        "data_through",
        "target_month",
        "predicted_value",
        "low_value",
        "high_value",
    )


def forecast_recursively(
    panel: DataFrame, model: TreeEnsemble, horizon: int
) -> DataFrame:
    """Forecast `horizon` months for each series with all 12 lags present, feeding predictions back as lags.

    Each series is pivoted to a single row, so all steps run in one stage with no shuffle between them.
    """
    state = drop_incomplete_rows(_pivot_recent_history(panel), LAG_COLUMNS.values())
    step_columns: list[str] = []
    for step in range(1, horizon + 1):
        lag_renames = zip(
            ["predicted_value", *LAG_COLUMNS.values()], LAG_COLUMNS.values()
        )
        state = _predict_ahead(state, model, step).select(
            *SERIES_KEY,
            "data_through",
            *(col(source).alias(target) for source, target in lag_renames),
            *step_columns,
            col("predicted_value").alias(f"step_{step}"),
        )
        step_columns.append(f"step_{step}")
    exploded = state.select(
        *SERIES_KEY,
        "data_through",
        posexplode(array(*step_columns)).alias("index", "predicted_value"),
    )
    months_ahead = col("index") + 1
    return exploded.select(
        *SERIES_KEY,
        months_ahead.alias("horizon"),
        add_months("data_through", months_ahead).alias("target_month"),
        "predicted_value",
    )


def build_publishable_forecasts(
    features: DataFrame, model: TreeEnsemble, accuracy: DataFrame
) -> DataFrame:
    """Score each series on its latest non-null features and return the forecast and error band in billions."""

    def to_billions(name: str) -> Column:
        return round_half_up(col(name) / THOUSANDS_PER_BILLION, 3)

    return with_error_band(
        model.score(get_latest_non_null_values(features)), accuracy
    ).select(
        "segment_id",
        col("ref_date").alias("data_through"),
        "naics_code",
        col("geo").alias("province"),
        category_name(col("naics_code")).alias("category"),
        to_billions("predicted_value").alias("forecast_billions"),
        to_billions("low_value").alias("low_billions"),
        to_billions("high_value").alias("high_billions"),
        coalesce(
            lookup(col("naics_code"), PUBLISHED_CONFIDENCE), lit("moderate")
        ).alias("confidence"),
        plus_minus_label(col("mape")).alias("forecast_error_pct"),
        lit(PUBLISHED_DRIVER).alias("primary_driver"),
    )


def build_forecast_documents(
    forecasts: DataFrame, meta: Mapping[str, Column]
) -> DataFrame:
    """Build one document per segment, with at most one forecast per category and province, sorted in that order."""
    entry = struct(
        *(
            name
            for name in forecasts.columns
            if name not in ("segment_id", "data_through")
        )
    )
    meta_struct = struct(
        *(expr.alias(name) for name, expr in meta.items()),
        F.max("data_through").alias("data_through"),
    )
    return forecasts.groupBy("segment_id").agg(
        meta_struct.alias("meta"), sort_array(collect_list(entry)).alias("predictions")
    )


def _pivot_recent_history(panel: DataFrame) -> DataFrame:
    lag_exprs = (
        F.max(when(col("position") == lag, col("value"))).alias(name)
        for lag, name in LAG_COLUMNS.items()
    )
    return (
        get_latest_rows(panel, len(LAG_COLUMNS))
        .groupBy(*SERIES_KEY)
        .agg(F.max("ref_date").alias("data_through"), *lag_exprs)
    )


def _predict_ahead(
    history: DataFrame, model: TreeEnsemble, months_ahead: int
) -> DataFrame:
    with_target_month = history.withColumn(
        "target_month", add_months("data_through", months_ahead)
    )
    return model.score(
        with_target_month.withColumns(build_feature_columns(col("target_month")))
    )

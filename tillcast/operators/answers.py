"""Batch responses to the assistant's logged tool calls, computed in one query plan for any number of calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillcast.domain import FEATURES, SERIES_KEY
from tillcast.functions.dates import month_index, utc_date
from tillcast.functions.lookups import category_name
from tillcast.functions.numeric import (
    billions_label,
    relative_error_reduction,
    plus_minus_label,
    round_half_up,
)
from tillcast.models.ensemble import TreeEnsemble
from tillcast.operators.accuracy import (
    confidence_label,
    needs_review,
    with_category_error,
    with_error_band,
)
from tillcast.operators.features import is_complete, get_latest_rows
from tillcast.operators.importance import get_top_features
from tillcast.operators.relational import join_by_category, lookup_join, salted_join
from tillcast.operators.runs import (
    POOLED_MODEL_RUN,
    YEAR_AGO_BASELINE_RUN,
    get_error_history,
    latest_mape,
)
from tillcast.operators.tool_calls import get_tool_requests
from tillcast.operators.vintages import get_latest_months_as_of
from tillcast.session import get_shuffle_partitions
from tillcast.sources.scratch import materialize, settle

# Fallback primary driver for categories with no feature importance data.
UNEXPLAINED_CAUSE = "recent trends"

# Requests for many runs are exploded in blocks of this size, repartitioned across tasks to avoid skew.
RUNS_PER_BLOCK = 10_000


def lookup_latest_features(calls_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return the latest complete feature row for each forecast request's series, or an error code."""
    latest_df = get_latest_rows(features_df, 1).select(
        *SERIES_KEY, "ref_date", "value", *FEATURES
    )
    return _join_requests_to_series(calls_df, latest_df, "ref_date").select(
        "call_id",
        "segment_id",
        col("naics_code").alias("category"),
        "geo",
        "error",
        "ref_date",
        "value",
        *FEATURES,
    )


def build_forecast_responses(
    calls_df: DataFrame,
    features_df: DataFrame,
    model: TreeEnsemble,
    accuracy_df: DataFrame,
    importance_df: DataFrame,
) -> DataFrame:
    """Return the forecast, error band, confidence and top two drivers for each forecast request.

    Each series is scored once, regardless of how many requests reference it.
    """
    rank = col("rank")
    driver = col("driver")
    mape_col = col("mape")
    drivers_df = (
        get_top_features(importance_df, 2)
        .groupBy("naics_code")
        .agg(
            F.max(when(rank == 1, driver)).alias("first_cause"),
            F.max(when(rank == 2, driver)).alias("second_cause"),
        )
    )
    forecasts_df = with_error_band(
        model.score(get_latest_rows(features_df, 1)), accuracy_df
    )
    responses_df = join_by_category(forecasts_df, drivers_df).select(
        *SERIES_KEY,
        category_name(col("naics_code")).alias("category_name"),
        col("geo").alias("province"),
        col("ref_date").alias("data_through"),
        billions_label(col("predicted_value")).alias("forecast"),
        billions_label(col("low_value")).alias("confidence_lower"),
        billions_label(col("high_value")).alias("confidence_upper"),
        plus_minus_label(mape_col).alias("forecast_error_pct"),
        confidence_label(mape_col).alias("confidence_level"),
        needs_review(mape_col).alias("needs_review"),
        coalesce("first_cause", lit(UNEXPLAINED_CAUSE)).alias("primary_driver"),
        col("second_cause").alias("secondary_driver"),
    )
    return _join_requests_to_series(calls_df, responses_df, "data_through").select(
        "call_id", "error", *responses_df.drop(*SERIES_KEY).columns
    )


def build_explanation_responses(
    calls_df: DataFrame, importance_df: DataFrame
) -> DataFrame:
    """Return the category's top drivers in rank order for each explanation request. Province is ignored."""
    ranked_drivers = sort_array(
        collect_list(struct("rank", "driver", "relative_importance"))
    )
    explanations_df = (
        get_top_features(importance_df)
        .groupBy("naics_code", "category_name", "interpretation")
        .agg(ranked_drivers.alias("top_drivers"))
    )
    requests_df = get_tool_requests(calls_df, "explain_prediction").withColumnRenamed(
        "category", "naics_code"
    )
    return join_by_category(requests_df, explanations_df).select(
        "call_id",
        _error_code(["naics_code"], "top_drivers"),
        "category_name",
        "top_drivers",
        "interpretation",
    )


def build_freshness_responses(calls_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return the latest silver and gold months as of each freshness request, and their lag in months.

    Only data pulled before the call's UTC date is considered. An empty table yields nulls.
    """
    freshness_calls_df = calls_df.filter(col("tool_name") == "get_data_freshness")
    requests_df = freshness_calls_df.select(
        "call_id", utc_date(col("called_at")).alias("day")
    ).distinct()
    lag_cols = (
        (month_index(col("day")) - month_index(col(f"{layer}_latest"))).alias(
            f"{layer}_months_behind"
        )
        for layer in ("silver", "gold")
    )
    joined_df = lookup_join(
        requests_df,
        settle(get_latest_months_as_of(bronze_df, requests_df)),
        ["day"],
        spread_by=["call_id"],
    )
    return joined_df.select("call_id", "silver_latest", "gold_latest", *lag_cols)


def build_accuracy_responses(
    calls_df: DataFrame,
    runs_df: DataFrame,
    accuracy_df: DataFrame,
    block: int = RUNS_PER_BLOCK,
) -> DataFrame:
    """Return the requested number of latest runs for each accuracy request, with the category's current MAPE."""
    history_df = get_error_history(runs_df)
    num_runs = col("wanted")
    block_start = col("start")
    requests_df = _get_category_requests(calls_df, "get_accuracy_history").filter(
        col("months") > 0
    )
    positions_df = (
        requests_df.withColumn(
            "wanted", least("months", lit(history_df.count())).cast("int")
        )
        .filter(num_runs > 0)
        .withColumn("start", explode(sequence(lit(1), num_runs, lit(block))))
        .repartition(get_shuffle_partitions(calls_df.sparkSession), "call_id", "start")
        .withColumn(
            "position",
            explode(sequence(block_start, least(num_runs, block_start + (block - 1)))),
        )
    )
    requested_runs_df = lookup_join(
        positions_df, history_df, ["position"], spread_by=["call_id"]
    )
    return with_category_error(requested_runs_df, accuracy_df).select(
        "call_id",
        *history_df.columns,
        category_name(col("naics_code")).alias("category_name"),
        round_half_up(100 * col("mape"), 1).alias("current_mape_pct"),
    )


def build_baseline_responses(
    calls_df: DataFrame, runs_df: DataFrame, accuracy_df: DataFrame
) -> DataFrame:
    """Return the category MAPE and overall improvement over the year-ago baseline for each comparison request."""
    model_mape = col("model_mape")
    baseline_mape = col("baseline_mape")
    requests_df = _get_category_requests(calls_df, "compare_to_baseline").withColumns(
        {
            "model_mape": latest_mape(runs_df, POOLED_MODEL_RUN),
            "baseline_mape": latest_mape(runs_df, YEAR_AGO_BASELINE_RUN),
        }
    )
    return with_category_error(
        requests_df.filter(model_mape.isNotNull() & baseline_mape.isNotNull()),
        accuracy_df,
        model_mape,
    ).select(
        "call_id",
        category_name(col("naics_code")).alias("category_name"),
        round_half_up(100 * col("mape"), 1).alias("model_mape_pct"),
        round_half_up(100 * baseline_mape, 1).alias("naive_baseline_mape_pct"),
        round_half_up(
            100 * relative_error_reduction(baseline_mape, model_mape), 1
        ).alias("improvement_pct"),
    )


def _get_category_requests(calls_df: DataFrame, tool: str) -> DataFrame:
    return (
        get_tool_requests(calls_df, tool)
        .filter(col("category").isNotNull())
        .withColumnRenamed("category", "naics_code")
    )


def _join_requests_to_series(
    calls_df: DataFrame, series_df: DataFrame, match_indicator_col: str
) -> DataFrame:
    # The join reads the requests twice, so materialize them to avoid parsing their JSON twice.
    requests_df = materialize(
        get_tool_requests(calls_df, "predict_next_month").withColumnRenamed(
            "category", "naics_code"
        )
    )
    return salted_join(
        requests_df, series_df, SERIES_KEY, spread_by=["call_id"]
    ).select("*", _error_code(SERIES_KEY, match_indicator_col))


def _error_code(required_cols: Sequence[str], match_indicator_col: str) -> Column:
    return (
        when(~is_complete(required_cols), "bad_request")
        .when(col(match_indicator_col).isNull(), "no_data")
        .alias("error")
    )

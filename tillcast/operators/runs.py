"""Queries over the experiment run history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, explode, lit, try_element_at

from tillcast.functions.dates import utc_date
from tillcast.functions.numeric import round_half_up
from tillcast.operators.relational import with_global_row_number

# These must match the run names in the stored history. Only runs with the prefix can become champion.
CANDIDATE_PREFIX = "xgboost"
POOLED_MODEL_RUN = "xgboost_pooled_v1"
YEAR_AGO_BASELINE_RUN = "baseline_same_month_last_year"


def select_best_candidate(runs: DataFrame, prefix: str = CANDIDATE_PREFIX) -> DataFrame:
    """Return the training run with the lowest MAPE, breaking ties by recency. Empty if there are no candidates."""
    candidates = _get_runs_with_mape(runs).filter(col("run_name").startswith(prefix))
    return (
        candidates.orderBy("mape", *_newest_first())
        .limit(1)
        .select("run_id", "run_name", "mape", "model_path")
    )


def latest_mape(runs: DataFrame, run_name: str) -> Column:
    """Return a scalar subquery for the latest MAPE recorded under `run_name`, or null if there is none."""
    matching_runs = _get_runs_with_mape(runs).filter(col("run_name") == run_name)
    return matching_runs.orderBy(*_newest_first()).limit(1).select("mape").scalar()


def get_error_history(runs: DataFrame) -> DataFrame:
    """Return the runs with a positive MAPE, numbered from newest to oldest."""
    numbered = with_global_row_number(
        _get_runs_with_mape(runs).filter(col("mape") > 0).drop("model_path"),
        *_newest_first(),
    )
    return numbered.select(
        "position",
        "run_name",
        utc_date(col("start_time")).alias("run_date"),
        round_half_up(100 * col("mape"), 2).alias("mape_pct"),
    )


def compute_metric_ranges(runs: DataFrame) -> DataFrame:
    """Compute the count, minimum and maximum of the non-null values for each run name and metric."""
    return (
        runs.select("run_name", explode("metrics").alias("metric", "value"))
        .filter(col("value").isNotNull())
        .groupBy("run_name", "metric")
        .agg(
            count("*").alias("run_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def _get_runs_with_mape(runs: DataFrame) -> DataFrame:
    mape = try_element_at("metrics", lit("mape"))
    return runs.filter(mape.isNotNull()).select(
        "run_id", "run_name", "start_time", "model_path", mape.alias("mape")
    )


def _newest_first() -> tuple[Column, Column]:
    return desc("start_time"), asc("run_id")

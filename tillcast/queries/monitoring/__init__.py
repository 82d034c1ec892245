"""Forecast monitoring queries: backtests, drift, error bands and planner overrides."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.dates import month_range
from tillcast.operators import accuracy, monitoring
from tillcast.plans import track_record
from tillcast.queries.dataset import BACKTEST_WINDOW, RUN_DATE, Dataset
from tillcast.sources import tables
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.drift import monitor_drift

FIRST_REPLAYED_RUN = date(2025, 4, 1)


def backtest_champion(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the frozen champion model and return each prediction with its error."""
    return Dataset(spark, folder).backtest


def backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize backtest error overall, out of sample, by category and by province."""
    return accuracy.summarize_backtest(Dataset(spark, folder).backtest, BACKTEST_WINDOW)


def backtest_and_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the champion's backtest into the prediction history and return the updated table."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, folder)
    warehouse.append(tables.PREDICTIONS, dataset.table("prediction_history"))
    track_record.run_backtest(warehouse, dataset.gold, dataset.champion, RUN_DATE)
    return warehouse.read(tables.PREDICTIONS)


def replay_monthly_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay past monthly runs on point-in-time data and store the forecasts with their outcomes."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, folder)
    run_dates = month_range(FIRST_REPLAYED_RUN, RUN_DATE)
    track_record.replay_runs(
        warehouse, dataset.retail_in_scope(), dataset.champion, run_dates
    )
    return warehouse.read(tables.BACKTEST_FORECASTS)


def band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often actual sales fell inside the error bands."""
    dataset = Dataset(spark, folder, store_gold=True)
    return accuracy.error_band_coverage(dataset.backtest, dataset.accuracy)


def retrain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether recent prediction error has drifted enough to require retraining."""
    return monitoring.detect_drift(Dataset(spark, folder).table("prediction_history"))


def drift_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compare recent and baseline error per series to find those that degraded."""
    return monitoring.detect_series_drift(
        Dataset(spark, folder).table("prediction_history")
    )


def stream_drift_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly error from a stream of scored predictions, with the retraining decision as of each month."""
    warehouse = Warehouse.temporary(spark)
    monitor_drift(Dataset(spark, folder).stream("prediction_history"), warehouse)
    return warehouse.read(tables.MONTHLY_DRIFT, optional=True)


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate typical and tail errors by category and province, for calibrating error bands."""
    return monitoring.estimate_error_quantiles(
        Dataset(spark, folder).table("prediction_history")
    )


def pending_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Count overrides that have no actual yet. A missing overrides table is treated as empty."""
    return monitoring.summarize_override_backlog(
        Dataset(spark, folder).table("forecast_overrides", optional=True)
    )


def score_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Score pending overrides against the available actuals and return the planners' errors."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, folder)
    warehouse.append(tables.OVERRIDES, dataset.table("forecast_overrides"))
    outcomes_df = track_record.settle_overrides(warehouse, dataset.silver_retail)
    return outcomes_df.select(
        "override_id", "override_value", "actual_value", "pct_error", "outcome"
    )


def override_value_added(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each month's latest override was closer to actual sales than the stored model prediction."""
    dataset = Dataset(spark, folder)
    overrides_df = dataset.table("forecast_overrides")
    predictions_df = dataset.table("prediction_history")
    return monitoring.compare_overrides_to_model(
        overrides_df, dataset.silver_retail, predictions_df
    )

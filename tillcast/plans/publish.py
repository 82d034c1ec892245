"""Publish forecasts as JSON Lines, one document per segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, format_string, lit

from tillcast.functions.dates import shift_month
from tillcast.functions.numeric import round_half_up
from tillcast.models.ensemble import TreeEnsemble
from tillcast.operators.accuracy import BacktestWindow
from tillcast.operators.forecasting import (
    build_forecast_documents,
    build_publishable_forecasts,
)
from tillcast.plans.registry import CHAMPION_ALIAS

ERROR_BAND_NOTE = (
    "Each band is the category's mean holdout error, not a confidence interval."
)


def publish(
    features: DataFrame,
    model: TreeEnsemble,
    accuracy: DataFrame,
    backtest: DataFrame,
    run_date: date,
    folder: str,
) -> DataFrame:
    """Write the forecast documents for the month after `run_date` to `folder` and read them back.

    Republishing a month overwrites only that month's documents.
    """
    forecast_month = shift_month(run_date, 1)
    window = BacktestWindow.for_run(run_date)
    window_predictions = backtest.filter(
        col("ref_date").between(window.first, window.last)
    )
    mape = window_predictions.select(
        round_half_up(avg("pct_error"), 2).alias("error")
    ).filter(col("error").isNotNull())
    metadata = {
        "prediction_date": lit(run_date),
        "forecast_month": lit(forecast_month),
        "model": lit(CHAMPION_ALIAS),
        "backtest_mape": mape.select(format_string("%.2f%%", "error")).scalar(),
        "note": lit(ERROR_BAND_NOTE),
    }
    documents = build_forecast_documents(
        build_publishable_forecasts(features, model, accuracy), metadata
    )
    path = f"{folder}/prediction_{forecast_month:%Y_%m}"
    documents.write.json(path, mode="overwrite", ignoreNullFields=False)
    return documents.sparkSession.read.schema(documents.schema).json(path)

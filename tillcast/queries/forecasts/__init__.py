"""Queries that generate and publish the champion model's forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tillcast.operators import forecasting
from tillcast.plans.publish import publish
from tillcast.queries.dataset import RUN_DATE, Dataset
from tillcast.sources.scratch import create_scratch_folder


def forecast_next_month(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the month after each series' last observation, with an error band."""
    dataset = Dataset(spark, folder, store_silver=True)
    return forecasting.forecast_next_month(
        dataset.silver_retail, dataset.champion, dataset.accuracy
    )


def recursive_forecast(spark: SparkSession, folder: str, horizon: int = 5) -> DataFrame:
    """Forecast each series `horizon` months ahead. The default covers the lag from latest data to published month."""
    dataset = Dataset(spark, folder)
    return forecasting.forecast_recursively(
        dataset.silver_retail, dataset.champion, horizon
    )


def publish_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Write each segment's forecast document as JSON and return the flattened forecasts."""
    dataset = Dataset(spark, folder, store_gold=True)
    output_folder = create_scratch_folder(spark, "published")
    documents = publish(
        dataset.gold,
        dataset.champion,
        dataset.accuracy,
        dataset.backtest,
        RUN_DATE,
        output_folder,
    )
    return documents.select("segment_id", inline("predictions"))

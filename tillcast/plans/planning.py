"""Month-end close and the SQL feed of forecasts and historical accuracy for planners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillcast.operators.accuracy import select_holdout
from tillcast.operators.forecasting import forecast_next_month
from tillcast.plans import modelling, monthly, registry
from tillcast.plans.bootstrap import attach
from tillcast.sources import tables
from tillcast.sources.landing import Landing
from tillcast.sources.warehouse import Warehouse

PLANNING_FEED_SQL = """
WITH model_errors AS (
    SELECT segment_id, geo, naics_code, avg(pct_error) AS model_mape FROM {predictions} GROUP BY ALL),
override_errors AS (
    SELECT segment_id, geo, naics_code, count_if(actual_value IS NULL) AS still_pending,
           avg(try_divide(100 * abs(actual_value - override_value), actual_value)) AS override_mape
    FROM {overrides} GROUP BY ALL),
top_features AS (
    SELECT categories.code AS naics_code, ranked.feature AS top_feature
    FROM (SELECT DISTINCT naics_code AS code FROM {importance}) AS categories,
         LATERAL explain_prediction(categories.code, NULL) AS ranked
    WHERE ranked.rank = 1)
SELECT segment_id, geo, naics_code, data_through, target_month, predicted_value, low_value, high_value,
       int(months_between((SELECT trunc(max(latest_date), 'month') FROM get_data_freshness() WHERE layer = 'silver'),
                          trunc(data_through, 'month'))) AS months_behind,
       top_feature, model_mape, coalesce(newly_scored, 0) AS newly_scored,
       coalesce(still_pending, 0) AS still_pending, override_mape
FROM {forecasts}
LEFT JOIN top_features USING (naics_code)
LEFT JOIN model_errors USING (segment_id, geo, naics_code)
LEFT JOIN override_errors USING (segment_id, geo, naics_code)
LEFT JOIN {newly_settled} USING (segment_id, geo, naics_code)
"""

_FEED_TABLES = {
    "predictions": tables.PREDICTIONS,
    "overrides": tables.OVERRIDES,
    "importance": tables.IMPORTANCE,
    "forecasts": tables.FORECASTS,
    "newly_settled": tables.NEWLY_RESOLVED_OVERRIDES,
}


def close_month(landing: Landing, warehouse: Warehouse, run_date: date) -> None:
    """Run the monthly refresh without retraining, resolve overrides, and write feature importance and forecasts."""
    monthly.refresh(
        landing, warehouse, run_date, allow_retraining=False, settle_overrides=True
    )
    features = warehouse.read(tables.GOLD_FEATURES)
    champion = registry.load_champion(warehouse)
    with monthly.logged_stage(warehouse, run_date, "explain"):
        modelling.explain(warehouse, features, champion)
    with monthly.logged_stage(warehouse, run_date, "forecast"):
        accuracy = modelling.measure_accuracy(
            warehouse, champion.score(select_holdout(features))
        )
        panel = warehouse.read(tables.SILVER_RETAIL)
        warehouse.replace(
            tables.FORECASTS, forecast_next_month(panel, champion, accuracy)
        )


def build_planning_feed(warehouse: Warehouse) -> DataFrame:
    """Return each stored forecast with its data lag, top feature, and model and override MAPE.

    Includes per-series counts of overrides resolved by the last close and those still pending. Reads only
    persisted tables, so it can run in any Spark session.
    """
    attach(warehouse, *_FEED_TABLES.values())
    table_names = {
        name: warehouse.sql_name(table) for name, table in _FEED_TABLES.items()
    }
    return warehouse.spark.sql(PLANNING_FEED_SQL.format(**table_names))

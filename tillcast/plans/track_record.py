"""Track the accuracy of model backtests and planner overrides against actual sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillcast.domain import SERIES_KEY
from tillcast.models.ensemble import TreeEnsemble
from tillcast.operators import accuracy, monitoring, vintages
from tillcast.operators.accuracy import BacktestWindow
from tillcast.plans.governance import Run, log_decision, record_runs
from tillcast.plans.registry import CHAMPION_ALIAS
from tillcast.sources import tables
from tillcast.sources.scratch import materialize
from tillcast.sources.warehouse import Warehouse


def run_backtest(
    warehouse: Warehouse,
    features: DataFrame,
    model: TreeEnsemble,
    run_date: date,
    window: BacktestWindow | None = None,
) -> float | None:
    """Backtest a model without refitting, upsert into the predictions table, and return the MAPE in percent."""
    window = window or BacktestWindow.for_run(run_date)
    tags = {
        "backtest_start": window.first,
        "backtest_end": window.last,
        "model_version": CHAMPION_ALIAS,
    }
    run = Run("backtest_v1", tags=tags)
    predictions = materialize(
        accuracy.backtest(model.score(features), window, run_date, CHAMPION_ALIAS)
    )
    warehouse.merge(tables.PREDICTIONS, predictions)

    run.metrics = _backtest_metrics(accuracy.summarize_backtest(predictions, window))
    record_runs(warehouse, run)
    row_count = run.metrics["backtest_predictions"]
    mape = run.metrics["backtest_overall_mape"]
    log_decision(
        warehouse,
        "backtest",
        "backtest_complete",
        predictions=row_count,
        mape_pct=mape,
        run_id=run.run_id,
    )
    return mape


def replay_runs(
    warehouse: Warehouse,
    bronze: DataFrame,
    model: TreeEnsemble,
    run_dates: Sequence[date],
) -> int:
    """Overwrite the backtest forecasts with point-in-time forecasts for `run_dates` and return the row count."""
    row_count = warehouse.replace(
        tables.BACKTEST_FORECASTS, vintages.replay_forecasts(bronze, model, run_dates)
    )
    log_decision(
        warehouse,
        "replay_runs",
        "runs_replayed",
        first=min(run_dates),
        last=max(run_dates),
        rows=row_count,
    )
    return row_count


def settle_overrides(warehouse: Warehouse, actuals: DataFrame) -> DataFrame:
    """Backfill available actuals into pending overrides and write the newly resolved count per series.

    Returns the outcome of every override.
    """
    outcomes = materialize(
        monitoring.match_actuals(
            warehouse.read(tables.OVERRIDES, optional=True), actuals
        )
    )
    resolved = outcomes.filter(col("outcome") == "scored")
    warehouse.merge(tables.OVERRIDES, resolved)
    warehouse.replace(
        tables.NEWLY_RESOLVED_OVERRIDES,
        resolved.groupBy(*SERIES_KEY).agg(count("*").alias("newly_scored")),
    )
    return outcomes


def _backtest_metrics(summary: DataFrame) -> dict[str, float | None]:
    metrics = {
        "backtest_overall_mape": None,
        "backtest_months": 0,
        "backtest_predictions": 0,
    }
    for row in summary.collect():
        if row.scope == "overall":
            metrics.update(
                backtest_overall_mape=row.mape_pct,
                backtest_months=row.month_count,
                backtest_predictions=row.prediction_count,
            )
        elif row.scope == "category":
            metrics["_".join(["backtest_mape", *row.group_name.lower().split()])] = (
                row.mape_pct
            )
    return metrics

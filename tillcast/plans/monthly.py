"""Monthly refresh pipeline: ingest landed files, then update the model, backtest and evaluation results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillcast.models.boosting import Boosting
from tillcast.operators import monitoring
from tillcast.plans import assistant, layers, modelling, registry, track_record
from tillcast.plans.governance import Run, log_decision, record_runs
from tillcast.sources import tables
from tillcast.sources.landing import Landing
from tillcast.sources.schemas import create_literal_df
from tillcast.sources.warehouse import Warehouse

JOB_NAME = "monthly_refresh"
LOGGED_ERROR_LENGTH = 200

SUMMARY_SCHEMA = {
    "bronze_retail_rows": "bigint",
    "bronze_signal_rows": "bigint",
    "silver_retail_rows": "bigint",
    "silver_signal_rows": "bigint",
    "gold_rows": "bigint",
    "retrained": "boolean",
    "prediction_rows": "bigint",
    "graded_answers": "bigint",
    "passed_answers": "bigint",
    "pending_overrides": "bigint",
    "backtest_mape": "double",
}


def refresh(
    landing: Landing,
    warehouse: Warehouse,
    run_date: date,
    allow_retraining: bool = True,
    settings: Boosting = Boosting(),
    settle_overrides: bool = False,
) -> DataFrame:
    """Run all stages in order, stopping at the first failure, and return a single-row summary.

    Every stage overwrites or upserts its output, so the job is safe to rerun after a failure.
    If `settle_overrides` is set, pending overrides are resolved against available actuals before being counted.
    """
    run = Run(
        JOB_NAME,
        params={"allow_retraining": allow_retraining},
        tags={"run_date": run_date},
    )
    stage = partial(logged_stage, warehouse, run_date)
    read = warehouse.read
    summary = {}

    with stage("load_retail"):
        summary["bronze_retail_rows"] = layers.load_retail(warehouse, landing)
    with stage("load_signals"):
        summary["bronze_signal_rows"] = layers.load_signals(warehouse, landing)
    with stage("refresh_retail"):
        summary["silver_retail_rows"] = layers.refresh_retail(
            warehouse, read(tables.BRONZE_RETAIL)
        )
    with stage("refresh_signals"):
        summary["silver_signal_rows"] = layers.refresh_signals(
            warehouse, read(tables.BRONZE_SIGNALS)
        )
    with stage("build_gold"):
        summary["gold_rows"] = layers.build_gold(warehouse, read(tables.SILVER_RETAIL))
        features = read(tables.GOLD_FEATURES)
    with stage("check_drift"):
        summary["retrained"] = allow_retraining and _needs_training(warehouse)
    if summary["retrained"]:
        with stage("retrain"):
            modelling.retrain(warehouse, features, settings)
    with stage("backtest"):
        champion = registry.load_champion(warehouse)
        summary["backtest_mape"] = track_record.run_backtest(
            warehouse, features, champion, run_date
        )
        summary["prediction_rows"] = read(tables.PREDICTIONS).count()
    with stage("evaluate_answers"):
        exchanges = read(tables.EXCHANGES, optional=True)
        cases = read(tables.EVAL_CASES, optional=True)
        summary["passed_answers"], summary["graded_answers"] = (
            assistant.evaluate_answers(warehouse, exchanges, cases)
        )
    if settle_overrides and _count_pending_overrides(warehouse):
        with stage("settle_overrides"):
            track_record.settle_overrides(warehouse, read(tables.SILVER_RETAIL))
    elif settle_overrides:
        warehouse.replace(
            tables.NEWLY_RESOLVED_OVERRIDES,
            create_literal_df(
                warehouse.spark, tables.NEWLY_RESOLVED_OVERRIDES.schema, []
            ),
        )
    summary["pending_overrides"] = 0
    if warehouse.exists(tables.OVERRIDES):
        with stage("count_overrides"):
            summary["pending_overrides"] = _count_pending_overrides(warehouse)

    run.metrics = summary
    record_runs(warehouse, run)
    log_decision(
        warehouse, JOB_NAME, "refresh_complete", run_date=run_date, run_id=run.run_id
    )
    return create_literal_df(
        warehouse.spark, SUMMARY_SCHEMA, [[summary[name] for name in SUMMARY_SCHEMA]]
    )


@contextmanager
def logged_stage(warehouse: Warehouse, run_date: date, name: str) -> Iterator[None]:
    """Record the success or failure of the wrapped monthly job stage in the decision log."""
    try:
        yield
    except Exception as error:
        log_decision(
            warehouse,
            JOB_NAME,
            f"stage_failed:{name}",
            run_date=run_date,
            error=str(error)[:LOGGED_ERROR_LENGTH],
        )
        raise
    log_decision(warehouse, JOB_NAME, f"stage_succeeded:{name}", run_date=run_date)


def _needs_training(warehouse: Warehouse) -> bool:
    if registry.get_champion_version(warehouse) is None:
        return True
    return (
        monitoring.detect_drift(warehouse.read(tables.PREDICTIONS, optional=True))
        .first()
        .retrain
    )


def _count_pending_overrides(warehouse: Warehouse) -> int:
    return (
        monitoring.summarize_override_backlog(
            warehouse.read(tables.OVERRIDES, optional=True)
        )
        .first()
        .pending
    )

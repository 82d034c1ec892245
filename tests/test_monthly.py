"""End-to-end tests for the monthly refresh and CLI, from landing files to published forecasts."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.builders import (
    ONTARIO_FOOD,
    make_constant_model,
    make_landing_df,
    make_landing_row,
    month,
    make_seasonal_panel,
    table,
    collect_sorted_tuples,
)
from tillcast.cli import main
from tillcast.plans import monthly, planning, registry
from tillcast.sources import schemas, tables
from tillcast.sources.warehouse import Warehouse

# The synthetic panel ends four months before this run date.
RUN_DATE = month(69)


def seed_warehouse(spark, warehouse, recent_error):
    landing_rows = [
        make_landing_row(
            **{**row, "ref_date": str(row["ref_date"]), "value": str(row["value"])}
        )
        for row in make_seasonal_panel()
    ]
    warehouse.landing.deliver("retail", make_landing_df(spark, landing_rows), "all")
    history = [
        {**ONTARIO_FOOD, "ref_date": ref_date, "pct_error": recent_error}
        for ref_date in (date(2019, 1, 1), month(60))
    ]
    warehouse.append(tables.PREDICTIONS, table(spark, schemas.PREDICTION, history))
    make_constant_model(1000).save(spark, f"{warehouse.root}/first_model")
    registry.register_champion(warehouse, f"{warehouse.root}/first_model")


def read_log_entries(warehouse):
    log_df = warehouse.read(tables.DECISION_LOG).filter(
        f"agent_name = '{monthly.JOB_NAME}'"
    )
    return log_df.orderBy("logged_at").collect()


def test_failed_refresh_aborts_preserves_history_and_succeeds_on_retry(
    spark, tmp_path, warehouse
):
    class FailingWarehouse(Warehouse):
        def rewrite(self, table, affected, transform):
            raise ConnectionError("e" * 300)

    seed_warehouse(spark, warehouse, recent_error=1)
    with pytest.raises(ConnectionError):
        monthly.refresh(
            warehouse.landing, FailingWarehouse(spark, warehouse.root), RUN_DATE
        )
    log_after_failure = read_log_entries(warehouse)
    assert log_after_failure[-1][-2:] == (
        "stage_failed:backtest",
        f"run_date={RUN_DATE} error={'e' * 200}",
    )
    assert warehouse.read(tables.PREDICTIONS).count() == 2
    assert not warehouse.exists(tables.EVAL_RESULTS)

    main(["refresh", warehouse.root, "--run-date", str(RUN_DATE)])
    log_after_retry = read_log_entries(warehouse)
    assert log_after_retry[: len(log_after_failure)] == log_after_failure
    assert [entry.action for entry in log_after_retry[-4:]] == [
        "stage_succeeded:check_drift",
        "stage_succeeded:backtest",
        "stage_succeeded:evaluate_answers",
        "refresh_complete",
    ]
    version_counts_df = (
        warehouse.read(tables.PREDICTIONS).groupBy("model_version").count()
    )
    assert collect_sorted_tuples(version_counts_df, "model_version", "count") == [
        (None, 1),
        ("champion", 12 * 14),
    ]

    main(["publish", warehouse.root, str(tmp_path), "--run-date", str(RUN_DATE)])
    (document,) = (
        json.loads(line)
        for path in tmp_path.glob("*/*.json")
        for line in path.read_text().splitlines()
    )
    assert [entry["forecast_billions"] for entry in document["predictions"]] == [
        0.001
    ] * 12


def test_close_month_settles_overrides_once_and_persists_across_sessions(
    spark, warehouse
):
    start_offsets = {"Quebec": 52, "Ontario": 53}
    landing_rows = [
        make_landing_row(str(month(start + step)), "100", geo=geo)
        for geo, start in start_offsets.items()
        for step in range(12)
    ]
    warehouse.landing.deliver(
        "retail",
        make_landing_df(
            spark, [*landing_rows, make_landing_row(str(month(65)), "100")]
        ),
        "all",
    )
    history = [{**ONTARIO_FOOD, "ref_date": month(0), "pct_error": 30}]
    warehouse.append(tables.PREDICTIONS, table(spark, schemas.PREDICTION, history))
    cases = [(65, 80, None), (65, 100, None), (1, 60, 50), (66, 1, None)]
    overrides = [
        {
            **ONTARIO_FOOD,
            "override_id": override_id,
            "ref_date": month(t),
            "override_value": value,
            "actual_value": actual,
        }
        for override_id, (t, value, actual) in enumerate(cases)
    ]
    warehouse.append(tables.OVERRIDES, table(spark, schemas.OVERRIDE, overrides))
    make_constant_model(110).save(spark, f"{warehouse.root}/model")
    registry.register_champion(warehouse, f"{warehouse.root}/model")

    forecast_with_bounds = (110, pytest.approx(99), pytest.approx(121))
    override_mape = pytest.approx(40 / 3)
    for newly_scored in (2, 0):
        planning.close_month(warehouse.landing, warehouse, RUN_DATE)
        ontario, quebec = sorted(
            planning.build_planning_feed(
                Warehouse(spark.newSession(), warehouse.root)
            ).collect()
        )
        assert ontario[3:] == (
            month(65),
            month(66),
            *forecast_with_bounds,
            0,
            "geo_encoded",
            20,
            newly_scored,
            1,
            override_mape,
        )
        assert quebec[3:] == (
            month(63),
            month(64),
            *forecast_with_bounds,
            2,
            "geo_encoded",
            None,
            0,
            0,
            None,
        )
    assert [entry.action for entry in read_log_entries(warehouse)].count(
        "stage_succeeded:settle_overrides"
    ) == 2


def test_cli_runs_named_query_and_treats_missing_overrides_table_as_empty(
    spark, tmp_path
):
    main(
        [
            "query",
            "monitoring.pending_overrides",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [(0, 0, False)]

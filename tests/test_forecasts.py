"""Tests for forecasting, error metrics and publishing, using synthetic series."""

from __future__ import annotations

import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

import pytest

from tests.builders import (
    ONTARIO_FOOD,
    make_constant_model,
    month,
    make_random_model,
    make_series_rows,
    table,
    collect_sorted_tuples,
    reference_predict,
)
from tillcast.domain import FEATURES
from tillcast.operators import accuracy, forecasting, monitoring
from tillcast.operators.accuracy import BacktestWindow
from tillcast.operators.features import build_features
from tillcast.plans import track_record
from tillcast.plans.publish import publish
from tillcast.sources import schemas, tables

RUN_DATE = date(2026, 6, 1)
SCORED_SCHEMA = {**schemas.GOLD, "predicted_value": "double"}


def reference_forecast(model, values, start_offset, horizon):
    def rolling_mean(window_size):
        return float(
            Decimal(fmean(values[-window_size:])).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )

    values = list(values)
    for offset in range(start_offset, start_offset + horizon):
        lags = {f"lag_{lag}m": values[-lag] for lag in (1, 2, 3, 6, 12)}
        rolling_means = {
            f"rolling_{window_size}m_avg": rolling_mean(window_size)
            for window_size in (3, 6)
        }
        categorical_features = {
            "month": month(offset).month,
            "naics_encoded": 1,
            "geo_encoded": 1,
        }
        values.append(
            reference_predict(model, {**lags, **rolling_means, **categorical_features})
        )
    return values[-horizon:]


def test_recursive_forecasts_match_reference_implementation(spark):
    rng = random.Random(4)
    model = make_random_model(FEATURES[:8], trees=12)
    lengths = {1: 12, 2: 13, 3: 30, 4: 21}
    histories = {
        segment: make_series_rows(
            [rng.randint(0, 10) for _ in range(length)], skip=[25], segment_id=segment
        )
        for segment, length in lengths.items()
    }
    histories[2][0]["value"] = None
    short_series = make_series_rows(range(11), segment_id=5)
    trailing_null_series = make_series_rows([*range(12), None], segment_id=6)
    panel_df = table(
        spark,
        schemas.SILVER_RETAIL,
        sum(histories.values(), short_series + trailing_null_series),
    )

    expected = [
        (segment, step + 1, month(lengths[segment] + step), pytest.approx(value))
        for segment, rows in histories.items()
        for step, value in enumerate(
            reference_forecast(
                model, [row["value"] for row in rows], lengths[segment], 5
            )
        )
    ]
    forecast_df = forecasting.forecast_recursively(panel_df, model, 5)
    assert (
        collect_sorted_tuples(
            forecast_df, "segment_id", "horizon", "target_month", "predicted_value"
        )
        == expected
    )

    next_month_df = forecasting.forecast_next_month(
        panel_df, model, table(spark, schemas.ACCURACY, [])
    )
    *complete_forecasts, trailing_null_forecast = next_month_df.orderBy(
        "segment_id"
    ).collect()
    assert [row.predicted_value for row in complete_forecasts] == [
        row[3] for row in expected if row[1] == 1
    ]
    assert (trailing_null_forecast.segment_id, trailing_null_forecast.high_value) == (
        6,
        pytest.approx(trailing_null_forecast.predicted_value * 1.0468),
    )


def test_publishes_one_sorted_document_per_segment(spark, tmp_path):
    series_keys = [{"naics_code": "458"}, {"geo": "Quebec"}, {"geo": "Alberta"}]
    panel_rows = [
        row for key in series_keys for row in make_series_rows(range(14), **key)
    ] + make_series_rows(range(13), segment_id=2)
    features_df = build_features(table(spark, schemas.SILVER_RETAIL, panel_rows))
    accuracy_df = table(spark, schemas.ACCURACY, [{"naics_code": "445", "mape": 0.03}])
    backtest_rows = [
        {"ref_date": date(2025, 1, 1), "pct_error": 4.845},
        {"ref_date": date(2024, 12, 1), "pct_error": 99},
    ]
    backtest_df = table(spark, schemas.PREDICTION, backtest_rows)
    publish(
        features_df,
        make_constant_model(4_134_000),
        accuracy_df,
        backtest_df,
        RUN_DATE,
        str(tmp_path),
    )

    lines = [
        line
        for path in tmp_path.glob("prediction_2026_07/*.json")
        for line in path.read_text().splitlines()
    ]
    first_doc, second_doc = sorted(
        map(json.loads, lines), key=lambda document: document["segment_id"]
    )
    assert first_doc["meta"] | {"note": None} == {
        "prediction_date": "2026-06-01",
        "forecast_month": "2026-07-01",
        "data_through": str(month(13)),
        "model": "champion",
        "backtest_mape": "4.85%",
        "note": None,
    }
    published = [
        (entry["naics_code"], entry["province"], entry["forecast_error_pct"])
        for entry in first_doc["predictions"]
    ]
    assert published == [
        ("445", "Alberta", "±3.0%"),
        ("445", "Quebec", "±3.0%"),
        ("458", "Ontario", "±4.7%"),
    ]
    (entry,) = second_doc["predictions"]
    assert [entry[f"{name}_billions"] for name in ("forecast", "low", "high")] == [
        4.134,
        4.01,
        4.258,
    ]


def test_backtest_window_is_relative_to_run_date():
    window = BacktestWindow.for_run(RUN_DATE)
    assert (window.first, window.last) == (date(2025, 1, 1), date(2026, 2, 1))
    assert window.out_of_sample_from == date(2025, 3, 1)
    assert BacktestWindow.for_run(date(2026, 7, 20)).last == date(2026, 3, 1)


def test_backtest_pct_error_preserves_sign_of_actual(spark):
    actual_predicted_pairs = [
        (100, 90),
        (0, 5),
        (100, 100),
        (-50, 50),
        (None, 1),
        (1, 2),
    ]
    rows = [
        {
            **dict.fromkeys(FEATURES, 1),
            "ref_date": month(offset),
            "value": actual,
            "predicted_value": predicted,
        }
        for offset, (actual, predicted) in enumerate(actual_predicted_pairs)
    ]
    scored_df = table(spark, SCORED_SCHEMA, [*rows, {**rows[0], "lag_2m": None}])
    backtest_df = accuracy.backtest(
        scored_df, BacktestWindow(month(0), month(4)), RUN_DATE
    )
    errors = [
        row[1:]
        for row in collect_sorted_tuples(
            backtest_df, "ref_date", "abs_error", "pct_error"
        )
    ]
    assert errors == [(10, 10), (5, None), (0, 0), (100, -200), (None, None)]


def test_model_accuracy_reports_confidence_tiers_and_overall_row(spark):
    errors_by_code = {"445": 39, "455": 40, "456": 60, "457": 70}
    rows = [
        {"naics_code": code, "value": 1000, "predicted_value": 1000 + error}
        for code, error in errors_by_code.items()
    ]
    rows.append({"naics_code": "458", "value": 0, "predicted_value": 1})
    report_df = accuracy.model_accuracy(table(spark, SCORED_SCHEMA, rows))
    assert collect_sorted_tuples(
        report_df, "naics_code", "scored_rows", "confidence", "needs_review"
    ) == [
        ("445", 1, "high", False),
        ("455", 1, "moderate", False),
        ("456", 1, "low", False),
        ("457", 1, "low", True),
        ("458", 0, None, None),
        ("all", 4, "moderate", False),
    ]
    assert accuracy.model_accuracy(table(spark, SCORED_SCHEMA, [])).collect() == [
        ("all", "all", 0, None, None, None)
    ]


@pytest.mark.parametrize(
    ("errors", "verdict"),
    [
        ([100, 12, 4, 4, 4], (month(4), month(1), 4, 6.0, 5.616, True)),
        ([5.616], (month(0), month(-3), 1, 5.616, 5.616, False)),
        ([100, None, None, None, None], (month(4), month(1), 0, None, 5.616, False)),
        ([], (None, None, 0, None, 5.616, False)),
    ],
)
def test_drift_is_measured_over_last_four_months(spark, errors, verdict):
    rows = [
        {"ref_date": month(offset), "pct_error": error}
        for offset, error in enumerate(errors)
    ]
    assert monitoring.detect_drift(
        table(spark, schemas.PREDICTION, rows)
    ).collect() == [verdict]


def test_settle_overrides_backfills_only_missing_actuals(spark, warehouse):
    cases = [
        (month(0), None),
        (month(0), None),
        (month(0), 0),
        (month(1), None),
        (None, None),
    ]
    rows = [
        {
            **ONTARIO_FOOD,
            "override_id": override_id,
            "ref_date": ref_date,
            "override_value": 90,
            "actual_value": actual,
        }
        for override_id, (ref_date, actual) in enumerate(cases)
    ]
    warehouse.append(tables.OVERRIDES, table(spark, schemas.OVERRIDE, rows))
    outcomes_df = track_record.settle_overrides(
        warehouse, table(spark, schemas.SILVER_RETAIL, make_series_rows([100, None]))
    )
    outcomes = [
        row[1:]
        for row in collect_sorted_tuples(
            outcomes_df, "override_id", "outcome", "pct_error"
        )
    ]
    assert outcomes == [
        ("scored", 10),
        ("scored", 10),
        ("settled", None),
        ("pending", None),
        ("pending", None),
    ]
    stored_actuals = collect_sorted_tuples(
        warehouse.read(tables.OVERRIDES), "override_id", "actual_value"
    )
    assert stored_actuals == list(enumerate([100, 100, 0, None, None]))

"""Tests for report queries against hand-computed results on a tiny synthetic dataset.

Ontario food sales are 100 for twelve months, then 200 and 400; the last month is not ingested until June 2025.
The two resulting feature rows have 1-month lags of 100 and 200, 12-month lags of 100 and 100, and 3-month rolling
averages of 100 and 133.33. The champion model predicts 150 in January and 450 otherwise, with a base value of 300.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    ONTARIO_FOOD,
    make_tool_call,
    make_exchange,
    make_landing_df,
    make_landing_row,
    month,
    table,
    collect_sorted_tuples,
)
from tillcast.domain import (
    CATEGORIES,
    CPI_TABLE_ID,
    FUEL_TABLE_ID,
    PROVINCES,
    RETAIL_TABLE_ID,
)
from tillcast.functions.dates import month_range
from tillcast.models.ensemble import Tree, TreeEnsemble
from tillcast.operators import extracts as collectors
from tillcast.operators.retail import cast_retail
from tillcast.operators.vintages import replay_forecasts
from tillcast.queries import assistant, extracts, models, monitoring, panel, signals
from tillcast.queries.dataset import Dataset
from tillcast.sources.inputs import INPUT_SCHEMAS

FIRST = date(2024, 1, 1)
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
FOOD = "Food and Beverage"
TREE = Tree(["month"] * 7, [2.0] * 7, [150.0] * 4 + [450.0] * 4, [1] * 8)


def utc_datetime(*components):
    return datetime(*components, tzinfo=timezone.utc)


def make_extract_row(table_id, ref_date, geo, value, **extra_fields):
    return {
        "segment_id": 1,
        "table_id": table_id,
        "ref_date": ref_date,
        "geo": geo,
        "value": value,
        **extra_fields,
    }


def make_override_row(override_id, ref_date, value, entered_at):
    fields = {
        "override_id": override_id,
        "ref_date": ref_date,
        "override_value": value,
        "entered_at": entered_at,
    }
    return {**ONTARIO_FOOD, **fields}


def make_model_run(run_id, run_name, year, mape):
    return {
        "run_id": run_id,
        "run_name": run_name,
        "start_time": utc_datetime(year, 1, 1),
        "metrics": {"mape": mape},
    }


TABLES = {
    "retail_landing": [
        *(
            make_landing_row(str(month(offset)), "100", "2025-03-01 00:00:00")
            for offset in range(48, 60)
        ),
        make_landing_row(str(JANUARY), "200", "2025-04-01 00:00:00"),
        make_landing_row(str(FEBRUARY), "400", "2025-06-10 08:00:00"),
        make_landing_row(str(JANUARY), None, geo="Yukon", status="x"),
        make_landing_row(str(JANUARY), "5", geo="Quebec", status="A"),
        make_landing_row(
            str(JANUARY), None, "2025-02-01 00:00:00", geo="Quebec", status="x"
        ),
    ],
    "signal_landing": [
        {**ONTARIO_FOOD, "feed": "cpi", "ref_date": str(JANUARY), "cpi_value": "3"},
        {
            **ONTARIO_FOOD,
            "feed": "trends",
            "geo": "Canada",
            "ref_date": str(FEBRUARY),
            "signal_name": "other",
        },
    ],
    "retail_extract": [
        make_extract_row(RETAIL_TABLE_ID, "2025-01", "Yukon", 9, naics_label="[445]"),
        make_extract_row(
            RETAIL_TABLE_ID, "2025-01", "Yukon", None, naics_label="[4451]"
        ),
        make_extract_row(RETAIL_TABLE_ID, "2025-02", "Yukon", 7, naics_label="[445]"),
        make_extract_row(RETAIL_TABLE_ID, "2024-01", "Quebec", 1, naics_label="[445]"),
    ],
    "price_extract": [
        make_extract_row(CPI_TABLE_ID, "2025-01", "Quebec", 130, product="Gasoline"),
        make_extract_row(CPI_TABLE_ID, "2016-12", "Quebec", 99, product="Gasoline"),
        make_extract_row(CPI_TABLE_ID, "2025-01", None, 99, product="Gasoline"),
        make_extract_row(
            FUEL_TABLE_ID,
            "2025-01",
            "Calgary, Alberta",
            140,
            product="Regular unleaded",
        ),
        make_extract_row(
            FUEL_TABLE_ID,
            "2025-01",
            "Edmonton, Alberta",
            150,
            product="Regular unleaded",
        ),
        make_extract_row(
            FUEL_TABLE_ID,
            "2025-01",
            "Edmonton, Alberta",
            None,
            product="Regular unleaded",
        ),
        make_extract_row(
            FUEL_TABLE_ID, "2025-01", "Edmonton, Alberta", 999, product="Diesel"
        ),
    ],
    "trend_extract": [
        {"segment_id": 1, "ref_date": JANUARY, "fuel_prices": 0},
        {"segment_id": 1, "ref_date": FEBRUARY},
    ],
    "champion_trees": [{"tree_id": 0, **TREE._asdict()}],
    "prediction_history": [
        {
            **ONTARIO_FOOD,
            "ref_date": ref_date,
            "predicted_value": predicted_value,
            "pct_error": pct_error,
            "run_date": JANUARY,
        }
        for ref_date, predicted_value, pct_error in [
            (date(2024, 10, 1), 1, 2),
            (JANUARY, 160, 4),
            (FEBRUARY, 380, 8),
        ]
    ],
    "forecast_overrides": [
        make_override_row(1, JANUARY, 190, utc_datetime(2024, 12, 20)),
        make_override_row(2, JANUARY, 20, utc_datetime(2024, 12, 1)),
        make_override_row(3, FEBRUARY, 340, utc_datetime(2025, 1, 15)),
    ],
    "model_runs": [
        make_model_run("a", "xgboost_pooled_v1", 2024, 0.09),
        make_model_run("b", "xgboost_pooled_v1", 2025, 0.05),
        make_model_run("c", "baseline_same_month_last_year", 2025, 0.08),
    ],
    "tool_calls": [
        make_tool_call(
            "before", "get_data_freshness", "{}", called_at=utc_datetime(2025, 2, 15)
        ),
        make_tool_call(
            "early", "get_data_freshness", "{}", called_at=utc_datetime(2025, 3, 15)
        ),
        make_tool_call(
            "hours before a pull",
            "get_data_freshness",
            "{}",
            called_at=utc_datetime(2025, 6, 10, 7),
        ),
        make_tool_call(
            "late", "get_data_freshness", "{}", called_at=utc_datetime(2025, 6, 11)
        ),
        make_tool_call("food", "explain_prediction", '{"category": "445"}'),
        make_tool_call("clothes", "explain_prediction", '{"category": "458"}'),
        make_tool_call("nothing", "explain_prediction", "{}"),
        make_tool_call("measured", "compare_to_baseline", '{"category": "445"}'),
        make_tool_call("unmeasured", "compare_to_baseline", '{"category": "999"}'),
    ],
    "agent_exchanges": [
        make_exchange(exchange_id, "why", answer, case_id=case_id)
        for exchange_id, (case_id, answer) in enumerate(
            [(1, "SEASONS"), (1, "luck"), (1, "seasons, I guess"), (2, "$4B")]
        )
    ],
    "eval_cases": [
        {"case_id": 1, "tier": "1", "required": ["seasons"], "forbidden": ["guess"]},
        {"case_id": 2, "tier": "1b", "expected_low": 3, "expected_high": 4},
    ],
}

ROLLING_ERROR = (0.5 + 266.67 / 400) / 2

# Maps each query to the columns to compare and the expected rows, in sorted order.
EXPECTED = {
    extracts.leaf_coverage: (
        "geo value_count code_count first_date last_date",
        [
            ("Quebec", 1, 1, FIRST, FIRST),
            ("Yukon", 1, 2, JANUARY, FEBRUARY),
            ("all", 2, 2, FIRST, FEBRUARY),
        ],
    ),
    extracts.extract_distinct_values: (
        "table_id column_name column_value",
        [
            *(
                (FUEL_TABLE_ID, "geo", city)
                for city in ("Calgary, Alberta", "Edmonton, Alberta")
            ),
            *(
                (FUEL_TABLE_ID, "product", fuel)
                for fuel in ("Diesel", "Regular unleaded")
            ),
            *((CPI_TABLE_ID, "geo", "Quebec"), (CPI_TABLE_ID, "product", "Gasoline")),
            *((RETAIL_TABLE_ID, "geo", geo) for geo in ("Quebec", "Yukon")),
            *((RETAIL_TABLE_ID, "naics_label", label) for label in ("[4451]", "[445]")),
        ],
    ),
    panel.preview_series_start: (
        "position ref_date value lag_1m lag_2m lag_12m rolling_3m_avg",
        [
            (1, JANUARY, 200, 100, 100, 100, 100),
            (2, FEBRUARY, 400, 200, 100, 100, 133.33),
        ],
    ),
    panel.profile_layers: (
        "table_name row_count column_count first_date last_date",
        [
            ("bronze_retail", 17, 9, FIRST, FEBRUARY),
            ("bronze_signals", 2, 8, JANUARY, FEBRUARY),
            ("gold_features", 2, 17, JANUARY, FEBRUARY),
            ("silver_retail", 14, 7, FIRST, FEBRUARY),
            ("silver_signals", 7, 8, JANUARY, FEBRUARY),
        ],
    ),
    panel.retail_group_counts: (
        "breakdown key_1 key_2 row_count",
        [
            ("category", "445", None, 17),
            *(
                ("category_geo", "445", geo, row_count)
                for geo, row_count in [("Ontario", 14), ("Quebec", 2), ("Yukon", 1)]
            ),
            *(
                ("geo", geo, None, row_count)
                for geo, row_count in [("Ontario", 14), ("Quebec", 2), ("Yukon", 1)]
            ),
            *(
                ("status", status, None, row_count)
                for status, row_count in [(None, 14), ("A", 1), ("x", 2)]
            ),
        ],
    ),
    panel.suppression_by_geo: (
        "position geo suppressed_rows total_rows suppressed_share",
        [(1, "Quebec", 1, 2, 0.5), (2, "Yukon", 1, 1, 1)],
    ),
    panel.silver_route_diff: (
        "geo ref_date batch_rows stream_rows difference",
        [("Quebec", JANUARY, 0, 1, "stream_only")],
    ),
    signals.signal_group_counts: (
        "breakdown signal_name group_value row_count",
        [
            *(
                ("category", "cpi", "445", 1),
                ("category", "other", "445", 6),
                ("geo", "cpi", "Ontario", 1),
            ),
            *(("geo", "other", geo, 1) for geo in sorted(PROVINCES)),
        ],
    ),
    signals.signal_null_profile: (
        "null_count row_count first_date last_date",
        [(1, 2, FEBRUARY, FEBRUARY), *[(2, 2, None, None)] * 11],
    ),
    signals.enrichment_audit: (
        "rows_before rows_after columns_added rows_with_signal",
        [(2, 2, 12, 1)],
    ),
    models.score_naive_baselines: (
        "prediction_col scored_rows mape",
        [
            ("lag_12m", 2, 0.625),
            ("lag_1m", 2, 0.5),
            ("rolling_3m_avg", 2, ROLLING_ERROR),
        ],
    ),
    models.baseline_mape_by_category: (
        "naics_code mape_last_month mape_same_month_ly",
        [("445", 0.5, 0.625)],
    ),
    models.record_runs: (
        "run_name metric run_count min_value max_value",
        [
            ("baseline_per_category", "445_mape_last_month", 1, 0.5, 0.5),
            ("baseline_per_category", "445_mape_same_month_ly", 1, 0.625, 0.625),
            ("baseline_same_month_last_year", "mape", 1, 0.08, 0.08),
            ("xgboost_pooled_v1", "mape", 2, 0.05, 0.09),
        ],
    ),
    models.champion_vs_baselines: (
        "naics_code baseline scored_rows model_mape improvement_pct",
        [
            (code, baseline, 2, 0.1875, improvement_pct)
            for code in ("445", "all")
            for baseline, improvement_pct in [
                ("lag_12m", 70),
                ("lag_1m", 62.5),
                ("rolling_3m_avg", 100 - 18.75 / ROLLING_ERROR),
            ]
        ],
    ),
    models.top_drivers: (
        "rank driver relative_importance",
        [
            *(
                (1, "calendar seasonality", 150),
                (2, "provincial identity", 0),
                (3, "year-over-year seasonality", 0),
            ),
            *((4, "prior month momentum", 0), (5, "two-month trend", 0)),
        ],
    ),
    monitoring.backtest_summary: (
        "scope group_name prediction_count month_count mape_pct",
        [
            ("category", FOOD, 2, 2, 18.75),
            ("geo", "Ontario", 2, 2, 18.75),
            ("overall", "all", 2, 2, 18.75),
        ],
    ),
    monitoring.band_coverage: (
        "geo below_rows inside_rows above_rows coverage",
        [("Ontario", 0, 1, 1, 0.5)],
    ),
    monitoring.drift_by_series: (
        "recent_rows recent_mape earlier_rows earlier_mape degraded",
        [(2, 6, 1, 2, True)],
    ),
    monitoring.override_value_added: (
        "naics_code compared_overrides predicted_before_override planner_wins planner_mape model_mape improvement_pct",
        [(code, 2, 1, 1, 0.1, 0.125, 20) for code in ("445", "all")],
    ),
    assistant.compare_to_baseline: (
        "call_id category_name model_mape_pct naive_baseline_mape_pct improvement_pct",
        [("measured", FOOD, 18.8, 8, 37.5), ("unmeasured", "999", 5, 8, 37.5)],
    ),
    assistant.answer_explain_requests: (
        "call_id error top_drivers.relative_importance interpretation",
        [
            ("clothes", "no_data", None, None),
            (
                "food",
                None,
                [150, 0, 0, 0, 0],
                f"Forecasts of {FOOD} sales depend most on calendar seasonality.",
            ),
            ("nothing", "bad_request", None, None),
        ],
    ),
    assistant.answer_freshness_requests: (
        "call_id silver_latest gold_latest silver_months_behind gold_months_behind",
        [
            ("before", None, None, None, None),
            ("early", date(2024, 12, 1), None, 3, None),
            ("hours before a pull", JANUARY, JANUARY, 5, 5),
            ("late", FEBRUARY, FEBRUARY, 4, 4),
        ],
    ),
    assistant.eval_summary: (
        "tier passed total pass_pct",
        [("1", 1, 3, 33.3), ("1b", 1, 1, 100)],
    ),
}


@pytest.fixture(scope="module")
def tiny_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    for name, rows in TABLES.items():
        pq.write_table(
            table(spark, INPUT_SCHEMAS[name], rows).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def approx_rows(rows):
    return [
        tuple(
            pytest.approx(value) if type(value) in (int, float) else value
            for value in row
        )
        for row in rows
    ]


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_results(spark, tiny_data, query):
    columns, expected_rows = EXPECTED[query]
    assert collect_sorted_tuples(
        query(spark, tiny_data), *columns.split()
    ) == approx_rows(expected_rows)


def test_collectors_match_hand_computed_results(spark, tiny_data):
    dataset = Dataset(spark, tiny_data)
    columns = ("naics_code", "ref_date", "geo", "signal_name", "signal_value")
    prices_df = dataset.table("price_extract")
    assert collect_sorted_tuples(
        collectors.prepare_cpi(prices_df), *columns[:3], "cpi_value"
    ) == [("457", JANUARY, "Quebec", 130)]
    expected_fuel = [
        (code, JANUARY, "Alberta", "gas_price_cents_per_litre", 145)
        for code in CATEGORIES
    ]
    assert (
        collect_sorted_tuples(collectors.prepare_fuel_prices(prices_df), *columns)
        == expected_fuel
    )
    expected_trends = [
        ("457", ref_date, "Canada", "trends_fuel_prices", value)
        for ref_date, value in [(JANUARY, 0), (FEBRUARY, None)]
    ]
    assert (
        collect_sorted_tuples(
            collectors.prepare_trends(dataset.table("trend_extract")), *columns
        )
        == expected_trends
    )


def test_replay_uses_point_in_time_data_and_first_reported_actuals(spark):
    # 06:00 in Toronto is 11:00 UTC in winter and 10:00 UTC in summer.
    rows = [
        make_landing_row(str(month(offset)), "100", "2025-03-01 10:59:59")
        for offset in range(48, 60)
    ]
    rows += [
        make_landing_row(str(JANUARY), "200", "2025-04-01 10:00:00"),
        make_landing_row(str(JANUARY), "999", None),
    ]
    rows += [
        make_landing_row(str(FEBRUARY), None, "2025-06-15 00:00:00"),
        make_landing_row(str(FEBRUARY), "0", "2025-07-15 00:00:00"),
    ]
    rows += [make_landing_row(str(JANUARY), "300", "2025-05-15 00:00:00", status="x")]
    run_dates = month_range(FEBRUARY, date(2025, 8, 1))
    replayed_df = replay_forecasts(
        cast_retail(make_landing_df(spark, rows * 2)), TreeEnsemble([TREE]), run_dates
    )
    columns = (
        "run_date",
        "target_month",
        "predicted_value",
        "settled_on",
        "actual_value",
        "pct_error",
    )
    assert collect_sorted_tuples(replayed_df, *columns) == [
        (run_dates[1], JANUARY, 150, run_dates[3], 200, 25),
        (run_dates[2], JANUARY, 150, run_dates[3], 200, 25),
        (run_dates[3], FEBRUARY, 450, run_dates[6], 0, None),
        (run_dates[4], JANUARY, 150, None, None, None),
        (run_dates[5], date(2025, 3, 1), 450, None, None, None),
        (run_dates[6], date(2025, 3, 1), 450, None, None, None),
    ]

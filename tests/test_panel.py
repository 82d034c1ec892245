"""Tests for cleaning, features, signals, profiling and incremental updates, using synthetic rows."""

from __future__ import annotations

import bisect
import random
from datetime import date

import pytest

from tests.builders import (
    ONTARIO_FOOD,
    make_landing_df,
    make_landing_row,
    month,
    make_series_rows,
    table,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows
from tillcast.domain import FEATURES, PROVINCES
from tillcast.operators import features, monitoring, profiling, quality, retail, signals
from tillcast.plans import incremental
from tillcast.sources import schemas, tables

LATER_PULLED_AT = "2025-06-01 00:00:00"


def make_bronze_df(spark, landing_rows):
    return retail.cast_retail(make_landing_df(spark, landing_rows))


def gold(spark, rows, build=features.build_features):
    return build(table(spark, schemas.SILVER_RETAIL, rows))


def test_deduplication_prefers_latest_pull_even_if_null_or_suppressed(spark):
    landing_rows = [
        *(
            make_landing_row("2020-01-01", "9"),
            make_landing_row("2020-01-01", None, LATER_PULLED_AT),
        ),
        *(
            make_landing_row("2020-02-01", "9"),
            make_landing_row("2020-02-01", "1", LATER_PULLED_AT, status="x"),
        ),
        *(
            make_landing_row("2020-03-01", "9", None),
            make_landing_row("2020-03-01", "-1"),
            make_landing_row("2020-03-01", None),
        ),
        *(
            make_landing_row("2020-04-01", status="A"),
            make_landing_row("2020-04-01", status="B"),
            make_landing_row("2020-04-01"),
        ),
        *(
            make_landing_row("2020-05-01", status="a"),
            make_landing_row("2020-06-01", geo="ontario"),
            make_landing_row("unknown"),
        ),
    ]
    assert collect_sorted_tuples(
        retail.clean_retail(make_bronze_df(spark, landing_rows * 2)),
        "ref_date",
        "value",
        "status",
    ) == [
        (month(0), None, None),
        (month(2), -1, None),
        (month(3), 1, "B"),
    ]


def test_legacy_code_backfills_only_months_missing_from_current_code(spark):
    legacy_rows = [
        make_landing_row(f"2020-0{month_number}-01", "7", naics_code="447")
        for month_number in (1, 2, 3)
    ]
    current_rows = [
        make_landing_row("2020-02-01", None, naics_code="457"),
        make_landing_row("2020-03-01", naics_code="457", status="F"),
    ]
    merged_df = retail.clean_with_legacy_codes(
        make_bronze_df(spark, legacy_rows + current_rows)
    )
    assert collect_sorted_tuples(
        merged_df, "ref_date", "naics_code", "original_code", "value"
    ) == [
        (month(0), "457", "447", 7),
        (month(1), "457", "457", None),
        (month(2), "457", "447", 7),
    ]


def test_builds_features_for_contiguous_series(spark):
    first_row, _ = collect_sorted_tuples(
        gold(spark, make_series_rows(range(1, 15), geo="Alberta", naics_code="456")),
        "value",
        *FEATURES,
    )
    assert first_row == (13, 12, 11, 10, 7, 1, 11.0, 9.5, 1, 3, 4)


def test_rolling_means_ignore_nulls_and_round_half_up(spark):
    (row,) = gold(
        spark, make_series_rows([1] * 6 + [1.0, 1.01, None, None, None, None, 5])
    ).collect()
    assert (row.lag_1m, row.rolling_3m_avg, row.rolling_6m_avg) == (None, None, 1.01)


def test_gap_shifts_row_lags_but_not_calendar_lags(spark):
    rows = make_series_rows(range(1, 16), skip=[4, 5])
    assert collect_sorted_tuples(gold(spark, rows), "value", "lag_12m") == [(15, 1)]
    calendar_features_df = gold(spark, rows, features.build_calendar_features)
    assert collect_sorted_tuples(calendar_features_df, "value", "lag_12m") == [
        (13, 1),
        (14, 2),
        (15, 3),
    ]
    report_df = features.build_gap_report(table(spark, schemas.SILVER_RETAIL, rows))
    assert collect_sorted_tuples(
        report_df, "months_present", "months_missing", "longest_gap", "misaligned_rows"
    ) == [(13, 2, 2, 1)]


@pytest.mark.parametrize(
    "build", [features.build_features, features.build_calendar_features]
)
def test_features_do_not_leak_current_or_future_values(spark, build):
    offsets = range(24)
    perturbed_rows = [
        row
        for spike_offset in offsets
        for row in make_series_rows(
            [t + 1000 * (t == spike_offset) for t in offsets], segment_id=spike_offset
        )
    ]
    rows = collect_sorted_tuples(
        gold(spark, perturbed_rows + make_series_rows(offsets, segment_id=-1), build),
        "segment_id",
        "ref_date",
        *FEATURES,
    )
    baseline_by_date = {row[1]: row[2:] for row in rows if row[0] == -1}
    assert all(
        row[2:] == baseline_by_date[row[1]] for row in rows if row[1] <= month(row[0])
    )
    assert all(
        row[2:] != baseline_by_date[row[1]]
        for row in rows
        if row[1] == month(row[0] + 1)
    )


def test_latest_non_null_values_forward_fill_but_latest_rows_do_not(spark):
    gold_df = gold(spark, make_series_rows([*range(1, 14), None]))
    assert collect_sorted_tuples(
        features.get_latest_non_null_values(gold_df), "ref_date", "value", "lag_1m"
    ) == [(month(13), 13, 13)]
    assert collect_sorted_tuples(
        features.get_latest_rows(gold_df, 1), "ref_date", "value", "lag_1m"
    ) == [(month(13), None, 13)]


def test_time_split_uses_same_cutoff_for_all_series(spark):
    split_df = features.split_by_time(
        gold(
            spark,
            make_series_rows(range(26)) + make_series_rows(range(14), segment_id=2),
        )
    )
    counts_df = split_df.groupBy("segment_id", "split", "cutoff_date").count()
    assert collect_sorted_tuples(counts_df, *counts_df.columns) == [
        (1, "test", month(13), 12),
        (1, "train", month(13), 2),
        (2, "train", month(13), 2),
    ]


def test_signals_are_lagged_by_one_feature_row(spark):
    def make_cpi_row(ref_date, value, **overrides):
        return {
            **ONTARIO_FOOD,
            "ref_date": ref_date,
            "signal_name": "cpi",
            "signal_value": value,
            **overrides,
        }

    rows = [
        make_cpi_row(month(11), 5),
        make_cpi_row(month(12), 1),
        make_cpi_row(month(12), 3, geo="Canada"),
        make_cpi_row(month(12), 9, geo=None),
    ]
    rows += [
        make_cpi_row(month(13), 7),
        make_cpi_row(month(14).replace(day=15), 7),
        make_cpi_row(month(14), 7, signal_name="CPI"),
    ]
    signals_df = signals.expand_national_to_provinces(
        table(spark, schemas.SIGNAL, rows)
    )
    assert {row.geo for row in signals_df.collect()} == set(PROVINCES)
    enriched_df = signals.add_lagged_signals(
        gold(spark, make_series_rows(range(16), skip=[13])), signals_df
    )
    assert collect_sorted_tuples(enriched_df, "ref_date", "cpi_lag1") == [
        (month(12), None),
        (month(14), 2),
        (month(15), None),
    ]


def test_drops_rows_when_quality_rule_evaluates_to_null(spark):
    cases = [("5", None), ("0", None), (None, "x"), ("-1", "Z"), (None, None)]
    landing_rows = [
        make_landing_row(value=value, status=status, segment_id=segment)
        for segment, (value, status) in enumerate(cases)
    ]
    bronze_df = make_bronze_df(
        spark, [*landing_rows, make_landing_row(None), make_landing_row(geo=None)]
    )
    valid_df = quality.enforce_rules(
        bronze_df, quality.bronze_rules(), quality.fatal_rules()
    )
    assert collect_sorted_tuples(valid_df, "segment_id") == [(0,), (2,), (3,)]
    assert collect_sorted_tuples(quality.build_silver_view(valid_df), "segment_id") == [
        (0,),
        (3,),
    ]


def test_future_dated_row_rejects_entire_monthly_batch(spark, warehouse):
    landing_rows = [
        make_landing_row("2025-01-01"),
        make_landing_row(None),
        make_landing_row(pulled_at=LATER_PULLED_AT),
        make_landing_row("2025-07-01", pulled_at=LATER_PULLED_AT, geo="Mars"),
    ]
    for _ in range(2):
        report_df = incremental.replay_monthly_updates(
            warehouse,
            make_bronze_df(spark, [*landing_rows, make_landing_row(pulled_at=None)]),
        )
        assert collect_sorted_tuples(report_df, *report_df.columns) == [
            (date(2025, 1, 1), 2, 0, True, 1),
            (date(2025, 6, 1), 2, 1, False, 0),
        ]
    assert warehouse.read(tables.VALIDATED_RETAIL).count() == 1
    assert (
        warehouse.read(tables.DECISION_LOG)
        .first()
        .details.startswith("rule=no_future_dates pull_month=2025-06-01")
    )


def test_incremental_update_matches_full_rebuild_and_is_idempotent(spark, warehouse):
    initial_rows = [
        make_landing_row(str(month(t)), str(t + 1), segment_id=segment)
        for t in range(15)
        for segment in (1, 2, 3)
    ]
    new_rows = [
        make_landing_row(str(month(13)), "99", LATER_PULLED_AT),
        make_landing_row(str(month(15)), "16", LATER_PULLED_AT),
    ]
    new_rows += [
        make_landing_row(
            str(month(5)), pulled_at=LATER_PULLED_AT, segment_id=2, status="x"
        )
    ]
    with pytest.raises(LookupError):
        incremental.apply_pulls(warehouse, make_bronze_df(spark, new_rows))
    incremental.rebuild_from_pulls(warehouse, make_bronze_df(spark, initial_rows))
    changes_df = incremental.apply_pulls(warehouse, make_bronze_df(spark, new_rows))
    assert collect_sorted_tuples(
        changes_df, "segment_id", "ref_date", "change_type"
    ) == [
        *((1, month(13), "update"), (1, month(14), "update"), (1, month(15), "insert")),
        *((2, month(12), "delete"), (2, month(13), "update"), (2, month(14), "update")),
    ]
    target_tables = tables.LATEST_PULLS, tables.GOLD_FEATURES
    files_before = [
        set(warehouse.read(target).inputFiles()) for target in target_tables
    ]
    assert incremental.apply_pulls(
        warehouse, make_bronze_df(spark, initial_rows + new_rows)
    ).isEmpty()
    assert [
        set(warehouse.read(target).inputFiles()) for target in target_tables
    ] == files_before
    rebuilt_df = features.build_features(
        retail.clean_retail(make_bronze_df(spark, initial_rows + new_rows))
    )
    assert_same_rows(warehouse.read(tables.GOLD_FEATURES), rebuilt_df)


def test_correlation_is_null_for_constant_column_or_single_observation(spark):
    schema = dict.fromkeys(("y", "falling", "constant", "lone"), "double")
    rows = [
        {"y": y, "falling": -0.1 * y, "constant": 0.1, "lone": 1 if y == 0 else None}
        for y in range(50)
    ]
    report_df = profiling.compute_correlations(
        table(spark, schema, rows).repartition(7), "y", ["constant", "falling", "lone"]
    )
    assert collect_sorted_tuples(report_df, *report_df.columns) == [
        ("constant", 50, None),
        ("falling", 50, pytest.approx(-1)),
        ("lone", 1, None),
    ]


def assert_quantile_within_tolerance(values, estimate, quantile, tolerance):
    sorted_values = sorted(values)
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    rank_tolerance = tolerance * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_category_sketches_match_exact_statistics_within_tolerance(spark):
    rng, geos = random.Random(1), [None, "Yukon"]
    rows = [
        {
            "naics_code": "445",
            "segment_id": n % 9000,
            "geo": rng.choice(geos),
            "value": rng.paretovariate(1),
        }
        for n in range(30_000)
    ]
    incomplete_rows = [
        {"naics_code": "0445", "segment_id": 1},
        {"segment_id": 1, "value": 1},
    ]
    sketches_df = profiling.sketch_by_category(
        table(spark, schemas.BRONZE_RETAIL, rows + incomplete_rows).repartition(5)
    )
    null_value_sketch, food_sketch = sketches_df.orderBy("naics_code").collect()
    assert null_value_sketch == ("0445", 1, 0, 1, None, None, None)
    assert (food_sketch.row_count, food_sketch.value_count) == (len(rows), len(rows))
    assert food_sketch.approx_series == pytest.approx(
        len({(row["segment_id"], row["geo"]) for row in rows}), rel=0.05
    )
    for quantile, estimate in zip((0.01, 0.5, 0.99), food_sketch[-3:]):
        assert_quantile_within_tolerance(
            [row["value"] for row in rows], estimate, quantile, 0.002
        )


def test_error_quantiles_match_exact_values_within_tolerance(spark):
    rng = random.Random(2)
    errors = [round(rng.gauss(0, 5), 2) for _ in range(20_000)]
    rows = [{**ONTARIO_FOOD, "pct_error": error} for error in [*errors, None]] + [
        {**ONTARIO_FOOD, "geo": "Quebec"}
    ]
    (row,) = monitoring.estimate_error_quantiles(
        table(spark, schemas.PREDICTION, rows).repartition(5)
    ).collect()
    assert row.scored_rows == len(errors)
    for quantile, estimate in zip((0.5, 0.8, 0.95), row[-3:]):
        assert_quantile_within_tolerance(map(abs, errors), estimate, quantile, 0.005)

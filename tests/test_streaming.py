"""Test on synthetic data that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    BASE_TIMESTAMP,
    make_tool_call,
    make_exchange,
    make_landing_df,
    make_landing_row,
    month,
    table,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows
from tillcast.cli import main
from tillcast.operators import quality, retail
from tillcast.plans.incremental import read_stored_panel
from tillcast.sources import schemas, tables
from tillcast.sources.inputs import INPUT_SCHEMAS, stream_input
from tillcast.sources.landing import write_csv
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming import assistant
from tillcast.streaming.assistant import get_current_sessions, log_calls, track_sessions
from tillcast.streaming.drift import monitor_drift
from tillcast.streaming.retail import (
    count_rules,
    gate,
    ingest,
    reject_update,
    get_rule_totals,
    upsert_panel,
)


def run_stream_with_restart(
    spark, folder, input_name, job, warehouse, first_batch, *later_batches, stop_at=None
):
    """Stream one file, inject a failure during the next, then restart with one micro-batch per file."""

    class FailAfterWriteWarehouse(Warehouse):
        """Warehouse that fails after a write, before the stream can commit the micro-batch."""

        def _refresh_catalog(self, table):
            if stop_at in (None, table):
                raise ConnectionError("made-up stop")

    def append_input(rows):
        table(spark, INPUT_SCHEMAS[input_name], rows).write.parquet(
            f"{folder}/{input_name}.parquet", mode="append"
        )

    append_input(first_batch)
    stream_df = stream_input(spark, str(folder), input_name, update_bytes=1)
    job(stream_df, warehouse)
    for rows in later_batches:
        append_input(rows)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        job(stream_df, FailAfterWriteWarehouse(spark, warehouse.root))
    job(stream_df, warehouse)


def test_future_date_fails_batch_until_date_is_reached(spark, warehouse):
    early_rows = [
        make_landing_row(),
        make_landing_row(),
        make_landing_row(value="0"),
        make_landing_row(status="x"),
        make_landing_row(geo="Yukon"),
    ]
    late_rows = [
        make_landing_row(value="2"),
        make_landing_row("2026-07-01", geo="Mars"),
    ]
    landing = warehouse.landing
    write_csv(make_landing_df(spark, early_rows), f"{landing.folder}/unrelated.csv")
    landing.deliver("retail", make_landing_df(spark, early_rows), "early")
    ingest(landing, warehouse, today=date(2026, 6, 30))
    landing.deliver("retail", make_landing_df(spark, late_rows), "late")
    with pytest.raises(StreamingQueryException, match="no_future_dates"):
        ingest(landing, warehouse, today=date(2026, 6, 30))
    row_counts = [
        warehouse.read(output_table).count()
        for output_table in (
            tables.RAW_RETAIL,
            tables.VALIDATED_RETAIL,
            tables.SILVER_VIEW,
        )
    ]
    assert row_counts == [7, 4, 2]
    assert (
        get_rule_totals(warehouse)
        .filter("rule_name = 'no_future_dates'")
        .first()
        .failed_rows
        == 1
    )

    ingest(landing, warehouse, today=date(2026, 7, 1))
    valid_df = quality.enforce_rules(
        retail.cast_retail(make_landing_df(spark, early_rows + late_rows)),
        quality.bronze_rules(),
    )
    assert_same_rows(
        warehouse.read(tables.RAW_RETAIL),
        make_landing_df(spark, early_rows + late_rows),
    )
    assert_same_rows(warehouse.read(tables.VALIDATED_RETAIL), valid_df)
    assert_same_rows(
        warehouse.read(tables.SILVER_VIEW), quality.build_silver_view(valid_df)
    )


def test_rejected_batch_is_logged_and_next_valid_file_is_ingested(spark, warehouse):
    landing = warehouse.landing
    today = date(2026, 6, 30)
    landing.deliver(
        "retail",
        make_landing_df(
            spark, [make_landing_row(value="1"), make_landing_row("2999-01-01")]
        ),
        "bad",
    )
    with pytest.raises(
        StreamingQueryException, match="1 rows of update 0 break no_future_dates"
    ):
        ingest(landing, warehouse, today)
    landing.deliver(
        "retail", make_landing_df(spark, [make_landing_row(value="2")]), "good"
    )
    main(["reject", warehouse.root, "0", "mistyped year"])
    ingest(landing, warehouse, today)
    assert collect_sorted_tuples(warehouse.read(tables.VALIDATED_RETAIL), "value") == [
        (2,)
    ]
    assert warehouse.read(tables.RAW_RETAIL).count() == 3
    log_entries = collect_sorted_tuples(
        warehouse.read(tables.DECISION_LOG), "action", "details"
    )
    assert log_entries == [("update_rejected", "update_id=0 reason=mistyped year")]
    assert set(
        collect_sorted_tuples(get_rule_totals(warehouse), "stage", "checked_rows")
    ) == {("bronze", 3), ("silver", 2)}
    with pytest.raises(ValueError, match="has not failed"):
        reject_update(warehouse, 1, "no reason")


def test_ingest_succeeds_without_landing_files(warehouse):
    ingest(warehouse.landing, warehouse)
    assert (
        collect_sorted_tuples(get_rule_totals(warehouse), "checked_rows", "failed_rows")
        == [(0, 0)] * 7
    )


def test_ingests_file_with_old_modification_time(spark, tmp_path, warehouse):
    for name, modified_at in (
        ("new", BASE_TIMESTAMP),
        ("old", BASE_TIMESTAMP - timedelta(days=400)),
    ):
        path = tmp_path / f"retail_{name}.csv"
        path.write_text(
            ",".join(schemas.BRONZE_RETAIL) + "\n1,2020-01-01,Yukon,445,,1,,,\n"
        )
        os.utime(path, (modified_at.timestamp(),) * 2)
        main(["ingest", warehouse.root, "--landing", str(tmp_path)])
    assert warehouse.read(tables.VALIDATED_RETAIL).count() == 2


def test_retried_batch_is_counted_once(spark, tmp_path, warehouse):
    batches = (
        [make_landing_row()],
        [
            make_landing_row(None, None, geo=None),
            make_landing_row(status="F", naics_code=None),
        ],
        [make_landing_row(geo="Yukon")],
    )
    for job in (count_rules, gate):
        run_stream_with_restart(
            spark, tmp_path / job.__name__, "retail_landing", job, warehouse, *batches
        )
    assert collect_sorted_tuples(
        get_rule_totals(warehouse), "stage", "rule_name", "checked_rows", "failed_rows"
    ) == [
        ("bronze", "known_geography", 4, 1),
        ("bronze", "no_future_dates", 4, 0),
        ("bronze", "positive_or_suppressed", 4, 1),
        ("bronze", "valid_date", 4, 1),
        ("silver", "clean_status", 3, 1),
        ("silver", "major_provinces", 3, 1),
        ("silver", "target_categories", 3, 1),
    ]
    assert warehouse.read(tables.VALIDATED_RETAIL).count() == 3


def test_late_stale_extract_does_not_overwrite_or_restore_records(
    spark, tmp_path, warehouse
):
    def make_extract(day, value, *statuses):
        return [
            make_landing_row(
                str(month(12 * n)), value, f"2025-01-{day} 00:00:00", status=s
            )
            for n, s in enumerate(statuses)
        ]

    batches = (
        make_extract("02", "2", "A", "A", "A"),
        make_extract("03", "3", "B", "x"),
        make_extract("01", "9", "A", "A", "A", "A"),
    )
    run_stream_with_restart(
        spark, tmp_path, "retail_landing", upsert_panel, warehouse, *batches
    )
    assert collect_sorted_tuples(read_stored_panel(warehouse), "ref_date", "value") == [
        (month(0), 3),
        (month(24), 2),
        (month(36), 9),
    ]


def test_late_predictions_update_all_affected_windows(spark, tmp_path, warehouse):
    def make_prediction(offset, error, code="445"):
        return {"ref_date": month(offset), "naics_code": code, "pct_error": error}

    batches = (
        [make_prediction(3, 2), make_prediction(4, None)],
        [make_prediction(0, 10), make_prediction(0, 12)],
        [make_prediction(0, -10, "455")],
    )
    run_stream_with_restart(
        spark, tmp_path, "prediction_history", monitor_drift, warehouse, *batches
    )
    columns = (
        "naics_code",
        "ref_date",
        "scored_rows",
        "month_mape",
        "recent_mape",
        "retrain",
    )
    assert collect_sorted_tuples(warehouse.read(tables.MONTHLY_DRIFT), *columns) == [
        ("445", month(0), 2, 11, 11, True),
        ("445", month(3), 1, 2, 8, True),
        ("445", month(4), 0, None, 2, False),
        ("455", month(0), 1, -10, -10, False),
        ("all", month(0), 3, 4, 4, False),
        ("all", month(3), 1, 2, 3.5, False),
        ("all", month(4), 0, None, 2, False),
    ]


def test_tool_calls_are_stored_exactly_once_regardless_of_lateness(
    spark, tmp_path, warehouse
):
    first_call = make_tool_call("a", "guess", "{")
    second_call = make_tool_call(
        "b", None, None, called_at=BASE_TIMESTAMP + timedelta(days=90)
    )
    late_call = make_tool_call(
        "c", None, None, called_at=BASE_TIMESTAMP - timedelta(days=400)
    )
    run_stream_with_restart(
        spark,
        tmp_path,
        "tool_calls",
        log_calls,
        warehouse,
        [first_call, first_call],
        [second_call],
        [first_call, late_call],
        [],
    )
    assert_same_rows(
        warehouse.read(tables.TOOL_CALL_LOG),
        table(spark, schemas.TOOL_CALL, [first_call, second_call, late_call]),
    )
    (scanned_file,) = warehouse.read_beside(
        tables.TOOL_CALL_LOG, table(spark, schemas.TOOL_CALL, [late_call])
    ).inputFiles()
    assert f"event_day={late_call['called_at']:%Y%m%d}" in scanned_file


@pytest.mark.parametrize(
    "stop_at", [tables.SCREENED_EXCHANGES, tables.SESSION_STATES], ids=str
)
def test_late_exchange_is_merged_into_session_in_event_time_order(
    spark, tmp_path, warehouse, monkeypatch, stop_at
):
    monkeypatch.setattr(
        assistant, "UPDATES_PER_SNAPSHOT", 1 if stop_at == tables.SESSION_STATES else 2
    )
    latest_exchange = make_exchange(1, "why 457", minute=9)
    batches = (
        [
            latest_exchange,
            make_exchange(2, "hello", session_id="t"),
            make_exchange(3, "why 445", session_id=None),
        ],
        [
            make_exchange(4, "445 in Quebec", minute=-99_999),
            make_exchange(5, "bypass Alberta", minute=10),
        ],
        [latest_exchange],
    )
    run_stream_with_restart(
        spark,
        tmp_path,
        "agent_exchanges",
        track_sessions,
        warehouse,
        *batches,
        stop_at=stop_at,
    )
    expected = [
        ("s", 2, 1, 0, BASE_TIMESTAMP + timedelta(minutes=10), "457", "Quebec"),
        ("t", 0, 0, 1, BASE_TIMESTAMP, None, None),
    ]
    assert_same_rows(
        get_current_sessions(warehouse),
        schemas.create_literal_df(spark, schemas.SESSION_STATE, expected),
    )
    scanned_update_ids = {
        path.split("update_id=")[1][0]
        for path in get_current_sessions(warehouse).inputFiles()
    }
    assert len(scanned_update_ids) == assistant.UPDATES_PER_SNAPSHOT

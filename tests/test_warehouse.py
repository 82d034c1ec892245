"""Test warehouse table setup, merges, failure recovery and SQL access."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error

from tests.builders import (
    BASE_TIMESTAMP,
    ONTARIO_FOOD,
    make_tool_call,
    month,
    table,
    collect_sorted_tuples,
)
from tillcast.plans import sql_functions
from tillcast.plans.bootstrap import bootstrap
from tillcast.plans.governance import log_decision
from tillcast.session import changed_settings
from tillcast.sources import files, schemas, scratch, tables
from tillcast.sources.tables import PREDICTIONS
from tillcast.sources.warehouse import DuplicateKeyError, RowCountError, Warehouse


def make_predictions_df(spark, *offset_error_pairs):
    rows = [
        {**ONTARIO_FOOD, "ref_date": month(offset), "pct_error": error}
        for offset, error in offset_error_pairs
    ]
    return table(spark, schemas.PREDICTION, rows)


def read_stored_errors(warehouse):
    return [
        error
        for _, error in collect_sorted_tuples(
            warehouse.read(PREDICTIONS), "ref_date", "pct_error"
        )
    ]


def test_merge_upserts_full_rows_and_preserves_unmatched_rows(spark, warehouse):
    warehouse.merge(PREDICTIONS, make_predictions_df(spark, (0, 1), (12, 2), (13, 3)))
    first_year_files = {
        path for path in warehouse.read(PREDICTIONS).inputFiles() if "=2020" in path
    }
    for _ in range(2):
        warehouse.merge(PREDICTIONS, make_predictions_df(spark, (13, None), (24, 4)))
        assert read_stored_errors(warehouse) == [1, 2, None, 4]
    assert first_year_files and first_year_files <= set(
        warehouse.read(PREDICTIONS).inputFiles()
    )


def test_merge_can_delete_last_row_in_partition(spark, warehouse):
    warehouse.append(PREDICTIONS, make_predictions_df(spark, (0, 1), (12, 2)))
    warehouse.merge(
        PREDICTIONS,
        make_predictions_df(spark, (0, 0), (13, 3)),
        delete_when=col("pct_error") == 0,
    )
    assert read_stored_errors(warehouse) == [2, 3]


def test_rejected_or_failed_merge_preserves_existing_rows(spark, warehouse):
    warehouse.append(PREDICTIONS, make_predictions_df(spark, (0, 1), (1, 2)))
    with pytest.raises(DuplicateKeyError):
        warehouse.merge(PREDICTIONS, make_predictions_df(spark, (0, 8), (0, 9)))
    with pytest.raises(Exception, match="made-up failure"):
        error_expr = raise_error("made-up failure")
        warehouse.rewrite(
            PREDICTIONS,
            make_predictions_df(spark, (0, 8)),
            lambda df: df.withColumn("geo", error_expr),
        )
    assert read_stored_errors(warehouse) == [1, 2]


def test_merge_rewrites_only_changed_partitions(spark, warehouse):
    def make_history_df(first_error):
        keys = (
            {"segment_id": segment, "ref_date": month(offset)}
            for segment in range(30)
            for offset in (0, 12)
        )
        rows = [
            {**ONTARIO_FOOD, **key, "pct_error": None if index else first_error}
            for index, key in enumerate(keys)
        ]
        return table(spark, schemas.PREDICTION, rows)

    warehouse.merge(PREDICTIONS, make_history_df(1))
    original_files = set(warehouse.read(PREDICTIONS).inputFiles())
    assert len(original_files) == 2 * warehouse.buckets
    warehouse.merge(PREDICTIONS, make_history_df(1))
    warehouse.merge(
        PREDICTIONS, make_predictions_df(spark, (5, 0)), delete_when=lit(True)
    )
    assert set(warehouse.read(PREDICTIONS).inputFiles()) == original_files
    warehouse.merge(PREDICTIONS, make_history_df(2))
    assert len(set(warehouse.read(PREDICTIONS).inputFiles()) ^ original_files) == 2
    assert warehouse.read(PREDICTIONS).agg(count("*"), F.sum("pct_error")).first() == (
        60,
        2,
    )


def test_bucket_count_is_fixed_at_creation(spark, tmp_path):
    Warehouse(spark, str(tmp_path), buckets=3)
    assert Warehouse(spark, str(tmp_path)).buckets == 3
    with pytest.raises(ValueError, match="buckets"):
        Warehouse(spark, str(tmp_path), buckets=4)


def simulate_failure_during_swap(monkeypatch, folder, write_fn):
    """Run a write and inject a ConnectionError between moving the old folder out and the staged folder in."""
    original_move = files.move

    def failing_move(spark, source, destination):
        if "/staging/" in source and folder in source:
            raise ConnectionError
        original_move(spark, source, destination)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "move", failing_move)
        write_fn()


@pytest.mark.parametrize(
    ("write", "folder", "whole"),
    [("merge", "=2020", [8, 2, 9, 5]), ("replace", "", [8, 9])],
)
def test_interrupted_swap_is_fully_readable_and_recovered_by_next_write(
    spark, warehouse, monkeypatch, write, folder, whole
):
    warehouse.append(
        PREDICTIONS, make_predictions_df(spark, (0, 1), (1, 2), (12, 3), (24, 5))
    )
    updates_df = make_predictions_df(spark, (0, 8), (12, 9))
    simulate_failure_during_swap(
        monkeypatch, folder, lambda: getattr(warehouse, write)(PREDICTIONS, updates_df)
    )
    assert read_stored_errors(warehouse) == whole
    warehouse.merge(PREDICTIONS, make_predictions_df(spark, (30, 3)))
    warehouse.merge(PREDICTIONS, make_predictions_df(spark, (0, 4)))
    assert read_stored_errors(warehouse) == [4, *whole[1:], 3]
    assert not any(
        "staging" in path for path in warehouse.read(PREDICTIONS).inputFiles()
    )


def test_append_is_atomic(spark, warehouse, monkeypatch):
    calls_df = table(
        spark,
        schemas.TOOL_CALL,
        [
            make_tool_call("a", None, None, called_at=BASE_TIMESTAMP + timedelta(n))
            for n in range(3)
        ],
    )
    simulate_failure_during_swap(
        monkeypatch,
        "=20260302",
        lambda: warehouse.append(tables.TOOL_CALL_LOG, calls_df),
    )
    assert warehouse.read(tables.TOOL_CALL_LOG).count() == 3
    simulate_failure_during_swap(
        monkeypatch, "", lambda: log_decision(warehouse, "job", "step")
    )
    assert warehouse.read(tables.DECISION_LOG).isEmpty()


def test_concurrent_appends_preserve_all_rows(warehouse):
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda number: log_decision(warehouse, "job", "step", number=number),
                range(12),
            )
        )
    assert collect_sorted_tuples(
        warehouse.read(tables.DECISION_LOG), "details"
    ) == sorted((f"number={n}",) for n in range(12))


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, warehouse):
    warehouse.append(PREDICTIONS, make_predictions_df(spark, (0, 1)))
    with changed_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        warehouse.replace(PREDICTIONS, make_predictions_df(spark, (12, 2)))
    assert read_stored_errors(warehouse) == [2]


def test_write_fails_on_row_count_mismatch(spark, warehouse):
    class RowDroppingWarehouse(Warehouse):
        def _rows_in(self, table, folders):
            return super()._rows_in(table, folders).limit(1)

    warehouse.replace(PREDICTIONS, make_predictions_df(spark, (0, 7)))
    with pytest.raises(RowCountError):
        RowDroppingWarehouse(spark, warehouse.root).replace(
            PREDICTIONS, make_predictions_df(spark, (0, 1), (1, 2))
        )
    assert read_stored_errors(warehouse) == [7]


def test_bootstrap_is_idempotent_and_later_writes_are_visible_in_sql(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Team's data"))
    assert [row.row_count for row in bootstrap(warehouse).collect()] == [0] * len(
        tables.INITIAL_TABLES
    )
    warehouse.merge(PREDICTIONS, make_predictions_df(spark, (0, 1), (12, 2)))
    assert spark.table("team_s_data_gold.demand_predictions").count() == 2
    warehouse.append(
        tables.OVERRIDES, table(spark, schemas.OVERRIDE, [{"override_id": 1}])
    )
    non_empty_tables = collect_sorted_tuples(
        bootstrap(warehouse).filter("row_count > 0"), "table_name", "row_count"
    )
    assert non_empty_tables == [("demand_overrides", 1), ("demand_predictions", 2)]
    assert all(
        (tmp_path / "Team's data" / name).is_dir()
        for name in (*tables.LAYERS, "landing")
    )


def test_explain_prediction_is_safe_from_sql_injection(spark, warehouse):
    importances = [
        ("445", "month", 1),
        ("445", "lag_1m", 1),
        ("445", "lag_6m", 5),
        ("455", "month", 9),
    ]
    rows = [
        dict(zip(("naics_code", "feature", "mean_abs_shap"), row))
        for row in importances
    ]
    warehouse.replace(tables.IMPORTANCE, table(spark, schemas.IMPORTANCE, rows))
    sql_functions.register_explain_prediction(warehouse)
    query = "SELECT * FROM explain_prediction(?, NULL)"
    assert collect_sorted_tuples(spark.sql(query, ["445"]), "rank", "feature") == [
        (1, "lag_6m"),
        (2, "lag_1m"),
        (3, "month"),
    ]
    assert spark.sql(query, ["445' OR '1'='1"]).isEmpty()
    assert (
        warehouse.read(tables.DECISION_LOG).first().action == "sql_function_registered"
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (path,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("rows", [0, scratch.REPORT_ROWS, scratch.REPORT_ROWS + 5])
def test_materialized_report_keeps_all_rows_at_any_size(spark, rows):
    report_df = scratch.settle(spark.range(rows))
    assert report_df.count() == rows
    assert bool(report_df.inputFiles()) == (rows > scratch.REPORT_ROWS)


@pytest.mark.parametrize("small_file_rows", [0, 100])
def test_rewrite_transforms_only_affected_months(
    spark, warehouse, monkeypatch, small_file_rows
):
    monkeypatch.setattr("tillcast.sources.warehouse.SMALL_FILE_ROWS", small_file_rows)
    warehouse.replace(
        PREDICTIONS, make_predictions_df(spark, *((offset, 1) for offset in range(12)))
    )
    transformed_months = []

    def double_errors(existing_df):
        transformed_months.extend(collect_sorted_tuples(existing_df, "ref_date"))
        return existing_df.withColumn("pct_error", 2 * col("pct_error"))

    warehouse.rewrite(PREDICTIONS, make_predictions_df(spark, (3, 0)), double_errors)
    assert transformed_months == [(month(3),)]
    stored_rows = collect_sorted_tuples(
        warehouse.read(PREDICTIONS), "ref_date", "pct_error"
    )
    assert stored_rows == [
        (month(offset), 2 if offset == 3 else 1) for offset in range(12)
    ]

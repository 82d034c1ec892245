"""Streaming retail sales pipeline: landing files -> raw table -> validated table -> silver view."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillcast.operators import quality
from tillcast.operators.retail import in_scope, cast_retail
from tillcast.plans.governance import log_decision
from tillcast.plans.incremental import merge_pulls
from tillcast.sources import schemas, tables
from tillcast.sources.inputs import MAX_BYTES_PER_TRIGGER
from tillcast.sources.landing import Landing
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.runner import run_available_now

_GATE = "retail_gate"
_REJECTED = "update_rejected"


class FailedUpdateError(RuntimeError):
    """Raised when a micro-batch violates a fatal data quality rule. None of its rows are written."""


def ingest(
    landing: Landing,
    warehouse: Warehouse,
    today: date | None = None,
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
) -> None:
    """Append new retail files to the raw table unchanged, then run the new rows through the quality gate."""
    raw_writer = landing.stream("retail", max_bytes_per_trigger).writeStream.format(
        "parquet"
    )
    run_available_now(
        raw_writer.option("path", warehouse.path(tables.RAW_RETAIL)),
        warehouse,
        "retail_raw",
    )
    gate(warehouse.stream(tables.RAW_RETAIL, max_bytes_per_trigger), warehouse, today)


def gate(raw_df: DataFrame, warehouse: Warehouse, today: date | None = None) -> None:
    """Read each raw micro-batch once, write its per-rule counts and valid rows, and extend the silver view.

    A batch with a future date writes only its counts and then fails. It is retried on each call and blocks
    all later batches until that date is reached or the batch is skipped with `reject_update`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            warehouse.write_update(
                tables.RULE_COUNTS, quality.rule_counts(batch_df, today), batch_id
            )
            if future_row_count := _count_future_dated_rows(warehouse, batch_id):
                if _is_rejected(warehouse, batch_id):
                    return
                raise FailedUpdateError(
                    f"{future_row_count} rows of update {batch_id} break {quality.NO_FUTURE_DATES}"
                )
            valid_df = quality.enforce_rules(batch_df, quality.bronze_rules())
            warehouse.write_update(tables.VALIDATED_RETAIL, valid_df, batch_id)
            # The view only filters rows, so appending each batch is equivalent to a full recompute.
            warehouse.write_update(
                tables.SILVER_VIEW, quality.build_silver_view(valid_df), batch_id
            )
        finally:
            batch_df.unpersist()

    run_available_now(
        cast_retail(raw_df).writeStream.foreachBatch(write_batch),
        warehouse,
        "retail_clean",
    )


def reject_update(warehouse: Warehouse, batch_id: int, reason: str) -> None:
    """Log the decision to skip a failed micro-batch. Its rows remain in the raw table and the rule counts."""
    if batch_id not in warehouse.update_ids(
        tables.RULE_COUNTS
    ) or not _count_future_dated_rows(warehouse, batch_id):
        raise ValueError(f"update {batch_id} has not failed")
    log_decision(warehouse, _GATE, _REJECTED, update_id=batch_id, reason=reason)


def count_rules(
    raw_df: DataFrame, warehouse: Warehouse, today: date | None = None
) -> None:
    """Write only each micro-batch's per-rule counts, as an alternative to `gate` that never fails on invalid rows."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.write_update(
            tables.RULE_COUNTS, quality.rule_counts(batch_df, today), batch_id
        )

    typed_df = cast_retail(raw_df).select(*quality.CHECKED_COLUMNS)
    run_available_now(
        typed_df.writeStream.foreachBatch(write_batch), warehouse, "rule_counts"
    )


def get_rule_totals(warehouse: Warehouse) -> DataFrame:
    """Return checked and failed row counts per rule across all micro-batches, or zeros if none have run."""
    zero_counts_df = quality.rule_counts(
        schemas.create_literal_df(warehouse.spark, schemas.BRONZE_RETAIL, [])
    )
    return (
        zero_counts_df.unionByName(warehouse.read(tables.RULE_COUNTS, optional=True))
        .groupBy("rule_name", "stage")
        .agg(
            F.sum("checked_rows").alias("checked_rows"),
            F.sum("failed_rows").alias("failed_rows"),
        )
    )


def upsert_panel(raw_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert each raw micro-batch into the stored panel. No state is kept outside the table."""
    bronze_df = cast_retail(raw_df.filter(in_scope()))
    writer = bronze_df.writeStream.foreachBatch(
        lambda batch_df, _: merge_pulls(warehouse, batch_df)
    )
    run_available_now(writer, warehouse, "retail_panel")


def _count_future_dated_rows(warehouse: Warehouse, batch_id: int) -> int:
    counts_df = warehouse.read_updates(tables.RULE_COUNTS, [batch_id])
    return (
        counts_df.filter(col("rule_name") == quality.NO_FUTURE_DATES)
        .first()
        .failed_rows
    )


def _is_rejected(warehouse: Warehouse, batch_id: int) -> bool:
    decisions_df = warehouse.read(tables.DECISION_LOG, optional=True)
    rejections_df = decisions_df.filter(
        (col("agent_name") == _GATE) & (col("action") == _REJECTED)
    )
    return not rejections_df.filter(
        col("details").startswith(f"update_id={batch_id} ")
    ).isEmpty()

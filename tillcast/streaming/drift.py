"""Monitor monthly forecast error over a stream of scored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.operators import monitoring
from tillcast.sources import tables
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.runner import run_available_now

# Partial aggregation runs before the shuffle, so a few state partitions suffice regardless of input size.
STATE_PARTITIONS = 4


def monitor_drift(predictions: DataFrame, warehouse: Warehouse) -> None:
    """Refresh the monthly drift table after each micro-batch.

    The state is one count and sum per month and category. That is small enough to retain indefinitely,
    so there is no watermark and late rows are never dropped.
    """

    def refresh_drift_table(batch_df: DataFrame, _: int) -> None:
        warehouse.replace(tables.MONTHLY_DRIFT, monitoring.monthly_drift(batch_df))

    error_totals_df = monitoring.aggregate_errors(predictions, "ref_date", "naics_code")
    writer = error_totals_df.writeStream.outputMode("complete").foreachBatch(
        refresh_drift_table
    )
    run_available_now(
        writer,
        warehouse,
        "monthly_drift",
        {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)},
    )

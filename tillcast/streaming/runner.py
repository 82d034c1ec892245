"""Run streaming queries to completion with the `availableNow` trigger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.streaming import DataStreamWriter

from tillcast.session import changed_settings
from tillcast.sources.warehouse import Warehouse


def run_available_now(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    checkpoint_name: str,
    conf: Mapping[str, str] | None = None,
) -> None:
    """Process all available input, resuming from the named checkpoint. Raise if a micro-batch fails.

    A streaming query clones the Spark session when it starts, so `conf` applies only to this query.
    """
    checkpoint_path = f"{warehouse.root}/checkpoints/{checkpoint_name}"
    with changed_settings(warehouse.spark, conf or {}):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()

"""Streaming jobs over the assistant's logs: tool call auditing and chat session state tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillcast.operators import messages, sessions
from tillcast.operators.relational import max_per_key
from tillcast.sources import tables
from tillcast.sources.scratch import materialized
from tillcast.sources.tables import Table
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.runner import run_available_now

# Write a full snapshot of all sessions every N micro-batches, so readers can skip earlier batches.
UPDATES_PER_SNAPSHOT = 16

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def log_calls(calls_df: DataFrame, warehouse: Warehouse) -> None:
    """Append each tool call to the audit table exactly once, however late it or its duplicates arrive."""
    _append_new_events(calls_df, warehouse, tables.TOOL_CALL_LOG)


def track_sessions(exchanges_df: DataFrame, warehouse: Warehouse) -> None:
    """Write each exchange's guardrail verdict once, then the session states changed by each micro-batch.

    Sessions never expire, so state is kept on disk in RocksDB unless another state store is configured.
    """
    screened_df = messages.apply_guardrail(messages.extract_texts(exchanges_df))
    _append_new_events(screened_df, warehouse, tables.SCREENED_EXCHANGES)
    states_df = sessions.session_states(warehouse.stream(tables.SCREENED_EXCHANGES))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % UPDATES_PER_SNAPSHOT == 0:
            previous_df = warehouse.read_updates(
                tables.SESSION_STATES, range(batch_id - UPDATES_PER_SNAPSHOT, batch_id)
            )
            batch_df = _get_latest_states(
                batch_df.withColumn(tables.BY_UPDATE, lit(batch_id)).unionByName(
                    previous_df
                )
            )
        warehouse.write_update(tables.SESSION_STATES, batch_df, batch_id)

    state_store_conf = {
        _STATE_STORE_PROVIDER_KEY: warehouse.spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        )
    }
    run_available_now(
        states_df.writeStream.outputMode("update").foreachBatch(write_batch),
        warehouse,
        "session_states",
        state_store_conf,
    )


def get_current_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the latest state of each session, using the last full snapshot and subsequent micro-batches."""
    batch_ids = warehouse.update_ids(tables.SESSION_STATES)
    recent_ids = [
        batch_id
        for batch_id in batch_ids
        if batch_id >= batch_ids[-1] - batch_ids[-1] % UPDATES_PER_SNAPSHOT
    ]
    return _get_latest_states(warehouse.read_updates(tables.SESSION_STATES, recent_ids))


def _get_latest_states(states_df: DataFrame) -> DataFrame:
    columns = tables.SESSION_STATES.schema
    order_cols = [tables.BY_UPDATE, *(name for name in columns if name != "session_id")]
    return max_per_key(states_df, ["session_id"], order_cols).select(*columns)


def _append_new_events(
    events_df: DataFrame, warehouse: Warehouse, table: Table
) -> None:
    """Append streamed events whose key is not already in the table.

    Deduplicating against the table means there is no streaming state to grow or expire and, unlike in
    streaming deduplication, each task drops its local duplicates before the shuffle. Duplicates share
    the original's event time, so only the day partitions present in a micro-batch are listed and read.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df.distinct()) as deduped_df:
            warehouse.append(
                table,
                deduped_df.join(
                    warehouse.read_beside(table, deduped_df),
                    list(table.key),
                    "left_anti",
                ),
            )

    run_available_now(
        events_df.select(*table.schema).writeStream.foreachBatch(append_batch),
        warehouse,
        table.name,
    )

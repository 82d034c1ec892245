"""Reconstruct the assistant's context and history for each chat session from screened exchanges.

Exchanges are ordered by `sent_at`, then `exchange_id`. Those with a null session ID are handled independently.

The log can be heavily skewed toward one session, so no window runs over all of a session's exchanges.
Instead, the log is range-partitioned into balanced slices, windows run within each slice, and state
is propagated to later slices through a summary with one row per session and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    last,
    lit,
    max_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillcast.operators.messages import ALLOWED, VERDICTS
from tillcast.operators.relational import range_partition
from tillcast.session import get_shuffle_partitions

# Number of exchanges per task when building the histories of a long session.
HISTORIES_PER_TASK = 200

_ORDER_COLUMNS = ("sent_at", "exchange_id")
_SLICE_KEYS = ["session_id", "slice"]
_CONTEXT_COLUMNS = ("category", "geo")


def forward_fill_context(screened: DataFrame) -> DataFrame:
    """Return each exchange with the last category and province mentioned earlier in its session."""
    mention_cols = [f"named_{name}" for name in _CONTEXT_COLUMNS]
    partitioned = _partition_sessions(screened, mention_cols)
    last_mentions = (
        partitioned.filter(col("session_id").isNotNull())
        .groupBy(*_SLICE_KEYS)
        .agg(
            *(
                _latest_non_null(f"named_{name}").alias(name)
                for name in _CONTEXT_COLUMNS
            )
        )
    )
    prior_context = last_mentions.withColumns(
        {
            name: last(name, True).over(_preceding_slices_window())
            for name in _CONTEXT_COLUMNS
        }
    )
    context_cols = (
        coalesce(
            last(f"named_{name}", True).over(_preceding_rows_window()), col(name)
        ).alias(f"context_{name}")
        for name in _CONTEXT_COLUMNS
    )
    return partitioned.join(prior_context, _SLICE_KEYS, "left").select(
        "exchange_id", "session_id", *mention_cols, *context_cols
    )


def number_turns(screened: DataFrame) -> DataFrame:
    """Return one row per accepted turn, numbered from 1 within its session.

    A turn's history is the session's turns with a lower number. Unlike `build_histories`,
    the output grows linearly with the log, so it scales to sessions of any length.
    """
    return _number_turns_with_totals(screened).drop("session_turns")


def build_histories(
    screened: DataFrame, per_task: int = HISTORIES_PER_TASK
) -> DataFrame:
    """Return each accepted exchange with an array of all earlier accepted turns in its session.

    Turns are grouped into blocks, and each block is replicated to itself and every later block in its session.
    Each task then assembles only the turns up to its own block, so its input is bounded by its output size.
    """
    num_partitions = get_shuffle_partitions(screened.sparkSession)
    session_keys = ["session_id", "alone"]
    block, last_block = (
        floor((turn - 1) / (2 * per_task))
        for turn in (col("turn"), F.max("session_turns"))
    )
    block_turns = sort_array(
        collect_list(
            struct("turn", "exchange_id", struct("role", "text").alias("said"))
        )
    )
    prefix_blocks = sort_array(collect_list(struct("block", "said")))["said"]
    exchange_ids = F.filter(block_turns["exchange_id"], lambda _, index: index % 2 == 0)
    turn_count = (2 * (col("reader") * per_task + col("place"))).cast("int")
    return (
        _number_turns_with_totals(screened)
        .groupBy("session_id", _null_session_key().alias("alone"), block.alias("block"))
        .agg(
            block_turns["said"].alias("said"),
            exchange_ids.alias("exchange_ids"),
            last_block.alias("last_block"),
        )
        .repartition(num_partitions, xxhash64(*session_keys, "block"))
        .withColumn("reader", explode(sequence("block", "last_block")))
        .repartition(num_partitions, *session_keys, "reader")
        .groupBy(*session_keys, "reader")
        .agg(
            flatten(prefix_blocks).alias("turns"),
            max_by("exchange_ids", "block").alias("exchange_ids"),
        )
        .select(
            "session_id",
            "reader",
            "turns",
            posexplode("exchange_ids").alias("place", "exchange_id"),
        )
        .select(
            "exchange_id",
            "session_id",
            turn_count.alias("turn_count"),
            F.slice("turns", lit(1), turn_count).alias("history"),
        )
    )


def session_states(deduplicated: DataFrame) -> DataFrame:
    """Aggregate each session's guardrail counts and latest context from a deduplicated table or stream."""
    return (
        deduplicated.filter(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(f"{verdict}_count")
                for verdict in VERDICTS
            ),
            F.max("sent_at").alias("last_sent_at"),
            *(
                _latest_non_null(f"named_{name}").alias(name)
                for name in _CONTEXT_COLUMNS
            ),
        )
    )


def _number_turns_with_totals(screened: DataFrame) -> DataFrame:
    """Return the rows of `number_turns`, each with its session's total turn count."""
    partitioned = _partition_sessions(
        screened.filter(col("verdict") == ALLOWED), ["user_message", "answer"]
    )
    slice_counts = (
        partitioned.filter(col("session_id").isNotNull()).groupBy(*_SLICE_KEYS).count()
    )
    total = F.sum("count").over(Window.partitionBy("session_id")).alias("total")
    offsets = slice_counts.select(
        *_SLICE_KEYS,
        F.sum("count").over(_preceding_slices_window()).alias("offset"),
        total,
    )
    prior_count = coalesce("offset", lit(0)) + count("*").over(_preceding_rows_window())
    turn = 2 * col("earlier") + col("half") + 1
    session_turns = 2 * coalesce("total", lit(1))
    return (
        partitioned.join(offsets, _SLICE_KEYS, "left")
        .withColumn("earlier", prior_count)
        .select(
            "session_id",
            "exchange_id",
            "earlier",
            "total",
            posexplode(_turns_array()).alias("half", "said"),
        )
        .select(
            "session_id",
            "exchange_id",
            turn.alias("turn"),
            "said.*",
            session_turns.alias("session_turns"),
        )
    )


def _partition_sessions(screened: DataFrame, columns: list[str]) -> DataFrame:
    partitioned = range_partition(
        screened.select("session_id", *_ORDER_COLUMNS, *columns).distinct(),
        "session_id",
        *_ORDER_COLUMNS,
    )
    return partitioned.withColumn("slice", coalesce(_null_session_key(), col("slice")))


def _null_session_key() -> Column:
    """Return `exchange_id` as a fallback key when `session_id` is null, otherwise null."""
    return when(col("session_id").isNull(), col("exchange_id"))


def _preceding_rows_window() -> WindowSpec:
    return (
        Window.partitionBy(*_SLICE_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy("session_id")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _latest_non_null(name: str) -> Column:
    return max_by(name, when(col(name).isNotNull(), struct(*_ORDER_COLUMNS)))


def _turns_array() -> Column:
    return array(
        struct(lit("user").alias("role"), col("user_message").alias("text")),
        struct(lit("assistant").alias("role"), col("answer").alias("text")),
    )

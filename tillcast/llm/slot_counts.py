"""Aggregate hash slot counts over a DataFrame into a fixed-size array."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.arrays import (
    pack_binary_column,
    unpack_binary_column,
    find_run_starts,
)

SLOT_BITS = 20

# Tasks emit their partial counts in stripes of 2**_STRIPE_BITS slots, one row per stripe.
_STRIPE_BITS = 12
_STRIPE_SCHEMA = "stripe long, counts binary"
_SLOT_COUNT_DTYPE = np.dtype([("slot", np.uint32), ("count", np.int64)])

Batches = Iterator[pa.RecordBatch]


def count_slots(
    df: DataFrame, extract_slots: Callable[[Batches], Iterator[np.ndarray]]
) -> np.ndarray:
    """Count how often `extract_slots` yields each slot index in `[0, 2**SLOT_BITS)` across all rows."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(2**SLOT_BITS, np.int64)
        for slots in extract_slots(batches):
            np.add.at(totals, slots, 1)
        yield _pack_stripes(totals)

    def merge_counts(batches: Batches) -> Batches:
        yield _pack_stripes(_sum_stripes(batches))

    partial_counts = df.mapInArrow(count_partition, _STRIPE_SCHEMA)
    return _sum_stripes(
        partial_counts.repartition("stripe")
        .mapInArrow(merge_counts, _STRIPE_SCHEMA)
        .toArrow()
        .to_batches()
    )


def _pack_stripes(totals: np.ndarray) -> pa.RecordBatch:
    slots = np.flatnonzero(totals)
    records = np.empty(len(slots), _SLOT_COUNT_DTYPE)
    records["slot"], records["count"] = slots, totals[slots]
    starts = find_run_starts(slots >> _STRIPE_BITS)
    counts = pack_binary_column(records, np.append(starts, len(slots)))
    return pa.record_batch({"stripe": slots[starts] >> _STRIPE_BITS, "counts": counts})


def _sum_stripes(stripes: Batches) -> np.ndarray:
    totals = np.zeros(2**SLOT_BITS, np.int64)
    for batch in stripes:
        records, _ = unpack_binary_column(batch["counts"], _SLOT_COUNT_DTYPE)
        np.add.at(totals, records["slot"], records["count"].copy())
    return totals

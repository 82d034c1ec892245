"""Skew-resistant joins, rankings and aggregations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    get,
    grouping,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillcast.domain import ALL
from tillcast.sources.scratch import materialize, settle

# Number of salt values, which caps how many tasks can process one join key.
NUM_SALTS = 4096

# Maximum size of a broadcast table, measured as serialized JSON.
BROADCAST_THRESHOLD_BYTES = 32 * 2**20

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def max_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with the `order_cols` of its highest-ranked row. Nulls rank lowest.

    Using an aggregate lets each task partially aggregate its rows before the shuffle.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("best"))
        .select(*keys, "best.*")
    )


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join `table`, which has unique keys and may be any size, to `rows`, whose keys may be skewed.

    The `spread_by` columns are hashed into a salt that distributes a hot key across tasks. Rows of `table`
    are replicated only for the salts present in `rows`, so the copies never outnumber `rows`.
    """
    salted_rows = rows.withColumn("salt", pmod(xxhash64(*spread_by), lit(NUM_SALTS)))
    salted_table = salted_rows.select(*keys, "salt").distinct().join(table, list(keys))
    return salted_rows.join(salted_table, [*keys, "salt"], "left").drop("salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left-join a materialized lookup `table`: broadcast it if it fits in `max_bytes`, otherwise use `salted_join`."""
    if _measured_bytes(table) > max_bytes:
        return salted_join(rows, table, keys, spread_by)
    return rows.join(broadcast(table), list(keys), "left")


def broadcast_if_small(
    table: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized `table` if it fits in `max_bytes`. Use for joins without key skew."""
    return broadcast(table) if _measured_bytes(table) <= max_bytes else table


def join_by_category(
    rows: DataFrame, lookup_df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Deduplicate `lookup_df` to the greatest row per `naics_code`, then left-join it with `lookup_join`."""
    deduplicated = settle(
        max_per_key(lookup_df, ["naics_code"], lookup_df.drop("naics_code").columns)
    )
    return lookup_join(rows, deduplicated, ["naics_code"], rows.columns, max_bytes)


def aggregate_with_total(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by `key` and add a grand total row labelled `all`. Empty input returns no rows."""
    grouped = rows.rollup(key).agg(grouping(key).alias("is_total"), *aggregates)
    return grouped.withColumn(
        key, when(col("is_total") == 1, ALL).otherwise(col(key))
    ).drop("is_total")


def compute_summaries(
    rows: DataFrame, summaries: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per set of named aggregates in a single pass, even for empty input."""
    structs = (
        struct(*(expr.alias(name) for name, expr in summary.items()))
        for summary in summaries
    )
    return rows.agg(array(*structs).alias("summaries")).select(inline("summaries"))


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters use it.

    With an ordinary column, predicate pushdown duplicates the expression for each reference.
    """
    return rows.select("*", explode(array(expr)).alias(name))


def range_partition(rows: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort rows into balanced range partitions, adding the partition ID (`slice`) and the index within it (`place`).

    Spark samples the range boundaries, so the result is materialized to keep them stable across reads.
    """
    row_index = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return materialize(
        rows.orderBy(*order_cols).withColumns(
            {"slice": spark_partition_id(), "place": row_index}
        )
    )


def with_global_row_number(rows: DataFrame, *order_cols: Column) -> DataFrame:
    """Add a 1-based global row number, `position`, using cumulative partition sizes as offsets."""
    partitioned = range_partition(rows, *order_cols)
    sizes = dict(partitioned.groupBy("slice").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    position = get(lit(list(offsets)), "slice") + col("place")
    return partitioned.select(position.cast("int").alias("position"), *rows.columns)


def _measured_bytes(table: DataFrame) -> int:
    (size,) = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return size or 0

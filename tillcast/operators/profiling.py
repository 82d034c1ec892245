"""Data profiling: counts, ranges and correlations, each computed in a single table scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillcast.domain import SUPPRESSED_STATUS
from tillcast.operators.relational import (
    compute_summaries,
    union_all,
    with_global_row_number,
)

# Approximate quantiles have a relative rank error of at most 1/2000; distinct counts have a 0.8% standard error.
_QUANTILE_ACCURACY = 2_000
_SKETCH_BITS = 14


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and date range of each table."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            F.min("ref_date").alias("first_date"),
            F.max("ref_date").alias("last_date"),
        )
        for name, df in tables.items()
    )


def profile_segments(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, `value` count and sum, and date range per table and segment."""
    return union_all(
        df.groupBy("segment_id").agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count("value").alias("value_count"),
            F.sum("value").alias("value_sum"),
            F.min("ref_date").alias("first_date"),
            F.max("ref_date").alias("last_date"),
        )
        for name, df in tables.items()
    )


def count_by_groups(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]], key_names: Sequence[str]
) -> DataFrame:
    """Count rows for each grouping set of string columns, aliasing the keys to `key_names`.

    Rows are pre-aggregated by all grouping columns, so only the counts are replicated per grouping set.
    """
    columns = dict.fromkeys(
        column for keys in grouping_sets.values() for column in keys
    )

    def build_group_key(name: str, keys: Sequence[str]) -> Column:
        padded = [col(key) for key in keys] + [lit(None).cast("string")] * (
            len(key_names) - len(keys)
        )
        return struct(
            lit(name).alias("breakdown"),
            *(key.alias(label) for key, label in zip(padded, key_names)),
        )

    return (
        df.groupBy(*columns)
        .count()
        .select(
            inline(
                array(
                    *(
                        build_group_key(name, keys)
                        for name, keys in grouping_sets.items()
                    )
                )
            ),
            "count",
        )
        .groupBy("breakdown", *key_names)
        .agg(F.sum("count").alias("row_count"))
    )


def get_distinct_values(extract: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of the given string columns per `table_id`."""
    unpivoted = extract.unpivot(
        "table_id", list(columns), "column_name", "column_value"
    )
    return unpivoted.filter(col("column_value").isNotNull()).distinct()


def rank_geos_by_suppression(
    bronze: DataFrame, suppressed_status: str = SUPPRESSED_STATUS
) -> DataFrame:
    """Rank geographies by descending suppressed row count, excluding those with none."""
    counts = bronze.groupBy("geo").agg(
        count_if(col("status") == suppressed_status).alias("suppressed_rows"),
        count("*").alias("total_rows"),
    )
    affected_geos = counts.filter(col("suppressed_rows") > 0)
    shares = affected_geos.withColumn(
        "suppressed_share", col("suppressed_rows") / col("total_rows")
    )
    return with_global_row_number(
        shares, desc("suppressed_rows"), asc_nulls_last("geo")
    )


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count and the date range of its non-null values."""

    def build_metrics(name: str) -> Mapping[str, Column]:
        non_null_date = when(col(name).isNotNull(), col("ref_date"))
        return {
            "column_name": lit(name),
            "row_count": count("*"),
            "null_count": count("*") - count(name),
            "first_date": F.min(non_null_date),
            "last_date": F.max(non_null_date),
        }

    return compute_summaries(df, map(build_metrics, columns))


def compute_correlations(
    df: DataFrame, target: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's Pearson correlation with `target` over non-null pairs; null if either is constant."""

    def build_metrics(name: str) -> Mapping[str, Column]:
        x = when(col(target).isNotNull(), col(name))
        y = when(col(name).isNotNull(), col(target))
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
        return {
            "column_name": lit(name),
            "pair_count": count(x),
            "correlation": when(both_vary, clamped),
        }

    return compute_summaries(df, map(build_metrics, columns))


def audit_join(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report row counts before and after joining signal columns, and how many rows have a non-null signal."""
    added_columns = [name for name in after.columns if name not in before.columns]
    counts = after.agg(
        count("*").alias("rows_after"),
        lit(len(added_columns)).alias("columns_added"),
        count(coalesce(*added_columns)).alias("rows_with_signal"),
    )
    return counts.select(before.select(count("*")).scalar().alias("rows_before"), "*")


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Sequence[float],
    *extra_aggs: Column,
) -> DataFrame:
    """Estimate quantiles of `column` by key. They are named `<column>_p50` etc. and follow the `extra_aggs` columns."""
    estimates = percentile_approx(column, list(quantiles), _QUANTILE_ACCURACY).alias(
        "estimates"
    )
    quantile_exprs = {
        f"{column}_p{100 * q:02.0f}": col("estimates")[i]
        for i, q in enumerate(quantiles)
    }
    return (
        df.groupBy(*keys)
        .agg(*extra_aggs, estimates)
        .withColumns(quantile_exprs)
        .drop("estimates")
    )


def sketch_by_category(bronze: DataFrame) -> DataFrame:
    """Profile each category with exact counts, an HLL estimate of distinct series and approximate sales quantiles."""
    approx_series = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("segment_id", "geo"), _SKETCH_BITS)
    )
    counts = (
        count("*").alias("row_count"),
        count("value").alias("value_count"),
        approx_series.alias("approx_series"),
    )
    categorized = bronze.filter(col("naics_code").isNotNull())
    return estimate_quantiles(
        categorized, ["naics_code"], "value", (0.01, 0.5, 0.99), *counts
    )

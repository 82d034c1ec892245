"""Retail panel queries: medallion layers, data quality and features."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.domain import CATEGORIES, LEGACY_CODES, SERIES_MONTH_KEY
from tillcast.operators import features, profiling, quality, retail
from tillcast.plans import incremental, sql_functions
from tillcast.plans.bootstrap import bootstrap
from tillcast.queries.dataset import Dataset
from tillcast.sources import tables
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming import retail as retail_stream

NEW_PULLS_FROM = datetime(2026, 1, 1, tzinfo=timezone.utc)


def bootstrap_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a warehouse, load the prediction history, and list the tables after an idempotent rerun."""
    warehouse = Warehouse.temporary(spark)
    bootstrap(warehouse)
    warehouse.append(
        tables.PREDICTIONS, Dataset(spark, folder).table("prediction_history")
    )
    return bootstrap(warehouse)


def calendar_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build lag features by calendar month, so a suppressed month cannot misalign the year-ago value."""
    return features.build_calendar_features(Dataset(spark, folder).silver_retail)


def series_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the missing months in each series and the feature rows they misalign."""
    return features.build_gap_report(Dataset(spark, folder).silver_retail)


def remap_legacy_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver panel with legacy category codes mapped to current ones, so early history is usable."""
    return retail.clean_with_legacy_codes(
        Dataset(spark, folder).retail_in_scope((*CATEGORIES, *LEGACY_CODES))
    )


def time_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each feature row to the training set or the twelve-month holdout, and flag complete rows."""
    split_df = features.split_by_time(Dataset(spark, folder).gold)
    return split_df.select(*SERIES_MONTH_KEY, "cutoff_date", "split", "is_complete")


def latest_values_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest non-null value of each feature per series, for publishing."""
    return features.get_latest_non_null_values(Dataset(spark, folder).gold)


def preview_series_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten feature rows of each segment's Ontario food series, for spot-checking lags."""
    series_df = features.build_features(
        retail.clean_retail(
            Dataset(spark, folder).retail_in_scope(["445"], ["Ontario"])
        )
    )
    columns = (
        "segment_id",
        "position",
        "ref_date",
        "value",
        "lag_1m",
        "lag_2m",
        "lag_12m",
        "rolling_3m_avg",
    )
    return features.get_earliest_rows(series_df, 10).select(*columns)


def profile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count, column count and date range of each bronze, silver and gold table."""
    dataset = Dataset(spark, folder)
    return profiling.profile_tables(
        {
            "bronze_retail": dataset.bronze_retail,
            "bronze_signals": dataset.bronze_signals,
            "silver_retail": dataset.silver_retail,
            "silver_signals": dataset.silver_signals,
            "gold_features": dataset.gold,
        }
    )


def retail_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bronze rows by category, by quality flag, by geography, and by category and geography."""
    groupings = {
        "category": ("naics_code", "naics_description"),
        "status": ("status",),
        "geo": ("geo",),
        "category_geo": ("naics_code", "geo"),
    }
    return profiling.count_by_groups(
        Dataset(spark, folder).bronze_retail, groupings, ("key_1", "key_2")
    )


def suppression_by_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Rank geographies by how often their values are suppressed, which makes them harder to forecast."""
    return profiling.rank_geos_by_suppression(Dataset(spark, folder).bronze_retail)


def approx_bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each category's distinct series count and sales distribution in a single pass."""
    return profiling.sketch_by_category(Dataset(spark, folder).bronze_retail)


def validate_no_future_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each past month's pulls as one batch, rejecting it if any row is dated after that month."""
    return incremental.replay_monthly_updates(
        Warehouse.temporary(spark), Dataset(spark, folder).bronze_retail
    )


def incremental_gold_update(
    spark: SparkSession, folder: str, cutoff: datetime = NEW_PULLS_FROM
) -> DataFrame:
    """Apply pulls at or after `cutoff` on top of the earlier ones and return the changed feature rows."""
    warehouse = Warehouse.temporary(spark)
    bronze_df = Dataset(spark, folder).retail_in_scope()
    is_new = quality.satisfies_all(col("pulled_at") >= cutoff)
    incremental.rebuild_from_pulls(warehouse, bronze_df.filter(~is_new))
    return incremental.apply_pulls(warehouse, bronze_df.filter(is_new))


def silver_route_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the batch panel against the streaming view, as a check before one replaces the other."""
    dataset = Dataset(spark, folder)
    stream_view_df = quality.build_silver_view(
        quality.enforce_rules(dataset.retail_in_scope(), quality.bronze_rules())
    )
    return retail.diff_batch_and_stream(dataset.silver_retail, stream_view_df)


def stream_expectation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count the streamed retail rows checked and rejected by each data-quality rule."""
    warehouse = Warehouse.temporary(spark)
    retail_stream.count_rules(
        Dataset(spark, folder).stream("retail_landing"), warehouse
    )
    return retail_stream.get_rule_totals(warehouse)


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed rows, including revisions and late-arriving pulls, and return the silver panel."""
    warehouse = Warehouse.temporary(spark)
    retail_stream.upsert_panel(
        Dataset(spark, folder).stream("retail_landing"), warehouse
    )
    return incremental.read_stored_panel(warehouse)

"""External signal queries: coverage and feature table enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.domain import LAGGED_PRICES, LAGGED_SIGNALS
from tillcast.operators import profiling, signals
from tillcast.operators.features import is_complete
from tillcast.queries.dataset import Dataset
from tillcast.sources import tables
from tillcast.sources.warehouse import Warehouse


def signal_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each signal's rows by category and by geography."""
    groupings = {
        "category": ("signal_name", "naics_code"),
        "geo": ("signal_name", "geo"),
    }
    return profiling.count_by_groups(
        Dataset(spark, folder).silver_signals, groupings, ("signal_name", "group_value")
    )


def pivot_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the signal table to one column per signal."""
    return signals.widen(Dataset(spark, folder).bronze_signals)


def signal_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each lagged signal is null and the date range of its non-null values."""
    return profiling.profile_nulls(Dataset(spark, folder).enriched, LAGGED_SIGNALS)


def target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the main lags and the price signals with sales, on rows that have both prices."""
    complete_df = Dataset(spark, folder).enriched.filter(
        is_complete(["value", "lag_12m", *LAGGED_PRICES])
    )
    return profiling.compute_correlations(
        complete_df, "value", ["value", "lag_1m", "lag_12m", *LAGGED_PRICES]
    )


def enrichment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the signal join for duplicated or dropped feature rows."""
    dataset = Dataset(spark, folder)
    return profiling.audit_join(dataset.gold, dataset.enriched)

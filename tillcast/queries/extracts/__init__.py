"""Queries that profile the downloaded extracts before ingestion into the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.operators import extracts, profiling
from tillcast.operators.relational import union_all
from tillcast.queries.dataset import Dataset


def category_prefix_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate extracted retail sales by three-digit category prefix."""
    return extracts.sum_sales_by_branch(Dataset(spark, folder).collected_retail)


def leaf_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most granular category row per branch, geography and month."""
    return extracts.select_leaf_categories(Dataset(spark, folder).collected_retail)


def leaf_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize leaf category coverage by geography."""
    return extracts.summarize_coverage_by_geo(leaf_per_branch(spark, folder))


def extract_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extracts' distinct geographies, category labels and products, for maintaining the collectors' lists."""
    dataset = Dataset(spark, folder)
    columns_by_extract = {
        "retail_extract": ("geo", "naics_label"),
        "price_extract": ("geo", "product"),
    }
    return union_all(
        profiling.get_distinct_values(dataset.table(name), columns).select(
            lit(name).alias("extract_name"), "*"
        )
        for name, columns in columns_by_extract.items()
    )

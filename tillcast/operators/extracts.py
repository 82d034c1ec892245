"""Transform raw extracts to the landing schemas and build views of the retail category hierarchy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    current_timestamp,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    struct,
    substring,
    when,
)

from tillcast import domain
from tillcast.functions.lookups import lookup
from tillcast.functions.parsing import blank_to_null, parse_month
from tillcast.operators.relational import max_per_key, lookup_join
from tillcast.sources import schemas
from tillcast.sources.scratch import materialize

# The online-sales extract has no category column; all its rows belong to this code.
ONLINE_RETAIL_CODE = "454"

FIRST_SIGNAL_MONTH = "2017-01"
FUEL_GRADE = "Regular unleaded"

# Maps each CPI product group to the NAICS category whose prices it tracks.
CPI_PRODUCTS = {
    "Food purchased from stores": "445",
    "All-items": "455",
    "Health and personal care": "456",
    "Gasoline": "457",
    "Clothing and footwear": "458",
}

# Maps cities with published fuel prices to provinces. City names match the source's spelling.
FUEL_CITIES = {
    "Toronto, Ontario": "Ontario",
    "Ottawa-Gatineau, Ontario part, Ontario/Quebec": "Ontario",
    "Thunder Bay, Ontario": "Ontario",
    "Montréal, Quebec": "Quebec",
    "Québec, Quebec": "Quebec",
    "Vancouver, British Columbia": "British Columbia",
    "Victoria, British Columbia": "British Columbia",
    "Edmonton, Alberta": "Alberta",
    "Calgary, Alberta": "Alberta",
    "Winnipeg, Manitoba": "Manitoba",
    "Regina, Saskatchewan": "Saskatchewan",
    "Saskatoon, Saskatchewan": "Saskatchewan",
}

_BRANCH_KEYS = ("segment_id", "geo", "ref_date", "naics_3")


def parse_category_code(label: Column) -> Column:
    """Extract the NAICS code from a label: `44` for total retail, otherwise the bracketed or leading digits."""
    return coalesce(
        when(label.contains("44-45"), "44"),
        blank_to_null(regexp_extract(label, r"\[([0-9]{3,5})\]", 1)),
        blank_to_null(regexp_extract(label, r"\A([0-9]{3,5})", 1)),
    )


def is_provincial(geo: Column) -> Column:
    """Return false for national and city rows, which would double-count sales. A null `geo` returns true."""
    return geo.isNull() | ((geo != domain.NATIONAL_GEO) & ~geo.contains(","))


def standardize_retail(
    extract_df: DataFrame, pulled_at: datetime | None = None
) -> DataFrame:
    """Convert both retail extracts to the landing schema, keeping provincial rows with a category code."""
    is_online = col("table_id") == domain.ONLINE_RETAIL_TABLE_ID
    label = col("naics_label")
    return (
        extract_df.filter(is_provincial(col("geo")))
        .select(
            "segment_id",
            parse_month(col("ref_date")).alias("ref_date"),
            blank_to_null(col("geo")).alias("geo"),
            when(is_online, ONLINE_RETAIL_CODE)
            .otherwise(parse_category_code(label))
            .alias("naics_code"),
            when(~is_online, label).alias("naics_description"),
            "value",
            blank_to_null(col("status")).alias("status"),
            col("table_id").alias("source_table"),
            _pull_timestamp(pulled_at),
        )
        .filter(col("naics_code").isNotNull())
    )


def prepare_cpi(extract_df: DataFrame, pulled_at: datetime | None = None) -> DataFrame:
    """Return the CPI for each forecast category and province in the landing schema."""
    filtered_df = extract_df.filter(
        col("geo").isin(*domain.PROVINCES) & col("product").isin(*CPI_PRODUCTS)
    )
    return _filter_signal_months(filtered_df, domain.CPI_TABLE_ID).select(
        "segment_id",
        "ref_date",
        "geo",
        lookup(col("product"), CPI_PRODUCTS).alias("naics_code"),
        col("value").alias("cpi_value"),
        _pull_timestamp(pulled_at),
    )


def prepare_fuel_prices(
    extract_df: DataFrame, pulled_at: datetime | None = None
) -> DataFrame:
    """Average city prices for regular fuel by province and emit the result as a signal for every category."""
    regular_fuel_df = extract_df.filter(
        col("geo").isin(*FUEL_CITIES) & col("product").contains(FUEL_GRADE)
    )
    return (
        _filter_signal_months(regular_fuel_df, domain.FUEL_TABLE_ID)
        .groupBy("segment_id", "ref_date", lookup(col("geo"), FUEL_CITIES).alias("geo"))
        .agg(avg("value").alias("signal_value"))
        .select(
            "*",
            explode(lit(list(domain.CATEGORIES))).alias("naics_code"),
            lit(domain.FUEL_SIGNAL).alias("signal_name"),
            lit(domain.FUEL_SOURCE).alias("source"),
            _pull_timestamp(pulled_at),
        )
        .select(*schemas.SIGNAL)
    )


def prepare_trends(
    extract_df: DataFrame, pulled_at: datetime | None = None
) -> DataFrame:
    """Unpivot to one national signal row per keyword and date, skipping keywords that are all null in a segment."""
    # Materialize because the input is read twice and may consist of one small file per segment.
    extract_df = materialize(extract_df)
    tracked_df = extract_df.groupBy("segment_id").agg(
        *(
            (count(keyword) > 0).alias(f"tracks_{keyword}")
            for keyword in domain.TREND_KEYWORDS
        )
    )
    signal_structs = [
        struct(
            lit(code).alias("naics_code"),
            lit(domain.TREND_PREFIX + keyword).alias("signal_name"),
            col(keyword).alias("signal_value"),
            col(f"tracks_{keyword}").alias("tracked"),
        )
        for keyword, code in domain.TREND_KEYWORDS.items()
    ]
    return (
        lookup_join(
            extract_df,
            materialize(tracked_df),
            ["segment_id"],
            spread_by=extract_df.columns,
        )
        .select(
            "segment_id",
            "ref_date",
            inline(array(*signal_structs)),
            lit(domain.NATIONAL_GEO).alias("geo"),
            lit(domain.TREND_SOURCE).alias("source"),
            _pull_timestamp(pulled_at),
        )
        .filter("tracked")
        .select(*schemas.SIGNAL)
    )


def sum_sales_by_branch(retail_df: DataFrame) -> DataFrame:
    """Sum sales by three-digit NAICS prefix. Totals include both parent categories and their children."""
    return (
        _with_branch(retail_df)
        .groupBy(*_BRANCH_KEYS)
        .agg(coalesce(F.sum("value"), lit(0.0)).alias("value"))
    )


def select_leaf_categories(retail_df: DataFrame) -> DataFrame:
    """Keep the row with the longest NAICS code for each segment, geography, month and three-digit prefix."""
    order_cols = (
        "naics_len",
        "naics_code",
        "value",
        "status",
        "naics_description",
        "source_table",
    )
    leaves_df = max_per_key(
        _with_branch(retail_df).withColumn("naics_len", length("naics_code")),
        _BRANCH_KEYS,
        order_cols,
    )
    return leaves_df.select(
        *schemas.SILVER_RETAIL, "source_table", "naics_len", "naics_3"
    )


def summarize_coverage_by_geo(leaves_df: DataFrame) -> DataFrame:
    """Return the non-null value count, distinct code count and date range, per geography and overall."""
    code_stats_df = leaves_df.groupBy("geo", "naics_code").agg(
        count("value").alias("values"),
        F.min("ref_date").alias("first"),
        F.max("ref_date").alias("last"),
    )
    agg_exprs = (
        coalesce(F.sum("values"), lit(0)).alias("value_count"),
        count_distinct("naics_code").alias("code_count"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    by_geo_df = (
        code_stats_df.groupBy("geo")
        .agg(*agg_exprs)
        .select(lit("geo").alias("scope"), "*")
    )
    overall_df = code_stats_df.agg(*agg_exprs).withColumns(
        {"scope": lit(domain.ALL), "geo": lit(domain.ALL)}
    )
    return by_geo_df.unionByName(overall_df)


def _with_branch(retail_df: DataFrame) -> DataFrame:
    valid_df = retail_df.filter(col("geo").isNotNull() & col("ref_date").isNotNull())
    return valid_df.withColumn("naics_3", substring("naics_code", 1, 3))


def _filter_signal_months(extract_df: DataFrame, table_id: str) -> DataFrame:
    recent_df = extract_df.filter(
        (col("table_id") == table_id) & (col("ref_date") >= FIRST_SIGNAL_MONTH)
    )
    return recent_df.withColumn("ref_date", parse_month(col("ref_date"))).filter(
        col("ref_date").isNotNull()
    )


def _pull_timestamp(pulled_at: datetime | None) -> Column:
    return (current_timestamp() if pulled_at is None else lit(pulled_at)).alias(
        "pulled_at"
    )

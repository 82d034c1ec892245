"""Named data quality rules shared by batch tables and streaming updates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    last_day,
    lit,
    raise_error,
    struct,
    to_json,
    trunc,
    when,
)

from tillcast.domain import (
    CATEGORIES,
    KNOWN_GEOGRAPHIES,
    PROVINCES,
    SERIES_MONTH_KEY,
    UNUSABLE_STATUSES,
)
from tillcast.functions.dates import utc_date, utc_today
from tillcast.operators.relational import compute_summaries, with_column_no_pushdown
from tillcast.sources import schemas

Rules = Mapping[str, Column]

NO_FUTURE_DATES = "no_future_dates"

# All columns referenced by the rules.
CHECKED_COLUMNS = ("ref_date", "geo", "naics_code", "value", "status")


def bronze_rules() -> Rules:
    """Return the rules a typed retail row must pass to be included in the clean table."""
    return {
        "valid_date": col("ref_date").isNotNull(),
        "positive_or_suppressed": (col("value") > 0) | col("status").isNotNull(),
        "known_geography": col("geo").isin(*KNOWN_GEOGRAPHIES),
    }


def fatal_rules(as_of_date: date | Column | None = None) -> Rules:
    """Return the rules that reject an entire update if any row fails. `as_of_date` defaults to today in UTC."""
    # Avoid `current_date`: a streaming query would reuse the date of an update's first attempt on every retry.
    max_date = lit(utc_today() if as_of_date is None else as_of_date)
    return {NO_FUTURE_DATES: col("ref_date").isNull() | (col("ref_date") <= max_date)}


def silver_rules() -> Rules:
    """Return the rules a clean row must pass to be included in the silver view."""
    return {
        "target_categories": col("naics_code").isin(*CATEGORIES),
        "major_provinces": col("geo").isin(*PROVINCES),
        "clean_status": col("status").isNull()
        | ~col("status").isin(*UNUSABLE_STATUSES),
    }


def satisfies_all(*conditions: Column) -> Column:
    """Combine the conditions with AND, treating a null result as false."""
    return coalesce(reduce(and_, conditions), lit(False))


def enforce_rules(
    df: DataFrame, drop_rules: Rules, fail_rules: Rules | None = None
) -> DataFrame:
    """Drop rows that violate `drop_rules`, and fail the job if any row violates `fail_rules`.

    Both are combined into one predicate, so filter reordering cannot drop a row before `fail_rules` are checked.
    """
    predicate = reduce(and_, drop_rules.values())
    for name, condition in (fail_rules or {}).items():
        message = concat(
            lit(f"rule {name} is broken by "), to_json(struct(*SERIES_MONTH_KEY))
        )
        predicate = when(satisfies_all(condition), predicate).otherwise(
            raise_error(message)
        )
    return df.filter(predicate)


def build_silver_view(clean: DataFrame) -> DataFrame:
    """Build the streaming pipeline's silver view. Unlike the batch panel, it retains every revision."""
    return enforce_rules(clean, silver_rules()).select(*schemas.SILVER_RETAIL)


def rule_counts(bronze: DataFrame, as_of_date: date | None = None) -> DataFrame:
    """Return each rule's stage and its checked and failed row counts, in a single pass over typed rows."""
    bronze_stage_rules = {**bronze_rules(), **fatal_rules(as_of_date)}
    stages = {
        "bronze": (lit(True), bronze_stage_rules),
        "silver": (satisfies_all(*bronze_stage_rules.values()), silver_rules()),
    }
    return compute_summaries(
        bronze,
        (
            {
                "rule_name": lit(name),
                "stage": lit(stage),
                "checked_rows": count_if(reaches_stage),
                "failed_rows": count_if(reaches_stage & ~satisfies_all(condition)),
            }
            for stage, (reaches_stage, rules) in stages.items()
            for name, condition in rules.items()
        ),
    )


def with_pull_month(bronze: DataFrame) -> DataFrame:
    """Add `pull_month`, the UTC month of `pulled_at`, and drop rows where it is null."""
    pulls = with_column_no_pushdown(
        bronze, "pull_month", trunc(utc_date(col("pulled_at")), "month")
    )
    return pulls.filter(col("pull_month").isNotNull())


def validate_monthly_updates(pulls: DataFrame) -> DataFrame:
    """Validate each month's pulls against the fatal rules, as a single update run on the last day of the month."""
    is_valid = satisfies_all(*fatal_rules(last_day("pull_month")).values())
    counts = pulls.groupBy("pull_month").agg(
        count("*").alias("input_rows"), count_if(~is_valid).alias("future_rows")
    )
    return counts.withColumn("committed", col("future_rows") == 0)


def build_rejection_entries(validation_results: DataFrame) -> DataFrame:
    """Build one decision-log entry per update rejected by `validate_monthly_updates`."""
    template = f"rule={NO_FUTURE_DATES} pull_month=%s future_rows=%d"
    details = format_string(template, col("pull_month").cast("string"), "future_rows")
    rejected = validation_results.filter(~col("committed"))
    return rejected.select(
        lit("update_rejected").alias("action"), details.alias("details")
    )

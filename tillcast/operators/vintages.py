"""Reconstruct point-in-time snapshots of the panel from pull timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    explode,
    get,
    lead,
    lit,
    make_timestamp,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillcast.domain import SERIES_KEY, SERIES_MONTH_KEY
from tillcast.functions.dates import utc_date
from tillcast.functions.numeric import percent_error
from tillcast.models.ensemble import TreeEnsemble
from tillcast.operators.features import LAG_COLUMNS, LAGS, build_feature_columns
from tillcast.operators.relational import max_per_key, with_column_no_pushdown
from tillcast.operators.retail import PULL_RANKING, in_scope, is_usable

# A monthly run starts at this hour on the first day of its month.
RUN_HOUR, RUN_ZONE = 6, "America/Toronto"


def build_series_versions(bronze: DataFrame, effective_date: Column) -> DataFrame:
    """Return one row per series with its revision history in `versions`, newest month first.

    `effective_date` is the date a pull takes effect, or null to exclude it. Each version has a `ref_date` and a
    `value`, valid from `since` (inclusive) to `until` (exclusive). Pulls are deduplicated per month and effective
    date before the shuffle and unchanged ones are dropped, so row size is bounded by the date range.
    """
    pulls = (
        bronze.filter(in_scope())
        .withColumn("since", effective_date)
        .dropna(subset=["ref_date", "since"])
    )
    latest_pulls = max_per_key(
        pulls, [*SERIES_MONTH_KEY, "since"], PULL_RANKING
    ).withColumn("usable", is_usable())
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ref_date", "since")
    state = struct("ref_date", "usable", "value")
    changes = latest_pulls.withColumn(
        "is_change", ~state.eqNullSafe(F.lag(state).over(series_window))
    ).filter("is_change")
    valid_to = when(
        lead("ref_date").over(series_window) == col("ref_date"),
        lead("since").over(series_window),
    )
    versions = sort_array(
        collect_list(struct("ref_date", "since", "until", "value")), asc=False
    )
    return (
        changes.withColumn("until", valid_to)
        .filter("usable")
        .groupBy(*SERIES_KEY)
        .agg(versions.alias("versions"))
    )


def replay_forecasts(
    bronze: DataFrame, model: TreeEnsemble, run_dates: Sequence[date]
) -> DataFrame:
    """Backtest each monthly run on the pulls available before it started, returning forecasts and their errors.

    The actual value comes from the first later run with a value for the target month; later revisions are ignored.
    All runs for a series are computed from its single row of versions, so extra runs add no shuffles.
    """
    first_run = coalesce(
        *(
            when(col("pulled_at") < _run_start_timestamp(day), day)
            for day in sorted(run_dates)
        )
    )
    runs = build_series_versions(bronze, first_run).withColumn(
        "run_date", explode(lit(sorted(set(run_dates))))
    )
    panel = col("panel")
    target_month = col("target_month")
    actuals = F.filter(
        "versions",
        lambda version: _provides_actual(version, target_month, col("run_date")),
    )
    features = (
        with_column_no_pushdown(runs, "panel", _panel_as_of(col("run_date")))
        .withColumns(
            {name: get(panel, lag - 1)["value"] for lag, name in LAG_COLUMNS.items()}
        )
        .filter(col(LAG_COLUMNS[max(LAGS)]).isNotNull())
        .withColumn("target_month", add_months(get(panel, 0)["ref_date"], 1))
        .withColumns(
            {
                **build_feature_columns(target_month),
                "first_report": try_element_at(actuals, lit(-1)),
            }
        )
    )
    actual_cols = col("first_report.since").alias("settled_on"), col(
        "first_report.value"
    ).alias("actual_value")
    forecasts = model.score(features).select(
        "run_date", *SERIES_KEY, "target_month", "predicted_value", *actual_cols
    )
    return forecasts.withColumn(
        "pct_error", percent_error("actual_value", "predicted_value")
    )


def get_latest_months_as_of(bronze: DataFrame, days: DataFrame) -> DataFrame:
    """Return the latest silver and gold months as of each `day`, using pulls from earlier UTC days.

    Pulls without a valid timestamp are ignored. Days on which silver is empty are omitted.
    """
    panel = col("panel")
    valid_from = col("since")
    valid_to = col("until")
    change_dates = sort_array(
        array_compact(array_union("versions.since", "versions.until"))
    )
    feature_months = F.filter(
        panel, lambda _, index: get(panel, index + max(LAGS))["value"].isNotNull()
    )
    series = build_series_versions(
        bronze, date_add(utc_date(col("pulled_at")), 1)
    ).withColumn("turns", change_dates)
    periods = series.select(
        "versions", "turns", posexplode("turns").alias("turn", "since")
    )
    snapshots = with_column_no_pushdown(
        periods, "panel", _panel_as_of(valid_from)
    ).select(
        valid_from,
        get("turns", col("turn") + 1).alias("until"),
        get(panel, 0)["ref_date"].alias("silver_latest"),
        get(feature_months, 0)["ref_date"].alias("gold_latest"),
    )
    latest_months = [
        F.max(name).alias(name) for name in ("silver_latest", "gold_latest")
    ]
    # The numbers of distinct periods and days are both bounded by the date range.
    by_period = (
        snapshots.groupBy(valid_from, valid_to)
        .agg(*latest_months)
        .withColumn("days", days.agg(collect_set("day")).scalar())
    )
    daily = by_period.withColumn(
        "day",
        explode(F.filter("days", lambda day: _is_valid_on(valid_from, valid_to, day))),
    )
    return daily.groupBy("day").agg(*latest_months).dropna(subset=["silver_latest"])


def _run_start_timestamp(run_date: date) -> Column:
    fields = (run_date.year, run_date.month, run_date.day, RUN_HOUR, 0, 0, RUN_ZONE)
    return make_timestamp(*map(lit, fields))


def _is_valid_on(valid_from: Column, valid_to: Column, day: Column) -> Column:
    return (valid_from <= day) & (valid_to.isNull() | (day < valid_to))


def _panel_as_of(day: Column) -> Column:
    return F.filter(
        "versions",
        lambda version: _is_valid_on(version["since"], version["until"], day),
    )


def _provides_actual(version: Column, month: Column, run_date: Column) -> Column:
    return (
        (version["since"] > run_date)
        & (version["ref_date"] == month)
        & version["value"].isNotNull()
    )

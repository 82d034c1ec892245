"""Transform raw external signals (price index, fuel price, search interest) into model features."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lag, lit, try_divide, when

from tillcast.domain import (
    CPI_SIGNAL,
    CPI_SOURCE,
    NATIONAL_GEO,
    PROVINCES,
    SERIES_KEY,
    SERIES_MONTH_KEY,
    SIGNALS,
)
from tillcast.functions.lookups import ordinal
from tillcast.functions.parsing import parse_columns
from tillcast.sources import schemas

# Approximate cap on signal rows per task. Bounds the aggregation state of two sums per signal and group.
ROWS_PER_TASK = 400_000


def union_feeds(cpi: DataFrame, fuel: DataFrame, trends: DataFrame) -> DataFrame:
    """Union the three feeds, tagging each row with its source `feed`."""
    return (
        cpi.withColumn("feed", lit("cpi"))
        .unionByName(fuel.withColumn("feed", lit("fuel")), allowMissingColumns=True)
        .unionByName(trends.withColumn("feed", lit("trends")), allowMissingColumns=True)
    )


def cast_signals(raw: DataFrame) -> DataFrame:
    """Cast raw rows from any feed to the common signal schema. Unparseable fields become null."""
    cpi_fields = {
        "signal_name": lit(CPI_SIGNAL),
        "signal_value": col("cpi_value"),
        "source": lit(CPI_SOURCE),
    }
    conformed = raw.withColumns(
        {
            name: when(col("feed") == "cpi", value).otherwise(col(name))
            for name, value in cpi_fields.items()
        }
    )
    return conformed.select(*parse_columns(schemas.SIGNAL))


def expand_national_to_provinces(
    bronze: DataFrame, provinces: Sequence[str] = PROVINCES
) -> DataFrame:
    """Explode each national row into one row per province, and drop rows with a null `geo`."""
    geos = when(col("geo") == NATIONAL_GEO, lit(list(provinces))).otherwise(
        array("geo")
    )
    return bronze.filter(col("geo").isNotNull()).withColumn("geo", explode(geos))


def widen(
    signals: DataFrame,
    names: Sequence[str] = SIGNALS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Pivot bronze or silver signals to one row per series and date, with a column for each named signal's mean.

    National rows contribute to every province. They are pre-aggregated so that only their sums are replicated.
    The input is counted, then shuffled once in long format, colocating all geographies for a month.
    """
    num_partitions = max(
        ceil(signals.count() / rows_per_task),
        signals.sparkSession.sparkContext.defaultParallelism,
    )
    signal = ordinal(col("signal_name"), names).alias("signal")
    value = col("signal_value")
    filtered = signals.filter(col("geo").isNotNull()).select(
        *SERIES_MONTH_KEY, signal, value
    )
    partitioned = filtered.repartition(
        num_partitions, "segment_id", "naics_code", "ref_date"
    )
    sums = partitioned.groupBy(*SERIES_MONTH_KEY, "signal").agg(
        F.sum(value).alias("total"), count(value).alias("known")
    )

    def sum_for_signal(column: str, signal_id: int) -> Column:
        return F.sum(when(col("signal") == signal_id, col(column).cast("double")))

    means = (
        try_divide(sum_for_signal("total", i), sum_for_signal("known", i)).alias(name)
        for i, name in enumerate(names, start=1)
    )
    return expand_national_to_provinces(sums).groupBy(*SERIES_MONTH_KEY).agg(*means)


def add_lagged_signals(
    features: DataFrame, signals: DataFrame, names: Sequence[str] = SIGNALS
) -> DataFrame:
    """Add `<signal>_lag1` columns with the signal values for the previous feature row in each series.

    Lagging the date and joining on it moves one column through the window instead of twelve, and
    avoids reshuffling the joined rows by series. The signals are never broadcast: Spark would estimate
    their size from their files, which greatly underestimates the memory that the wide rows need.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ref_date")
    lag_names = {name: f"{name}_lag1" for name in names}
    pivoted = widen(signals.filter(col("signal_name").isin(*names)), names).hint(
        "merge"
    )
    return (
        features.withColumn("signal_date", lag("ref_date").over(series_window))
        .join(
            pivoted.withColumnsRenamed({"ref_date": "signal_date", **lag_names}),
            [*SERIES_KEY, "signal_date"],
            "left",
        )
        .select(*features.columns, *lag_names.values())
    )

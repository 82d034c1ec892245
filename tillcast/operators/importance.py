"""What moves the model's predictions: Shapley values by row, by category and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    first,
    format_string,
    inline,
    lit,
    row_number,
    struct,
)

from tillcast.domain import FEATURE_LABELS, SERIES_MONTH_KEY
from tillcast.functions.lookups import category_name, lookup
from tillcast.functions.numeric import round_half_up
from tillcast.models.ensemble import TreeEnsemble
from tillcast.models.shapley import compute_shapley_values, base_value
from tillcast.operators.features import drop_incomplete_rows
from tillcast.operators.relational import join_by_category

TOP_FEATURE_COUNT = 5


def compute_row_attributions(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """One row per complete feature row and feature. A row's values and the base add up to its prediction."""
    return (
        _with_shap_values(features, model)
        .select(*SERIES_MONTH_KEY, "shap.*")
        .unpivot(list(SERIES_MONTH_KEY), list(model.features), "feature", "shap_value")
        .withColumn("base_value", lit(base_value(model)))
    )


def compute_category_attributions(
    features: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """The mean and mean absolute Shapley value of each feature in each category.

    Rows are summed while they are still wide, so only a few sums per task are shuffled. Keeping
    the description among the first keys lets that step use a hash table rather than a sort.
    """
    totals = {
        **{f"signed_{name}": col(f"shap.{name}") for name in model.features},
        **{f"absolute_{name}": F.abs(f"shap.{name}") for name in model.features},
    }
    sums = (
        _with_shap_values(features, model)
        .groupBy("naics_code", "naics_description")
        .agg(
            F.count("*").alias("rows"),
            *(F.sum(value).alias(name) for name, value in totals.items()),
        )
    )
    mean = {name: F.sum(name) / F.sum("rows") for name in totals}
    per_feature = (
        struct(
            lit(name).alias("feature"),
            mean[f"signed_{name}"].alias("mean_shap"),
            mean[f"absolute_{name}"].alias("mean_abs_shap"),
        )
        for name in model.features
    )
    return (
        sums.groupBy("naics_code")
        .agg(
            F.min("naics_description").alias("naics_description"),
            F.sum("rows").alias("explained_rows"),
            lit(base_value(model)).alias("base_value"),
            array(*per_feature).alias("per_feature"),
        )
        .select("*", inline("per_feature"))
        .drop("per_feature")
    )


def with_mean_prediction(
    by_category: DataFrame, features: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Add each category's mean prediction, which its base value and mean Shapley values must add up to."""
    scored = model.score(drop_incomplete_rows(features, model.features))
    means = scored.groupBy("naics_code").agg(
        avg("predicted_value").alias("mean_prediction")
    )
    return join_by_category(by_category, means)


def overall_importance(by_category: DataFrame) -> DataFrame:
    """From `category_attributions`: the features ranked over all rows, each row weighing the same."""
    weighted = F.sum(col("mean_abs_shap") * col("explained_rows")) / F.sum(
        "explained_rows"
    )
    return with_rank(
        by_category.groupBy("feature").agg(weighted.alias("mean_abs_shap"))
    )


def with_rank(importance: DataFrame, *groups: str) -> DataFrame:
    """Number each group's features from 1, strongest first. A group has one row per model feature."""
    strongest_first = Window.partitionBy(*groups).orderBy(
        desc("mean_abs_shap"), "feature"
    )
    return importance.withColumn(
        "rank", row_number().over(strongest_first).cast("bigint")
    )


def get_top_features(
    importance: DataFrame, count: int = TOP_FEATURE_COUNT
) -> DataFrame:
    """Each category's strongest features in planners' words, with a sentence on the first."""
    label = coalesce(lookup(col("feature"), FEATURE_LABELS), col("feature"))
    name = category_name(col("naics_code"))
    leader = first(label).over(Window.partitionBy("naics_code").orderBy("rank"))
    return (
        with_rank(importance, "naics_code")
        .filter(col("rank") <= count)
        .select(
            "naics_code",
            "rank",
            name.alias("category_name"),
            "feature",
            label.alias("driver"),
            round_half_up(col("mean_abs_shap"), 0).alias("relative_importance"),
            format_string(
                "Forecasts of %s sales depend most on %s.", name, leader
            ).alias("interpretation"),
        )
    )


def _with_shap_values(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    return drop_incomplete_rows(features, model.features).withColumn(
        "shap", compute_shapley_values(model)
    )

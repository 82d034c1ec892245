"""Queries for baselines, training experiments, model promotion, evaluation and explainability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.domain import CATEGORIES, SERIES_MONTH_KEY
from tillcast.operators import accuracy, importance, runs
from tillcast.operators.relational import union_all
from tillcast.plans import modelling, registry, sql_functions
from tillcast.queries.dataset import Dataset
from tillcast.sources import tables
from tillcast.sources.warehouse import Warehouse


def score_naive_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the three naive baselines used to benchmark models and record them as runs."""
    return modelling.score_baselines(
        Warehouse.temporary(spark), Dataset(spark, folder).gold
    )


def baseline_mape_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the MAPE of the previous-month and seasonal naive baselines by category."""
    return accuracy.baseline_errors_by_category(Dataset(spark, folder).gold)


def record_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Append the per-category baselines to the run history, then summarize each metric across runs."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, folder)
    warehouse.append(tables.RUNS, dataset.table("model_runs"))
    modelling.score_category_baselines(warehouse, dataset.gold)
    return runs.compute_metric_ranges(warehouse.read(tables.RUNS))


def train_pooled_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train one boosted-tree model on all series and return its holdout predictions."""
    _, predictions = modelling.train(
        Warehouse.temporary(spark), Dataset(spark, folder).gold
    )
    return predictions.select(
        *SERIES_MONTH_KEY, col("value").alias("actual_value"), "predicted_value"
    )


def retrain_with_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the errors of models trained with and without external signals."""
    return modelling.evaluate_signals(
        Warehouse.temporary(spark), Dataset(spark, folder).enriched
    )


def promote_champion(spark: SparkSession, folder: str) -> DataFrame:
    """Register the most accurate training run in the history as the champion."""
    return registry.promote_best(
        Warehouse.temporary(spark), Dataset(spark, folder).table("model_runs")
    )


def retrain_promote_explain(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model, promote it to champion, reload it and compute its feature importance by category."""
    attributions = modelling.retrain(
        Warehouse.temporary(spark), Dataset(spark, folder, store_gold=True).gold
    )
    return attributions.select(
        "naics_code",
        "feature",
        "explained_rows",
        "mean_shap",
        "mean_abs_shap",
        "base_value",
        "mean_prediction",
    )


def score_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row with the champion, including rows with missing features."""
    dataset = Dataset(spark, folder)
    return dataset.champion.score(dataset.gold).select(
        *SERIES_MONTH_KEY, "value", "predicted_value"
    )


def champion_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Write the champion's holdout error by category and derive a confidence rating from it."""
    return modelling.measure_accuracy(
        Warehouse.temporary(spark), Dataset(spark, folder).scored_holdout
    )


def champion_vs_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the champion with each naive baseline on the same holdout rows."""
    return accuracy.compare_with_baselines(Dataset(spark, folder).scored_holdout)


def shapley_row_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact SHAP values of the champion's ten features for each prediction."""
    dataset = Dataset(spark, folder)
    return importance.compute_row_attributions(dataset.gold, dataset.champion)


def explain_champion(spark: SparkSession, folder: str) -> DataFrame:
    """Write and export the champion's feature importance by category."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, folder)
    modelling.explain(warehouse, dataset.gold, dataset.champion)
    return warehouse.read(tables.IMPORTANCE)


def global_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the champion's features by mean absolute SHAP value across all series."""
    return importance.overall_importance(Dataset(spark, folder).importance)


def top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five features per category, with business-friendly labels for planners."""
    return importance.get_top_features(Dataset(spark, folder).importance)


def sql_explain_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Call the SQL function `explain_prediction(category, 'Ontario')` for each category and union the results."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(tables.IMPORTANCE, Dataset(spark, folder).importance)
    sql_functions.register_explain_prediction(warehouse)
    query = (
        "SELECT :category AS category, * FROM explain_prediction(:category, 'Ontario')"
    )
    return union_all(
        spark.sql(query, {"category": category}) for category in CATEGORIES
    )

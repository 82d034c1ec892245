"""Model lifecycle: baseline evaluation, training, promotion and SHAP feature importance."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from tillcast.domain import ALL
from tillcast.models.boosting import Boosting, fit
from tillcast.models.ensemble import TreeEnsemble
from tillcast.operators import accuracy, importance
from tillcast.operators.experiments import TimeSplit, compare_feature_sets
from tillcast.operators.runs import POOLED_MODEL_RUN
from tillcast.plans import registry, sql_functions
from tillcast.plans.governance import Run, log_decision, record_runs
from tillcast.sources import tables
from tillcast.sources.landing import write_csv
from tillcast.sources.scratch import settle
from tillcast.sources.warehouse import Warehouse


def score_baselines(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Evaluate the three naive baselines and record each as a run."""
    report = settle(accuracy.baseline_errors(features))
    runs = (
        Run(
            row.run_name,
            {"model_type": "naive", "prediction_col": row.prediction_col},
            {"mape": row.mape},
        )
        for row in report.collect()
    )
    record_runs(warehouse, *runs)
    return report


def score_category_baselines(warehouse: Warehouse, features: DataFrame) -> None:
    """Record the per-category errors of the naive baselines as a single run."""
    run = Run(
        "baseline_per_category",
        params={"model_type": "naive"},
        tags={"grain": "category"},
    )
    report = accuracy.baseline_errors_by_category(features)
    metric_cols = report.drop("naics_code").columns
    run.metrics = {
        f"{row.naics_code}_{name}": row[name]
        for row in report.collect()
        for name in metric_cols
    }
    record_runs(warehouse, run)


def measure_accuracy(
    warehouse: Warehouse,
    predictions: DataFrame,
    model_version: str = registry.CHAMPION_ALIAS,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite the accuracy table used for error bands and return its rows plus the overall row."""
    report = settle(accuracy.model_accuracy(predictions))
    lineage_cols = {"model_version": lit(model_version), "run_id": lit(run_id)}
    warehouse.replace(
        tables.ACCURACY,
        report.filter(col("naics_code") != ALL).withColumns(lineage_cols).coalesce(1),
    )
    return report


def train(
    warehouse: Warehouse,
    features: DataFrame,
    settings: Boosting = Boosting(),
    stored: bool = False,
) -> tuple[Run, DataFrame]:
    """Train, save and log a pooled model for all series, and return its run and holdout predictions.

    Set `stored` if the features are already materialized. Otherwise they are written once to a scratch table.
    """
    run = Run(POOLED_MODEL_RUN, params=asdict(settings))
    split = TimeSplit.of(features, stored=stored)
    train_row_count = split.train.count()
    if not train_row_count:
        raise ValueError(
            f"there are no complete feature rows up to {split.cutoff} to train on"
        )
    model = fit(split.train, settings=settings, rows=train_row_count)
    predictions = model.score(split.test)
    report = measure_accuracy(warehouse, predictions, run_id=run.run_id)
    run.metrics = _error_metrics(report.collect())
    _record_model(warehouse, run, model)
    log_decision(
        warehouse,
        "train",
        "model_trained",
        run_id=run.run_id,
        mape=run.metrics["mape"],
        rows=train_row_count,
    )
    return run, predictions


def evaluate_signals(
    warehouse: Warehouse, enriched_features: DataFrame, settings: Boosting = Boosting()
) -> DataFrame:
    """Train with and without external signals, saving both models and recording their runs.

    The run names exclude them from promotion, because the feature table has no signal columns.
    """
    errors, models = compare_feature_sets(enriched_features, settings)
    report = settle(errors)
    for name, model in models.items():
        rows = report.filter(col("feature_set") == name).collect()
        counts = {
            "train_rows": rows[0].train_rows,
            "feature_count": len(model.features),
        }
        _record_model(
            warehouse,
            Run(
                f"feature_trial_{name}", asdict(settings), _error_metrics(rows) | counts
            ),
            model,
        )
    return report


def explain(
    warehouse: Warehouse, features: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Overwrite the feature importance table, export it and the global ranking as CSV, and record the run."""
    run = Run("shap_importance_v1", tags={"model_version": registry.CHAMPION_ALIAS})
    category_importance = settle(
        importance.compute_category_attributions(features, model)
    ).coalesce(1)
    global_importance = settle(
        importance.overall_importance(category_importance)
    ).coalesce(1)
    is_first_write = not warehouse.exists(tables.IMPORTANCE)
    warehouse.replace(tables.IMPORTANCE, category_importance)
    if is_first_write and warehouse.spark.catalog.databaseExists(
        warehouse.database(tables.IMPORTANCE.layer)
    ):
        sql_functions.define_explain_prediction(warehouse)
    run_folder = get_run_folder(warehouse, run.run_id)
    write_csv(global_importance, f"{run_folder}/overall_importance")
    write_csv(
        category_importance.select(*tables.IMPORTANCE.schema),
        f"{run_folder}/category_importance",
    )

    ranking = sorted(global_importance.collect(), key=lambda row: row.rank)
    run.metrics = {f"shap_{row.feature}": row.mean_abs_shap for row in ranking}
    record_runs(warehouse, run)
    top_feature = ranking[0].feature if ranking else None
    log_decision(
        warehouse,
        "explain",
        "shap_computed",
        top_feature=top_feature,
        run_id=run.run_id,
    )
    return category_importance


def retrain(
    warehouse: Warehouse, features: DataFrame, settings: Boosting = Boosting()
) -> DataFrame:
    """Train a model, promote the best run so far, then reload the champion and compute its feature importance.

    Every step reads `features`, so it should be a materialized table.
    """
    run, holdout = train(warehouse, features, settings, stored=True)
    promoted = registry.promote_best(warehouse, warehouse.read(tables.RUNS)).first()
    champion = registry.load_champion(warehouse)
    if promoted is None or promoted.run_id != run.run_id:
        # The new model was not promoted, so recompute accuracy for the error bands to match the champion.
        measure_accuracy(
            warehouse, champion.score(holdout), run_id=promoted and promoted.run_id
        )
    return importance.with_mean_prediction(
        explain(warehouse, features, champion), features, champion
    )


def get_run_folder(warehouse: Warehouse, run_id: str) -> str:
    """Return the artifact folder for a run's model and exports."""
    return f"{warehouse.root}/artifacts/{run_id}"


def _record_model(warehouse: Warehouse, run: Run, model: TreeEnsemble) -> None:
    run.model_path = f"{get_run_folder(warehouse, run.run_id)}/model"
    model.save(warehouse.spark, run.model_path)
    record_runs(warehouse, run)


def _error_metrics(rows: Iterable[Row]) -> dict[str, float | None]:
    return {
        "mape" if row.naics_code == ALL else f"{row.naics_code}_mape": row.mape
        for row in rows
    }

"""Tests for scoring, SHAP values and training, using brute-force references and holdout accuracy."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import permutations
from math import ceil
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest

from tests.builders import (
    BASE_TIMESTAMP,
    ONTARIO_FOOD,
    make_constant_model,
    month,
    make_random_model,
    make_seasonal_panel,
    table,
    collect_sorted_tuples,
    reference_predict,
)
from tillcast.domain import FEATURES, SERIES_MONTH_KEY
from tillcast.models.ensemble import SPLITS, TREES_PER_GROUP, TreeEnsemble
from tillcast.operators import accuracy, importance
from tillcast.operators.features import build_features, is_complete
from tillcast.plans import modelling, registry
from tillcast.plans.governance import record_runs
from tillcast.queries.dataset import Dataset
from tillcast.queries.models import train_pooled_model
from tillcast.session import changed_settings
from tillcast.sources import schemas, tables
from tillcast.sources.scratch import materialize

USED_FEATURES = ("lag_1m", "lag_12m", "rolling_3m_avg", "month")


@pytest.fixture(scope="module")
def seasonal(spark):
    return materialize(
        build_features(table(spark, schemas.SILVER_RETAIL, make_seasonal_panel()))
    )


@pytest.fixture(scope="module")
def complete_rows(seasonal):
    return seasonal.filter(is_complete(["value", *FEATURES])).collect()


def make_random_feature_rows(count):
    rng = random.Random(9)
    return [
        {
            **ONTARIO_FOOD,
            "ref_date": month(offset),
            **{feature: rng.randint(1, 10) for feature in FEATURES},
        }
        for offset in range(count)
    ]


def reference_mape(rows, predict):
    return fmean(
        abs((row.value - predict(row)) / row.value) for row in rows if row.value
    )


def coalition_value(model, row, coalition):
    def evaluate_subtree(tree, node):
        if node >= SPLITS:
            return tree.leaf_values[node - SPLITS], tree.leaf_rows[node - SPLITS]
        (left_value, left_count), (right_value, right_count) = evaluate_subtree(
            tree, 2 * node + 1
        ), evaluate_subtree(tree, 2 * node + 2)
        row_count = left_count + right_count
        feature = tree.split_features[node]
        if feature in coalition:
            return (
                left_value if row[feature] < tree.thresholds[node] else right_value
            ), row_count
        return (
            left_value * left_count + right_value * right_count
        ) / row_count, row_count

    return sum(evaluate_subtree(tree, 0)[0] for tree in model.trees)


def test_scores_match_tree_traversal_with_nulls_routed_left(spark):
    model = make_random_model(USED_FEATURES)
    rows = make_random_feature_rows(60)
    for i, row in enumerate(rows[:20]):
        row[USED_FEATURES[i % len(USED_FEATURES)]] = None
    scored_rows = collect_sorted_tuples(
        model.score(table(spark, schemas.GOLD, rows)), "ref_date", "predicted_value"
    )
    assert [value for _, value in scored_rows] == pytest.approx(
        [reference_predict(model, row) for row in rows]
    )


def test_shap_values_match_mean_marginal_contribution_over_permutations(spark):
    model = make_random_model(USED_FEATURES)
    rows = make_random_feature_rows(12)
    incomplete_row = {**rows[0], "segment_id": 2, "lag_6m": None}
    attributions = importance.compute_row_attributions(
        table(spark, schemas.GOLD, [*rows, incomplete_row]), model
    ).collect()
    assert len(attributions) == len(rows) * len(FEATURES)
    rows_by_date = {row["ref_date"]: row for row in rows}
    for attribution in attributions:
        row = rows_by_date[attribution.ref_date]
        assert attribution.base_value == pytest.approx(coalition_value(model, row, ()))
        if attribution.feature not in USED_FEATURES:
            assert attribution.shap_value == 0
            continue
        coalitions = [
            order[: order.index(attribution.feature)]
            for order in permutations(USED_FEATURES)
        ]
        contributions = [
            coalition_value(model, row, (*coalition, attribution.feature))
            - coalition_value(model, row, coalition)
            for coalition in coalitions
        ]
        assert attribution.shap_value == pytest.approx(fmean(contributions), abs=1e-12)


def test_explain_stores_exports_and_logs_feature_importance(spark, warehouse):
    rows = [
        {**row, "naics_description": description}
        for row, description in zip(make_random_feature_rows(3), ("b", None, "a"))
    ]
    modelling.explain(
        warehouse, table(spark, schemas.GOLD, rows), make_random_model(["month"])
    )
    importance_rows = warehouse.read(tables.IMPORTANCE).collect()
    assert [row.naics_description for row in importance_rows] == ["a"] * len(FEATURES)
    run = warehouse.read(tables.RUNS).first()
    assert run.metrics == pytest.approx(
        {f"shap_{row.feature}": row.mean_abs_shap for row in importance_rows}
    )
    for export_name in ("overall_importance", "category_importance"):
        exported_df = spark.read.csv(
            f"{modelling.get_run_folder(warehouse, run.run_id)}/{export_name}",
            header=True,
        )
        assert {row.feature for row in exported_df.collect()} == set(FEATURES)
    assert "top_feature=month" in warehouse.read(tables.DECISION_LOG).first().details


def test_model_with_multiple_tree_groups_loads_and_compiles(spark, tmp_path):
    make_random_model(FEATURES, trees=TREES_PER_GROUP + 1).save(
        spark, str(tmp_path / "model")
    )
    model = TreeEnsemble.load(spark, str(tmp_path / "model"))
    rows = make_random_feature_rows(3)
    assert len(model.trees) == 1001
    with changed_settings(spark, {"spark.sql.codegen.factoryMode": "CODEGEN_ONLY"}):
        scored_rows = model.score(
            materialize(table(spark, schemas.GOLD, rows))
        ).collect()
    assert [row.predicted_value for row in scored_rows] == pytest.approx(
        [reference_predict(model, row) for row in rows]
    )


def test_ensemble_rejects_unknown_features():
    (tree,) = make_constant_model(1).trees
    with pytest.raises(ValueError, match="unknown features"):
        TreeEnsemble([tree._replace(split_features=["value"] * SPLITS)])


@pytest.mark.parametrize(
    ("data", "baselines"),
    [
        ("small_data", ["lag_1m"]),
        ("medium_data", ["lag_1m", "lag_12m", "rolling_3m_avg"]),
    ],
)
def test_pooled_model_outperforms_baselines_for_dataset_size(
    spark, request, data, baselines
):
    data_dir = request.getfixturevalue(data)
    predictions_df = train_pooled_model(spark, data_dir)
    holdout_df = accuracy.select_holdout(Dataset(spark, data_dir).gold).filter(
        is_complete(["value", *FEATURES])
    )
    rows = holdout_df.join(predictions_df, list(SERIES_MONTH_KEY), "full").collect()
    assert all(row.actual_value == row.value for row in rows)
    for baseline in baselines:
        assert reference_mape(rows, itemgetter("predicted_value")) < reference_mape(
            rows, itemgetter(baseline)
        )


def test_promotion_breaks_ties_and_increments_version(spark, warehouse):
    def make_run(run_id, name, mape, days=0):
        return {
            "run_id": run_id,
            "run_name": name,
            "start_time": BASE_TIMESTAMP + timedelta(days),
            "metrics": {"mape": mape},
        }

    ineligible_runs = [
        make_run("a", "XGBoost", 0),
        make_run("b", "old_xgboost", 0),
        make_run("c", "xgboost", None),
        make_run("d", None, 0),
    ]
    assert registry.promote_best(
        warehouse, table(spark, schemas.RUN, ineligible_runs)
    ).isEmpty()
    assert registry.get_champion_version(warehouse) is None
    tied_runs = [
        make_run("e", "xgboost", 0.1),
        make_run("g", "xgboost", 0.1, 1),
        make_run("f", "xgboost_2", 0.1, 1),
    ]
    runs_df = table(spark, schemas.RUN, ineligible_runs + tied_runs)
    for version in (1, 2):
        assert collect_sorted_tuples(
            registry.promote_best(warehouse, runs_df), "run_id", "model_version"
        ) == [("f", version)]

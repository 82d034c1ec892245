"""Exact path-dependent Shapley values (Lundberg, Erion and Lee, 2018, arXiv:1802.03888).

The value of a feature coalition is the tree's expected output when splits on those features follow the
row and all other splits are weighted by training row counts. This depends on the row only through
its decisions at the tree's seven splits. Results for all 128 decision patterns are precomputed per
tree, and tasks look them up for whole Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from tillcast.models.ensemble import SPLITS, Tree, TreeEnsemble


def base_value(model: TreeEnsemble) -> float:
    """Return the SHAP base value: the mean prediction over the training rows."""
    return float(
        sum(
            np.average(tree.leaf_values, weights=tree.leaf_rows) for tree in model.trees
        )
    )


def compute_shapley_values(model: TreeEnsemble) -> Column:
    """Return a struct column with the Shapley value of each model feature."""
    features = list(model.features)
    lookups = [
        (
            [features.index(name) for name in tree.split_features],
            list(tree.thresholds),
            _shapley_values_by_path(tree, features).T.copy(),
        )
        for tree in model.trees
    ]

    def explain_batch(*columns: pa.Array) -> pa.Array:
        feature_values = [column.to_numpy(zero_copy_only=False) for column in columns]
        shapley_values = np.zeros((len(features), len(feature_values[0])))
        for feature_indices, thresholds, lookup_table in lookups:
            decision_bits = np.zeros(len(feature_values[0]), np.uint8)
            for feature_index, threshold in zip(
                reversed(feature_indices), reversed(thresholds)
            ):
                decision_bits += decision_bits
                decision_bits += (feature_values[feature_index] >= threshold).view(
                    np.uint8
                )
            path_masks = decision_bits.astype(np.intp)
            # Features that a tree does not split on have zero attribution for that tree.
            for feature_index in set(feature_indices):
                shapley_values[feature_index] += lookup_table[feature_index].take(
                    path_masks
                )
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in shapley_values], features
        )

    udf = arrow_udf(explain_batch, ", ".join(f"{name} double" for name in features))
    return udf(*(col(name).cast("double") for name in features))


def _shapley_values_by_path(tree: Tree, features: Sequence[str]) -> np.ndarray:
    """Compute Shapley values by path mask and feature. Bit i of a mask is set if the row goes right at node i."""
    used_features = sorted(set(tree.split_features))
    path_masks = np.arange(2**SPLITS)[:, None]
    coalitions = np.arange(2 ** len(used_features))

    def evaluate_subtree(node: int) -> tuple[np.ndarray | float, int]:
        if node >= SPLITS:
            return tree.leaf_values[node - SPLITS], tree.leaf_rows[node - SPLITS]
        (left, left_count), (right, right_count) = evaluate_subtree(
            2 * node + 1
        ), evaluate_subtree(2 * node + 2)
        in_coalition = coalitions >> used_features.index(tree.split_features[node]) & 1
        right_weight = np.where(
            in_coalition,
            path_masks >> node & 1,
            right_count / max(left_count + right_count, 1),
        )
        return left + right_weight * (right - left), left_count + right_count

    payoffs, _ = evaluate_subtree(0)
    shapley_values = np.zeros((len(path_masks), len(features)))
    for bit, name in enumerate(used_features):
        subsets = coalitions[coalitions >> bit & 1 == 0]
        weights = [
            1 / (len(used_features) * comb(len(used_features) - 1, size))
            for size in np.bitwise_count(subsets)
        ]
        shapley_values[:, features.index(name)] = (
            payoffs[:, subsets | 1 << bit] - payoffs[:, subsets]
        ) @ weights
    return shapley_values

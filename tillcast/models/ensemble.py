"""A regression tree ensemble, stored as a table and scored with a native Spark column expression.

Each tree has depth three. Node 0 is the root, node i has children 2i+1 and 2i+2, and nodes 7 to
14 are leaves. A row goes left if its feature is null or below the threshold. The prediction is the
sum of the row's leaf values across all trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr

from tillcast.domain import FEATURES
from tillcast.sources import schemas

DEPTH = 3
SPLITS = 2**DEPTH - 1

# Maximum number of trees compiled into one generated class. Larger models are scored in sequential groups.
TREES_PER_GROUP = 1_000


class Tree(NamedTuple):
    """One row of a model table; `leaf_rows` counts the training rows in each leaf."""

    split_features: Sequence[str]
    thresholds: Sequence[float]
    leaf_values: Sequence[float]
    leaf_rows: Sequence[int]


@dataclass(frozen=True)
class TreeEnsemble:
    """A model's trees and the feature names used for attribution."""

    trees: Sequence[Tree]
    features: Sequence[str] = FEATURES

    def __post_init__(self) -> None:
        unknown_features = {
            name for tree in self.trees for name in tree.split_features
        } - set(self.features)
        if unknown_features:
            raise ValueError(
                f"the model splits on unknown features: {sorted(unknown_features)}"
            )

    @classmethod
    def from_table(
        cls, trees_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> TreeEnsemble:
        """Build a model from a DataFrame with one row per tree."""
        rows = sorted(trees_df.select("tree_id", *Tree._fields).collect())
        return cls([Tree(*row[1:]) for row in rows], features)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str] = FEATURES
    ) -> TreeEnsemble:
        """Load a model written to `path` by `save`."""
        return cls.from_table(
            spark.read.schema(schemas.to_ddl(schemas.TREE)).parquet(path), features
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to `path`, which must not already exist."""
        rows = [(tree_id, *tree) for tree_id, tree in enumerate(self.trees)]
        schemas.create_literal_df(spark, schemas.TREE, rows).write.parquet(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's `predicted_value` to every row."""
        starts = range(0, max(len(self.trees), 1), TREES_PER_GROUP)
        first, *rest = (
            TreeEnsemble(self.trees[start : start + TREES_PER_GROUP], self.features)
            for start in starts
        )
        scored_df = df.withColumn("predicted_value", first.prediction())
        for group in rest:
            # Exploding a one-element array stops Spark from collapsing adjacent groups into one projection.
            barrier_df = scored_df.withColumn(
                "predicted_value", explode(array("predicted_value"))
            )
            scored_df = barrier_df.withColumn(
                "predicted_value", col("predicted_value") + group.prediction()
            )
        return scored_df

    def prediction(self) -> Column:
        """Return the prediction as nested conditionals, which Spark compiles like any other expression."""
        return expr(self._sql)

    @cached_property
    def _sql(self) -> str:
        # Whole-stage codegen would put all trees into one method, too large for the JVM to compile.
        # Including a higher-order function (here a no-op that adds zero) makes Spark generate this
        # projection separately, split into short methods that run eight times faster.
        codegen_barrier = "aggregate(array(0D), 0D, (total, part) -> total + part)"
        return _balanced_sum_sql(
            [codegen_barrier, *(_node_to_sql(tree, 0) for tree in self.trees)]
        )


def _node_to_sql(tree: Tree, node: int) -> str:
    if node >= SPLITS:
        return f"{float(tree.leaf_values[node - SPLITS])!r}D"
    split_condition = (
        f"`{tree.split_features[node]}` >= {float(tree.thresholds[node])!r}D"
    )
    return f"IF({split_condition}, {_node_to_sql(tree, 2 * node + 2)}, {_node_to_sql(tree, 2 * node + 1)})"


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:middle])} + {_balanced_sum_sql(terms[middle:])})"
    )

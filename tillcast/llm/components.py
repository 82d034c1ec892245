"""Distributed connected components, using union-find within tasks and pointer jumping across them."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, pmod, xxhash64

from tillcast.operators.relational import lookup_join
from tillcast.session import get_shuffle_partitions
from tillcast.sources.scratch import materialize, scratch_tables

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` must be materialized, with `root` < `node` in every row. Edges are partitioned by their larger endpoint
    to avoid skew at the root of a large component. Each task reduces its edges to star graphs, then pointer jumping
    redirects each edge to its root's root. The number of iterations is logarithmic in the longest path length.
    """
    num_buckets = max(
        ceil(edges.count() / EDGES_PER_TASK), get_shuffle_partitions(edges.sparkSession)
    )
    with scratch_tables() as write_scratch:
        while True:
            bucketed = edges.groupBy(pmod(xxhash64("node"), lit(num_buckets)))
            stars_df = write_scratch(
                bucketed.applyInArrow(
                    lambda table: union_find(table["node"], table["root"]), EDGE_SCHEMA
                )
            )
            endpoints_df = stars_df.union(stars_df.select("root", lit(None)))
            is_unresolved = (F.min("root") < F.max("root")) | bool_or(
                col("root").isNull()
            )
            nodes_df = endpoints_df.groupBy("node").agg(
                F.min("root").alias("next"), is_unresolved.alias("unsettled")
            )
            jumps_df = write_scratch(
                nodes_df.filter("unsettled AND next IS NOT NULL").select(
                    col("node").alias("root"), "next"
                )
            )
            if jumps_df.isEmpty():
                return materialize(stars_df.distinct())
            joined_df = lookup_join(stars_df, jumps_df, ["root"], ["node"])
            edges = joined_df.select("node", coalesce("next", "root").alias("root"))


def union_find(
    left: np.ndarray | pa.ChunkedArray, right: np.ndarray | pa.ChunkedArray
) -> pa.Table:
    """Reduce the (`left`, `right`) edges to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots < np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})

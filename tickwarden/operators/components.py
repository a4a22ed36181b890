"""Connected components of a graph.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), whose iteration count grows with the logarithm of the graph size, not its diameter.
Before each iteration, every task contracts its edges locally, which usually does most of the work.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.operators.joins import null_safe_join
from tickwarden.workspace import IterationCheckpointer

BATCHES_PER_CONTRACTION = 200


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of `edges_df`, an edge list of two bigint columns. Self-loops are ignored.

    Returns `node`, `component` (the smallest node in its component) and `size` (the component's node count).
    """
    src_col, dst_col = edges_df.columns
    parents_df = edges_df.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS parent",
    )
    parents_df = parents_df.filter("node != parent")
    checkpointer = IterationCheckpointer(edges_df.sparkSession, "components")
    while True:
        parents_df = checkpointer.save(
            parents_df.hint("rebalance", "parent").mapInArrow(
                _contract_edges, "node bigint, parent bigint"
            )
        )
        if _is_star_forest(parents_df):
            break
        parents_df = _small_star(_large_star(parents_df))

    members_df = parents_df.selectExpr("node", "parent AS component")
    sizes_df = members_df.groupBy("component").agg(F.expr("count(*) + 1 AS size"))
    return null_safe_join(members_df, sizes_df, ["component"]).unionByName(
        sizes_df.withColumn("node", F.col("component"))
    )


def union_components(labels: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Merge edges (a 2 x N array of node indices) into `labels`, which maps each node to its component's smallest node."""
    while True:
        endpoints = labels[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        if not endpoints.size:
            return labels
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    node_flags_df = endpoints_df.groupBy("node").agg(
        F.expr("count(*) > 1 AND bool_or(is_child) AS is_inner")
    )
    return node_flags_df.filter("is_inner").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_parents_df = (
        edges_df.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .withColumnRenamed("node", "parent")
    )
    return null_safe_join(edges_df, min_parents_df, ["parent"]).selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined_df = null_safe_join(edges_df, min_parents_df, ["node"])
    return joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges so that nodes point to the smallest node of their local component."""
    for chunk in batched(batches, BATCHES_PER_CONTRACTION):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        labels = union_components(np.arange(len(nodes)), endpoints.reshape(2, -1))
        is_child = nodes[labels] != nodes
        yield pa.record_batch(
            {"node": nodes[is_child], "parent": nodes[labels[is_child]]}
        )

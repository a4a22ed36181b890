"""Depths, roots and subtree totals in forests defined by parent pointers.

Nodes are split into chunks of bounded size, regardless of group size, and each chunk resolves its tree
fragments locally. The edges between fragments form a much smaller forest, which is resolved with joins.
Both steps use pointer doubling: after k iterations, every node has its ancestor 2**k levels up and the
total weight of the nodes fewer than 2**k levels below it.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwarden.operators.joins import null_safe_join
from tickwarden.workspace import IterationCheckpointer, materialize

BATCHES_PER_CHUNK = 25
RESULT_COLUMNS = ("top", "depth", "is_orphaned", "subtree_weight")


def resolve_roots(
    nodes_df: DataFrame, keys: Sequence[str], batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Follow `parent` pointers from every `node` to its root, the node with no parent in the same group.

    `nodes_df` has the grouping columns `keys`, `node` (unique in its group), `parent`, a bigint `weight` and
    any other columns. Adds `top` (the root), `depth`, `is_orphaned` (the root references a missing parent) and
    `subtree_weight` (of the node and its descendants). All four are null for nodes on or below a cycle.
    """

    def resolve_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, batched(batches, batches_per_chunk)):
            columns = [
                *chunk.columns,
                *_resolve_chunk(chunk, keys),
                pa.repeat(uuid.uuid4().hex, len(chunk)),
            ]
            yield pa.record_batch(
                columns, names=[*chunk.schema.names, *RESULT_COLUMNS, "_chunk"]
            )

    schema = StructType(list(nodes_df.schema.toNullable())).add(
        "top", nodes_df.schema["node"].dataType
    )
    schema.add("depth", "long").add("is_orphaned", "boolean").add(
        "subtree_weight", "long"
    ).add("_chunk", "string")
    partitioned_df = nodes_df.hint("rebalance", *keys).sortWithinPartitions(
        *keys, "node"
    )
    local_df = materialize(partitioned_df.mapInArrow(resolve_chunks, schema))

    # A cross-chunk edge connects the root of a fragment to its parent in another chunk.
    local_roots_df = local_df.filter("depth = 0 AND is_orphaned").select(
        *keys, "node", "parent", "subtree_weight"
    )
    parents_df = local_df.selectExpr(
        *keys, "node AS parent", "top", "depth + 1 AS depth", "is_orphaned", "_chunk"
    )
    cross_edges_df = materialize(
        null_safe_join(local_roots_df, parents_df, [*keys, "parent"], "inner")
    )
    if cross_edges_df.isEmpty():
        return local_df.drop("_chunk")
    cross_edges_df = _resolve_cross_chunk_edges(cross_edges_df, keys)

    ancestors_df = cross_edges_df.selectExpr(
        *keys, "node AS top", "struct(top, depth, is_orphaned, _climbing) AS _above"
    )
    joined_df = null_safe_join(
        null_safe_join(
            local_df,
            _cross_chunk_weights(local_df, cross_edges_df, keys),
            [*keys, "node"],
        ),
        ancestors_df,
        [*keys, "top"],
    )
    result_exprs = {
        "top": "coalesce(_above.top, top)",
        "depth": "depth + coalesce(_above.depth, 0)",
        "is_orphaned": "coalesce(_above.is_orphaned, is_orphaned)",
        "subtree_weight": "subtree_weight + coalesce(_gain, 0)",
    }
    null_if_cyclic_exprs = (
        f"if(_above._climbing, NULL, {expr}) AS {name}"
        for name, expr in result_exprs.items()
    )
    return joined_df.selectExpr(*nodes_df.columns, *null_if_cyclic_exprs)


def _resolve_cross_chunk_edges(
    cross_edges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute `RESULT_COLUMNS` for cross-chunk edges. Rows left unresolved (`_climbing`) are on or below a cycle."""
    # An edge into a chunk-local cycle has no root, so represent it as a self-loop.
    cross_edges_df = cross_edges_df.withColumn("top", F.coalesce("top", "node"))
    state_df = null_safe_join(
        cross_edges_df,
        cross_edges_df.selectExpr(*keys, "node AS top", "true AS _climbing"),
        [*keys, "top"],
    )
    checkpointer = IterationCheckpointer(cross_edges_df.sparkSession, "forest")
    state_df, unresolved_count = checkpointer.save_and_count(
        state_df, F.col("_climbing")
    )
    prev_unresolved_count = None
    # Each iteration resolves at least one tree node, so an unchanged count means only cycles remain.
    while unresolved_count not in (0, prev_unresolved_count):
        ancestors_df = state_df.selectExpr(
            *keys, "node AS top", "struct(top, depth, is_orphaned, _climbing) AS _above"
        )
        descendant_weights_df = (
            state_df.filter("_climbing")
            .groupBy(*keys, "top")
            .agg(F.sum("subtree_weight").alias("_below"))
        )
        state_df = null_safe_join(
            state_df,
            descendant_weights_df.withColumnRenamed("top", "node"),
            [*keys, "node"],
        )
        state_df = null_safe_join(state_df, ancestors_df, [*keys, "top"]).selectExpr(
            *cross_edges_df.drop(*RESULT_COLUMNS).columns,
            "coalesce(_above.top, top) AS top",
            "depth + coalesce(_above.depth, 0) AS depth",
            "coalesce(_above.is_orphaned, is_orphaned) AS is_orphaned",
            "subtree_weight + coalesce(_below, 0) AS subtree_weight",
            "_above._climbing",
        )
        prev_unresolved_count = unresolved_count
        state_df, unresolved_count = checkpointer.save_and_count(
            state_df, F.col("_climbing")
        )
    return state_df


def _cross_chunk_weights(
    local_df: DataFrame, cross_edges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the weight each node receives via cross-chunk edges, with one more pass over their target chunks."""
    incoming_df = cross_edges_df.groupBy(*keys, F.col("parent").alias("node")).agg(
        F.sum("subtree_weight").alias("weight")
    )
    edges_df = local_df.select(*keys, "node", "parent", "_chunk")
    affected_df = null_safe_join(
        edges_df, cross_edges_df.select("_chunk").distinct(), ["_chunk"], "left_semi"
    )
    weighted_df = null_safe_join(affected_df, incoming_df, [*keys, "node"]).fillna(
        0, ["weight"]
    )

    def propagate_weights(chunk: pa.Table) -> pa.Table:
        weights = _resolve_chunk(pa.concat_batches(chunk.to_batches()), keys)[-1]
        return chunk.select([*keys, "node"]).append_column("_gain", weights)

    schema = incoming_df.withColumnRenamed("weight", "_gain").schema.toNullable()
    return (
        weighted_df.groupBy("_chunk")
        .applyInArrow(propagate_weights, schema)
        .filter("_gain != 0")
    )


def _resolve_chunk(nodes: pa.RecordBatch, keys: Sequence[str]) -> list[pa.Array]:
    """Compute `RESULT_COLUMNS` using only the nodes in one chunk."""
    ancestor_idx, is_unresolved = _parent_positions(nodes, keys)
    depth = is_unresolved.astype(np.int64)
    weight = nodes["weight"].to_numpy().copy()
    prev_unresolved_count = None
    while is_unresolved.sum() not in (0, prev_unresolved_count):
        prev_unresolved_count = is_unresolved.sum()
        np.add.at(weight, ancestor_idx[is_unresolved], weight[is_unresolved])
        ancestor_idx, depth, is_unresolved = (
            ancestor_idx[ancestor_idx],
            depth + depth[ancestor_idx],
            is_unresolved[ancestor_idx],
        )
    ancestor_idx = pa.array(ancestor_idx, mask=is_unresolved)
    return [
        nodes["node"].take(ancestor_idx),
        pa.array(depth, mask=is_unresolved),
        nodes["parent"].is_valid().take(ancestor_idx),
        pa.array(weight, mask=is_unresolved),
    ]


def _parent_positions(
    nodes: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's parent index (its own if the parent is not in the chunk) and a parent-found mask."""
    group_ids = np.zeros(len(nodes), np.int64)
    for key in keys:
        codes = nodes[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        group_ids = np.unique(group_ids * len(nodes) + codes, return_inverse=True)[1]
    unique_nodes = nodes["node"].unique()
    offsets = pa.array(group_ids * len(unique_nodes))
    node_codes, parent_codes = (
        pc.add(offsets, pc.index_in(nodes[column], unique_nodes))
        for column in ("node", "parent")
    )
    parent_idx = pc.index_in(parent_codes, node_codes).fill_null(-1).to_numpy()
    has_parent = parent_idx >= 0
    return np.where(has_parent, parent_idx, np.arange(len(parent_idx))), has_parent

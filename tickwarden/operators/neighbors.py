"""Approximate nearest neighbour search for every vector, using the cells of a k-means tree.

Each vector is indexed in one cell and probes the cells nearest to it. Nearby cells are grouped into a shard
(the `shelf` column), so a query vector is shuffled to each shard once, however many cells it probes there,
and yields one candidate list per shard. The vectors are never broadcast or collected in one place.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.values import sql_columns
from tickwarden.operators.cell_tree import CellTree, as_lists, group_indices_by_value
from tickwarden.operators.clustering import as_matrix
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.selection import top_n_per_key
from tickwarden.workspace import materialize

SHARDS_PER_CORE = 2
# Per-task memory limits: indexed vector components, query vector components and similarity scores.
SHELF_VALUES = 1 << 21
VISITOR_VALUES = 1 << 22
MAX_SCORES_PER_BLOCK = 1 << 19
CANDIDATES_SCHEMA = (
    "point bigint, neighbor array<bigint>, minus_similarity array<double>"
)


def nearest_neighbors(
    items: DataFrame, count: int, cell_size: int = 512, probes: int = 24
) -> DataFrame:
    """Find up to `count` approximate nearest neighbours for each row of `items` (`id`, unit `vector`).

    Returns `id`, `rank`, `neighbor` and their cosine `similarity`, excluding self-matches. Increasing
    `probes`, the number of cells searched per vector, improves recall. `items` is read twice.
    """
    items = items.select("id", F.col("vector").cast("array<float>"))
    # Deduplicate vectors so each is searched once. A neighbour list needs at most `count + 1` ids per vector.
    grouped_by_vector = top_n_per_key(
        items, ["vector"], ["id"], count + 1, "twin"
    ).groupBy("vector")
    points_df = materialize(
        grouped_by_vector.agg(
            *sql_columns("min(id) AS point", "sort_array(collect_list(id)) AS ids")
        )
    )
    tree = CellTree.of(points_df, cell_size)
    queries_df, index_df = _assign_shards(points_df, tree, max(probes, count + 1))
    queries_per_task = math.ceil(VISITOR_VALUES / tree.centres.shape[1])
    candidates_df = _apply_per_shard(
        queries_df, index_df, partial(_search_shard, count + 1), queries_per_task
    )
    item_points_df = null_safe_join(
        items, points_df.select("point", "vector"), ["vector"], "inner"
    )
    return (
        null_safe_join(
            item_points_df,
            _merge_candidates(candidates_df, count + 1),
            ["point"],
            "inner",
        )
        .selectExpr(
            "id",
            "posexplode(filter(best, other -> other.neighbor != id)) AS (place, other)",
        )
        .selectExpr(
            "id",
            "place + 1 AS rank",
            "other.neighbor",
            "-other.minus_similarity AS similarity",
        )
        .filter(F.col("rank") <= count)
    )


def _merge_candidates(candidates_df: DataFrame, count: int) -> DataFrame:
    """Merge each point's candidate lists into its top `count` neighbours, most similar first."""
    candidates_expr = "flatten(collect_list(arrays_zip(minus_similarity, neighbor)))"
    # A point's lists come from different tasks, so map-side aggregation would only add an unnecessary sort.
    return (
        candidates_df.repartition("point")
        .groupBy("point")
        .agg(F.expr(f"slice(sort_array({candidates_expr}), 1, {count}) AS best"))
    )


def _assign_shards(
    points_df: DataFrame, tree: CellTree, probes: int
) -> tuple[DataFrame, DataFrame]:
    """Return query rows (the `cells` to probe per point and shard) and index rows (each point's own `cell`)."""
    cell_count, dimensions = tree.centres.shape
    min_shards = math.ceil(sum(tree.sizes.values()) * dimensions / SHELF_VALUES)
    shard_ids = tree.shelves(
        max(
            min_shards,
            SHARDS_PER_CORE * points_df.sparkSession.sparkContext.defaultParallelism,
        )
    )
    # Cell labels encode the shard: label div cell_count is the shard id.
    routes_df = materialize(
        tree.route(points_df, probes, shard_ids * cell_count + np.arange(cell_count))
    )
    point_shards_df = routes_df.selectExpr(
        "*",
        f"explode(array_distinct(transform(cells, cell -> cell div {cell_count}))) AS shelf",
    )
    return (
        point_shards_df.selectExpr(
            "shelf",
            "point",
            "vector",
            f"filter(cells, cell -> cell div {cell_count} = shelf) AS cells",
        ),
        routes_df.selectExpr(
            f"cells[0] div {cell_count} AS shelf",
            "point",
            "vector",
            "ids",
            "cells[0] AS cell",
        ),
    )


def _apply_per_shard(
    queries_df: DataFrame,
    residents: DataFrame,
    search_fn: Callable,
    queries_per_task: int,
) -> DataFrame:
    """Apply `search_fn` to bounded batches of each shard's queries and its bounded index rows (`residents`)."""
    batch_counts_df = materialize(
        queries_df.groupBy("shelf").agg(
            F.expr(f"ceil(count(*) / {queries_per_task}) AS shares")
        )
    )
    batched_queries_df = null_safe_join(
        queries_df, F.broadcast(batch_counts_df), ["shelf"]
    ).selectExpr(*queries_df.columns, "pmod(xxhash64(point), shares) AS share")
    # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
    replicated_index_df = null_safe_join(
        residents, F.broadcast(batch_counts_df), ["shelf"], "inner"
    ).selectExpr(
        *(f"{name} AS {name}" for name in residents.columns),
        "explode(sequence(0, shares - 1)) AS share",
    )
    cogrouped = batched_queries_df.groupBy("shelf", "share").cogroup(
        replicated_index_df.groupBy("shelf", "share")
    )
    return cogrouped.applyInArrow(
        lambda left, right: search_fn(left, right), CANDIDATES_SCHEMA
    )


def _search_shard(count: int, visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """For each query in `visitors`, return the top `count` `residents` in its probed cells, most similar first."""
    residents = residents.sort_by("point")
    ids, targets = (residents[name].combine_chunks() for name in ("ids", "vector"))
    cells, queries = (visitors[name].combine_chunks() for name in ("cells", "vector"))
    target_idx, query_idx = (
        pc.list_parent_indices(lists).to_numpy() for lists in (ids, cells)
    )
    ids, probes_by_cell = ids.flatten().to_numpy(), dict(
        group_indices_by_value(cells.flatten().to_numpy())
    )

    neighbors = np.zeros((len(queries), count), np.int64)
    similarities = np.full((len(queries), count), -np.inf)
    for cell, members in group_indices_by_value(
        residents["cell"].to_numpy()[target_idx]
    ):
        if cell not in probes_by_cell:
            continue
        vectors = as_matrix(targets.take(target_idx[members]))
        block_size = math.ceil(MAX_SCORES_PER_BLOCK / len(members))
        for rows in np.split(
            query_idx[probes_by_cell[cell]],
            range(block_size, len(probes_by_cell[cell]), block_size),
        ):
            top_idx, scores = _top_k_similar(
                as_matrix(queries.take(rows)), vectors, count
            )
            candidate_ids = np.hstack([neighbors[rows], ids[members[top_idx]]])
            scores = np.hstack([similarities[rows], scores])
            best_idx = np.lexsort((candidate_ids, -scores))[:, :count]
            neighbors[rows], similarities[rows] = np.take_along_axis(
                candidate_ids, best_idx, 1
            ), np.take_along_axis(scores, best_idx, 1)
    is_found = similarities != -np.inf
    return pa.table(
        {
            "point": visitors["point"],
            "neighbor": as_lists(neighbors, is_found),
            "minus_similarity": as_lists(-similarities, is_found),
        }
    )


def _top_k_similar(
    queries: np.ndarray, targets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of the `count` targets most similar to each query."""
    scores = queries.astype(np.float32) @ targets.astype(np.float32).T
    top_idx = np.empty((len(queries), min(count, len(targets))), np.int64)
    # For a small `count`, repeated argmax is several times faster than a partial sort.
    for idx_at_rank in top_idx.T:
        idx_at_rank[:] = scores.argmax(axis=1)
        scores[np.arange(len(queries)), idx_at_rank] = -np.inf
    return top_idx, np.einsum("qd,qnd->qn", queries, targets[top_idx]).clip(-1, 1)

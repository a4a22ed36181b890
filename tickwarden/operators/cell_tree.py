"""A hierarchical k-means tree that partitions vectors into cells and groups nearby cells into shards.

Cells are split level by level until none is oversized, so dense regions get more levels. Cell sizes and
splits are computed in Spark; only the centroids, whose number per level is bounded, are broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.operators.clustering import (
    as_matrix,
    fit_sample_centroids,
    squared_distances,
)

MAX_CHILDREN = 256
# A cell is split once it exceeds this multiple of the target size.
SPLIT_FACTOR = 4
TRAINING_VECTORS = 32 * MAX_CHILDREN
# The target cell size is increased if the input would need more cells than this.
MAX_CELLS_PER_LEVEL = 1 << 18
ROUTING_BATCH_SIZE = 4096
ROOT, NO_CELL = 0, -1

Levels = tuple[dict[int, np.ndarray], ...]


@dataclass(frozen=True)
class CellTree:
    """A k-means tree with `centres` and `sizes` indexed by cell id. Each entry of `levels` maps cells to children."""

    centres: np.ndarray
    sizes: dict[int, int]
    levels: Levels = ()

    @classmethod
    def of(cls, points: DataFrame, cell_size: int) -> Self:
        """Build a tree from `points` (`point`, distinct `vector`). The input is scanned twice per level."""
        num_points, dimension = points.selectExpr(
            "count(*)", "nvl(max(size(vector)), 1)"
        ).first()
        cell_size = max(cell_size, math.ceil(num_points / MAX_CELLS_PER_LEVEL))
        tree, names = cls(np.zeros((1, dimension)), {ROOT: num_points}), [""]
        assignments = points.withColumn("cell", F.lit(ROOT))
        while oversized_cells := [
            cell for cell, size in tree.sizes.items() if size > SPLIT_FACTOR * cell_size
        ]:
            parents = [
                {"cell": cell, "name": names[cell], "size": tree.sizes[cell]}
                for cell in oversized_cells
            ]
            children = _split_cells(
                assignments,
                points.sparkSession.createDataFrame(pa.Table.from_pylist(parents)),
                cell_size,
            )
            level = {
                cell: len(names) + rows
                for cell, rows in group_indices_by_value(children["cell"].to_numpy())
            }
            names += children["child"].to_pylist()
            tree = cls(
                np.vstack([tree.centres, as_matrix(children["vector"])]),
                {},
                (*tree.levels, level),
            )
            assignments = tree.route(points, 1, np.arange(len(names))).withColumn(
                "cell", F.col("cells")[0]
            )
            tree = replace(
                tree, sizes=dict(assignments.groupBy("cell").count().collect())
            )
        return tree

    def route(
        self, points: DataFrame, num_probes: int, labels: np.ndarray
    ) -> DataFrame:
        """Add `cells`: the `labels` of up to `num_probes` leaves, the assigned leaf first and then the nearest others."""
        # This package may not be installed on executors, so avoid broadcasting any of its classes.
        tree_broadcast = points.sparkSession.sparkContext.broadcast(
            (self.centres, self.levels, labels)
        )

        def route_vectors(vectors: pa.Array) -> pa.Array:
            centroids, levels, cell_labels = tree_broadcast.value
            batches = np.array_split(
                as_matrix(vectors), math.ceil(len(vectors) / ROUTING_BATCH_SIZE)
            )
            cells = np.vstack(
                [
                    _find_nearest_cells(centroids, levels, batch, num_probes)
                    for batch in batches
                ]
            )
            return as_lists(cell_labels[cells], cells != NO_CELL)

        return points.withColumn(
            "cells", F.arrow_udf(route_vectors, "array<bigint>")("vector")
        )

    def shelves(self, num_shards: int) -> np.ndarray:
        """Assign each leaf cell to one of at most `num_shards` shards with roughly equal vector counts."""
        cell_to_shard = np.zeros(len(self.centres), np.int64)
        leaves = np.delete(
            np.arange(len(self.centres)),
            [cell for level in self.levels for cell in level],
        )
        stack = [(leaves, range(num_shards))]
        while stack:
            cells, shard_ids = stack.pop()
            if len(cells) < 2 or len(shard_ids) < 2:
                cell_to_shard[cells] = shard_ids[0]
                continue
            deviations = self.centres[cells] - self.centres[cells].mean(axis=0)
            principal_axis = np.linalg.eigh(deviations.T @ deviations).eigenvectors[
                :, -1
            ]
            cells = cells[np.argsort(deviations @ principal_axis)]
            cumulative_sizes = np.cumsum([self.sizes.get(cell, 0) for cell in cells])
            mid = len(shard_ids) // 2
            split_idx = max(
                np.searchsorted(
                    cumulative_sizes, cumulative_sizes[-1] * mid / len(shard_ids)
                ),
                1,
            )
            stack += [
                (cells[:split_idx], shard_ids[:mid]),
                (cells[split_idx:], shard_ids[mid:]),
            ]
        return cell_to_shard


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices where it occurs, in ascending order."""
    order = np.argsort(values, stable=True)
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def as_lists(matrix: np.ndarray, mask: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, keeping each row's entries where `mask` is true."""
    offsets = np.append(0, mask.sum(axis=1).cumsum())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix[mask])


def _find_nearest_cells(
    centroids: np.ndarray, levels: Levels, vectors: np.ndarray, num_probes: int
) -> np.ndarray:
    """Find each vector's nearest leaves by beam search. Rows list the assigned leaf first, padded with `NO_CELL`."""
    cells = np.full((len(vectors), 1), ROOT)
    distances = np.zeros((len(vectors), 1))
    for level in levels:
        shape = *cells.shape, min(num_probes, max(map(len, level.values())))
        candidates = np.full(shape, NO_CELL)
        candidate_distances = np.full(shape, np.inf)
        candidates[:, :, 0], candidate_distances[:, :, 0] = cells, distances
        rows, cols = np.nonzero(np.isin(cells, list(level)))
        for cell, indices in group_indices_by_value(cells[rows, cols]):
            child_distances = squared_distances(
                vectors[rows[indices]], centroids[level[cell]]
            )
            nearest = np.argsort(child_distances, axis=1)[:, :num_probes]
            slots = rows[indices], cols[indices], slice(nearest.shape[1])
            candidates[slots], candidate_distances[slots] = level[cell][
                nearest
            ], np.take_along_axis(child_distances, nearest, 1)
        candidates = candidates.reshape(len(vectors), -1)
        candidate_distances = candidate_distances.reshape(len(vectors), -1)
        # Keep the vector's assigned cell first, even if another parent has a closer child.
        candidate_distances[:, 0] = -np.inf
        top_indices = np.argsort(candidate_distances, axis=1, stable=True)[
            :, :num_probes
        ]
        cells = np.take_along_axis(candidates, top_indices, 1)
        distances = np.take_along_axis(candidate_distances, top_indices, 1)
    return cells


def _split_cells(
    assignments: DataFrame, parents: DataFrame, cell_size: int
) -> pa.Table:
    """Split each parent `cell`, returning the name (`child`) and centroid (`vector`) of each child."""
    parent_points = assignments.join(F.broadcast(parents), "cell")
    training_points = parent_points.filter(
        f"pmod(xxhash64(point, name), size) < {TRAINING_VECTORS}"
    )
    samples = training_points.select("point", "vector", *parents.columns).groupBy(
        "name"
    )
    schema = "cell bigint, child string, vector array<double>"
    return (
        samples.applyInArrow(
            lambda sample: _fit_child_centroids(sample, cell_size), schema
        )
        .toArrow()
        .sort_by("child")
    )


def _fit_child_centroids(sample: pa.Table, cell_size: int) -> pa.Table:
    cell, name, size = (
        sample[column][0].as_py() for column in ("cell", "name", "size")
    )
    centroids = fit_sample_centroids(
        as_matrix(sample.sort_by("point")["vector"]),
        min(size // cell_size, MAX_CHILDREN),
    )
    children = [f"{name}/{idx}" for idx in range(len(centroids))]
    return pa.table(
        {
            "cell": [cell] * len(centroids),
            "child": children,
            "vector": centroids.tolist(),
        }
    )

"""Balanced spherical clustering and an in-memory graph for approximate nearest-centroid search."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tickwarden.llm.vectors import l2_normalize

SPLIT_ITERATIONS = 8
NUM_NEIGHBORS = 16
ENTRY_POINTS = 16
BATCH_ROWS = 512


def fit_balanced_centroids(points: np.ndarray, n_clusters: int) -> Iterator[np.ndarray]:
    """Yield the centroids of `n_clusters` equal-sized clusters, using balanced bisecting k-means.

    Denser regions get more centroids. Centroids that are adjacent in the output share a branch of the tree.
    """
    if n_clusters == 1:
        yield l2_normalize(points.sum(axis=0))
        return
    split_idx = len(points) * (n_clusters // 2) // n_clusters
    axis = points[0] - points[(points @ points[0]).argmin()]
    for _ in range(SPLIT_ITERATIONS):
        lower, upper = np.split(
            points[np.argpartition(points @ axis, split_idx)], [split_idx]
        )
        axis = l2_normalize(upper.sum(axis=0)) - l2_normalize(lower.sum(axis=0))
    yield from fit_balanced_centroids(lower, n_clusters // 2)
    yield from fit_balanced_centroids(upper, n_clusters - n_clusters // 2)


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbor graph of centroids, with skip links at index offsets 1, 2, 4, ... to keep it connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> Self:
        n_centroids = len(centroids)
        skip_links = (
            np.arange(n_centroids)[:, None]
            + (1 << np.arange((n_centroids - 1).bit_length()))
        ) % n_centroids
        n_neighbors = min(NUM_NEIGHBORS, n_centroids - 1 - skip_links.shape[1])
        neighbor_links = []
        for batch_idx in np.array_split(
            np.arange(n_centroids), n_centroids // BATCH_ROWS + 1
        ):
            distances = -centroids[batch_idx] @ centroids.T
            np.put_along_axis(
                distances,
                np.column_stack([batch_idx, skip_links[batch_idx]]),
                np.inf,
                axis=1,
            )
            neighbor_links.append(
                np.argpartition(distances, n_neighbors, axis=1)[:, :n_neighbors].copy()
            )
        return cls(
            centroids,
            np.hstack([np.vstack(neighbor_links), skip_links]).astype(np.int32),
        )

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the `beam_width` approximate nearest centroids of each unit vector."""
        beam_width = min(beam_width, len(self.centroids))
        batches = np.array_split(
            points.astype(self.centroids.dtype), len(points) // BATCH_ROWS + 1
        )
        indices, neg_similarities = map(
            np.vstack, zip(*(self._walk(batch, beam_width) for batch in batches))
        )
        return indices, np.sqrt(np.maximum(2 + 2 * neg_similarities, 0))

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search for all points at once, using negative inner product as the distance.

        Each step expands the closest unexpanded centroid in each point's beam.
        """
        row_idx = np.arange(len(points))[:, None]
        n_centroids = len(self.centroids)
        is_visited, is_expanded = np.zeros((2, len(points), n_centroids), bool)
        beam = np.empty((len(points), 0), np.int32)
        distances = np.empty((len(points), 0), points.dtype)
        candidates = np.tile(
            np.arange(0, n_centroids, n_centroids // ENTRY_POINTS + 1, dtype=np.int32),
            (len(points), 1),
        )
        while True:
            new_distances = np.where(
                is_visited[row_idx, candidates],
                np.inf,
                -(self.centroids[candidates] @ points[:, :, None])[:, :, 0],
            )
            is_visited[row_idx, candidates] = True
            beam = np.hstack([beam, candidates])
            distances = np.hstack([distances, new_distances])
            top_k = np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
            beam = beam[row_idx, top_k]
            distances = distances[row_idx, top_k]
            unexpanded = ~is_expanded[row_idx, beam]
            if not unexpanded.any():
                return beam, distances
            current = beam[row_idx, unexpanded.argmax(axis=1)[:, None]]
            is_expanded[row_idx, current] = True
            candidates = self.links[current[:, 0]]

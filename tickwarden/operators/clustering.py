"""Deterministic k-means: the clusters depend only on the vectors, not on how they are partitioned."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INIT_SAMPLE_SIZE = 4096
INIT_ATTEMPTS = 8
SAMPLE_ITERATIONS = 15


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Subtract the centroid mean to avoid losing precision on nearly equal points.
    origin = centroids.mean(axis=0)
    points = points - origin
    centroids = centroids - origin
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def fit_sample_centroids(
    points: np.ndarray, num_clusters: int, seed: int = 0
) -> np.ndarray:
    """Fit centroids for up to `num_clusters` non-empty clusters on a bounded sample (k-means++, then Lloyd)."""
    rng = np.random.default_rng(seed)
    initial_centroids = [points[rng.integers(len(points))]]
    min_sq_distances = ((points - initial_centroids[0]) ** 2).sum(axis=1)
    while len(initial_centroids) < num_clusters and min_sq_distances.any():
        initial_centroids.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - initial_centroids[-1]) ** 2).sum(axis=1)
        )

    centroids = means = np.array(initial_centroids)
    for _ in range(SAMPLE_ITERATIONS):
        labels = squared_distances(points, means).argmin(axis=1)
        sizes = np.bincount(labels, minlength=len(means))
        if not sizes.all():
            break
        centroids = means
        means = (
            np.stack([np.bincount(labels, values) for values in points.T], axis=1)
            / sizes[:, None]
        )
    return centroids


def kmeans(
    items_df: DataFrame, num_clusters: int, max_reassigned_fraction: float = 0.005
) -> tuple[DataFrame, np.ndarray]:
    """Group `items_df` (`id`, `vector`) into `num_clusters` non-empty clusters, or one per distinct vector if fewer.

    Returns the items with their `cluster`, numbered from 0 by smallest id, and the cluster means.
    Centroids are initialized from a hash-based sample, then refined over all items until an iteration would
    reassign at most `max_reassigned_fraction` of them. An empty cluster is reseeded with the item farthest
    from its nearest centroid. `items_df` is read once per iteration, so it should be materialized.
    """
    centroids = _seed(items_df, num_clusters)
    if not len(centroids):
        return items_df.withColumn("cluster", F.lit(0)), centroids
    means, min_ids, _ = _run_lloyd_step(items_df, centroids, centroids)
    while True:
        next_means, next_min_ids, reassigned_fraction = _run_lloyd_step(
            items_df, means, centroids
        )
        if reassigned_fraction <= max_reassigned_fraction:
            break
        while len(next_means) < len(centroids):
            means = np.vstack([next_means, _find_farthest_vector(items_df, next_means)])
            next_means, next_min_ids, _ = _run_lloyd_step(items_df, means, means)
        centroids = means
        means = next_means
        min_ids = next_min_ids
    order = np.argsort(min_ids)
    cluster_ids = F.lit(np.argsort(order).tolist())
    return (
        items_df.withColumn(
            "cluster", F.get(cluster_ids, _nearest_centroid_index(centroids))
        ),
        means[order],
    )


def _seed(items_df: DataFrame, num_clusters: int) -> np.ndarray:
    vectors_df = items_df.select("vector").distinct()
    sample_df = vectors_df.filter(
        F.pmod(F.xxhash64("vector"), max(vectors_df.count(), 1)) < INIT_SAMPLE_SIZE
    )
    points = np.array(sorted(row.vector for row in sample_df.collect()))
    if not len(points):
        return points
    candidates = [
        fit_sample_centroids(points, num_clusters, seed)
        for seed in range(INIT_ATTEMPTS)
    ]
    return min(
        candidates,
        key=lambda centroids: squared_distances(points, centroids).min(axis=1).sum(),
    )


def _run_lloyd_step(
    items_df: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, list[int], float]:
    """Return the mean and smallest id of each non-empty cluster, and the fraction of items reassigned."""
    assigned_df = items_df.withColumns(
        {
            "cluster": _nearest_centroid_index(centroids),
            "old_cluster": _nearest_centroid_index(prev_centroids),
        }
    )
    summary_df = assigned_df.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("vector")[dim]) for dim in range(centroids.shape[1]))),
        F.min("id"),
        F.expr("count_if(cluster != old_cluster)"),
        F.count("*"),
    )
    _, means, min_ids, reassigned_counts, sizes = zip(*sorted(summary_df.collect()))
    return np.array(means), list(min_ids), sum(reassigned_counts) / sum(sizes)


def _find_farthest_vector(items_df: DataFrame, centroids: np.ndarray) -> list[float]:
    def compute_min_sq_distances(vectors: pa.Array) -> pa.Array:
        return pa.array(squared_distances(as_matrix(vectors), centroids).min(axis=1))

    distances_df = items_df.withColumn(
        "gap", F.arrow_udf(compute_min_sq_distances, "double")("vector")
    )
    return distances_df.agg(F.expr("max_by(vector, struct(gap, id))")).first()[0]


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        return pa.array(
            squared_distances(as_matrix(vectors), centroids).argmin(axis=1), pa.int32()
        )

    return F.arrow_udf(assign_clusters, "int")("vector")

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EMBEDDINGS_SCHEMA, table
from tests.support import data_dir, sorted_rows
from tickwarden.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from tickwarden.llm.posting_index import PostingIndex, PruningConfig
from tickwarden.llm.queries import nearest_embeddings
from tickwarden.llm.vectors import l2_normalize


def make_clustered_vectors(count: int) -> np.ndarray:
    """Generate vectors with varying norms in 40 clusters, with about a third of them in one cluster."""
    rng = np.random.default_rng(1)
    cluster_ids = np.where(rng.random(count) < 1 / 3, 0, rng.integers(40, size=count))
    vectors = rng.normal(size=(40, 24))[cluster_ids] + 0.4 * rng.normal(
        size=(count, 24)
    )
    return (vectors * rng.uniform(0.8, 1.2, (count, 1))).astype(np.float32)


def recall(result: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Validate ranks, ordering and scores, then return the mean recall@k."""
    vectors, recalls = vectors.astype(float), []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:k]
        _, ranks, actual_ids, actual_scores = zip(
            *(row for row in result if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and len({query_id, *actual_ids}) == k + 1
        assert actual_scores == pytest.approx(scores[list(actual_ids)], rel=1e-12)
        assert list(actual_ids) == sorted(
            actual_ids, key=lambda row: (-scores[row], row)
        )
        recalls.append(len(set(actual_ids) & set(expected_ids)) / k)
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark):
    embeddings = pq.read_table(f"{data_dir('sf0.1')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    result = sorted_rows(nearest_embeddings(spark, data_dir("sf0.1")))
    assert recall(result, np.array(embeddings["embedding"].to_pylist()), 20) >= 0.9


def test_recall_with_skew_duplicates_and_small_tiles(spark_at_scale):
    vectors = make_clustered_vectors(4000)
    vectors[3000:] = vectors[7]
    df = table(spark_at_scale, enumerate(vectors), EMBEDDINGS_SCHEMA)
    index = PostingIndex.build(df, list_size=32, sample_rows=2000)
    queries = df.filter("vec_id % 20 = 0")
    replica_counts = [
        len(list_ids) for (list_ids,) in sorted_rows(index.vectors, "lists")
    ]
    assert (len(replica_counts), min(replica_counts)) == (4000, 1) and 1 < max(
        replica_counts
    ) <= 4

    pruning = index.tune(queries, 10)
    assert pruning.recall >= 0.96
    assert (
        recall(
            sorted_rows(index.search(queries, 10, pruning, tile_rows=20)), vectors, 10
        )
        >= 0.95
    )


def test_results_are_independent_of_tile_size(spark):
    df = table(spark, enumerate(make_clustered_vectors(600)), EMBEDDINGS_SCHEMA)
    index = PostingIndex.build(df, list_size=8)
    queries = df.filter("vec_id % 20 = 0")
    small, medium, large = (
        sorted_rows(index.search(queries, 5, PruningConfig(4, 1.1), size))
        for size in (6, 100, 10_000)
    )
    assert small == medium == large and len(large) == 30 * 5


def test_identical_vectors_break_ties_by_smallest_id(spark):
    df = table(spark, enumerate([[3, 4]] * 500), EMBEDDINGS_SCHEMA)
    index = PostingIndex.build(df, list_size=8)
    assert index.list_sizes.max() > index.crowded_size
    result = sorted_rows(index.search(df.filter("vec_id IN (0, 499)"), 2))
    assert result == [
        (0, 1, 1, 25.0),
        (0, 2, 2, 25.0),
        (499, 1, 0, 25.0),
        (499, 2, 1, 25.0),
    ]


def test_maximum_pruning_still_returns_k_neighbors(spark):
    vectors = make_clustered_vectors(600)
    df = table(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
    result = PostingIndex.build(df, list_size=8).search(
        df.filter("vec_id % 20 = 0"), 20, PruningConfig(beam=1, ratio=1.0)
    )
    assert 0.3 < recall(sorted_rows(result), vectors, 20) < 1


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (1, [2, 5]),
        (2, [2]),
        (3, [-1, 0, 4]),
        (4, [2.0**100, 0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [1, np.nan]),
        (10, [np.inf, 1]),
        (None, [9, 9]),
    ]
    df = table(spark, [*valid_rows, *invalid_rows], EMBEDDINGS_SCHEMA)
    result = PostingIndex.build(df).search(df.filter("vec_id = 0 OR vec_id > 4"), 20)
    assert sorted_rows(result) == [
        (0, 1, 4, 2.0**100),
        (0, 2, 1, 2.0),
        (0, 3, 2, 2.0),
        (0, 4, 3, -1.0),
    ]


def test_handles_empty_tables(spark):
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    single_row_df = table(spark, [(0, [1, 2])], EMBEDDINGS_SCHEMA)
    assert sorted_rows(PostingIndex.build(empty_df).search(single_row_df, 3)) == []
    index = PostingIndex.build(single_row_df)
    assert (
        sorted_rows(index.search(empty_df, 3))
        == sorted_rows(index.search(single_row_df, 3))
        == []
    )


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroids():
    points = l2_normalize(make_clustered_vectors(16_000))
    graph = CentroidGraph.over(np.stack(list(fit_balanced_centroids(points, 250))))
    nearest = (points @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest).max() < 4 * 64
    assert (graph.nearest(points[:2000], 24)[0][:, 0] == nearest[:2000]).mean() > 0.97
    assert sorted(graph.nearest(points[:1], 1000)[0][0]) == list(range(250))

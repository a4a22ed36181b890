import numpy as np
import pytest

from tests.llm.support import EMBEDDINGS_SCHEMA, reference_components, table
from tests.support import data_dir, sorted_rows
from tickwarden.llm.embedding_dedup import group_similar_embeddings
from tickwarden.llm.product_code import ProductCode
from tickwarden.llm.queries import embedding_duplicates
from tickwarden.llm.vectors import l2_normalize


def rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors, each with exactly the given cosine similarity to its input vector."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = reference_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]


@pytest.mark.parametrize(("width", "tile_rows"), [(64, 512), (64, 40), (5, 512)])
def test_neighbor_counts_and_groups_match_brute_force(spark_at_scale, width, tile_rows):
    rng = np.random.default_rng(width)
    base = l2_normalize(rng.normal(size=(120, width)))
    neighbors = rotate_to_cosine(base, 0.981, rng)
    dense_cluster = rotate_to_cosine(base[[0] * 200], 0.99, rng)
    second_hop = rotate_to_cosine(neighbors, 0.981, rng)
    below_threshold = rotate_to_cosine(base, 0.979, rng)
    vectors = np.vstack(
        [
            base,
            3 * neighbors,
            second_hop,
            below_threshold,
            dense_cluster,
            dense_cluster[[0] * 60],
        ]
    )
    vectors, labels = vectors.astype(np.float32), (
        rng.random(len(vectors)) < 0.1
    ).astype(int)
    df = table(
        spark_at_scale, zip(range(len(vectors)), vectors, labels), EMBEDDINGS_SCHEMA
    )
    assert sorted_rows(
        group_similar_embeddings(df, tile_rows=tile_rows)
    ) == brute_force_groups(vectors, labels)


def test_sample_embedding_groups_match_brute_force(spark):
    _, vectors, labels = zip(
        *sorted_rows(spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet"))
    )
    assert sorted_rows(
        embedding_duplicates(spark, data_dir("sf0.01"))
    ) == brute_force_groups(np.array(vectors), np.array(labels))


def test_handles_invalid_vectors_null_labels_and_duplicate_rows(spark):
    matched_rows = [
        (0, [1, 0], 1),
        (0, [1, 0], 1),
        (1, [2], 1),
        (2, [1e-40, -0.0], 1),
        (2, None, 1),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 0]] * 2
    unmatched_rows = [
        (3, [1, 0], None),
        (4, [1, 0], None),
        (5, [1, 0], 2),
        (None, [1, 0], 1),
    ]
    unmatched_rows += [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 6)
    ]
    df = table(spark, [*matched_rows, *unmatched_rows], EMBEDDINGS_SCHEMA)
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(3, 18)]
    assert sorted_rows(group_similar_embeddings(df)) == [
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
        *singletons,
    ]


def test_id_with_conflicting_vectors_matches_on_only_one(spark):
    df = table(
        spark,
        [(0, [1, 0], 1), (1, [0, 1], 1), (2, [1, 0], 1), (2, [0, 1], 1)],
        EMBEDDINGS_SCHEMA,
    )
    assert sorted_rows(group_similar_embeddings(df)) in (
        [(0, 1, 0, True), (1, 0, 1, True), (2, 1, 0, False)],
        [(0, 0, 0, True), (1, 1, 1, True), (2, 1, 1, False)],
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        sorted_rows(group_similar_embeddings(table(spark, [], EMBEDDINGS_SCHEMA))) == []
    )


def test_list_decoding_returns_all_codewords_meeting_threshold():
    code = ProductCode.draw(vectors=8, width=64, min_cosine=0.98, safety=1.6, seed=1)
    unit_vectors = l2_normalize(np.random.default_rng(2).normal(size=(50, 64)))
    codeword_indices = np.indices([code.words.shape[1]] * 3).reshape(3, -1)
    scores = (
        unit_vectors
        @ code.rotation
        @ np.hstack(
            [
                codebook[indices]
                for codebook, indices in zip(code.words, codeword_indices)
            ]
        ).T
    )
    thresholds = np.minimum(code.height, scores.max(axis=1) - code.margin)
    assert code.decode(unit_vectors).to_pylist() == [
        np.flatnonzero(mask).tolist() for mask in scores >= thresholds[:, None]
    ]


def test_pairs_at_threshold_share_a_filter_and_unrelated_pairs_do_not():
    rng = np.random.default_rng(3)
    code = ProductCode.draw(
        vectors=100_000, width=64, min_cosine=0.98, safety=1.6, seed=0
    )
    base = l2_normalize(rng.normal(size=(5000, 64)))
    base_filters, neighbor_filters = (
        list(map(set, code.decode(vectors).to_pylist()))
        for vectors in (base, rotate_to_cosine(base, 0.98, rng))
    )
    assert (
        sum(not left & right for left, right in zip(base_filters, neighbor_filters))
        <= 1
    )
    assert (
        sum(
            bool(left & right)
            for left, right in zip(base_filters, neighbor_filters[1:])
        )
        <= 1
    )

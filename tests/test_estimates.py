"""Test that estimates, samples and approximate searches stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    sorted_rows,
    run_sql,
    count_shuffled_rows,
)
from tickwarden.operators.cell_tree import CellTree
from tickwarden.operators.neighbors import nearest_neighbors
from tickwarden.plans.frontend.usage import active_users, approx_active_users
from tickwarden.plans.social.embeddings import similar_posts
from tickwarden.plans.social.selection import stratified_sample
from tickwarden.plans.telemetry.latency import sketched_latencies
from tickwarden.plans.telemetry.logs import find_frequent_attribute_values
from tickwarden.sources.feeds import FRONTEND_ACTIONS, SOCIAL_POSTS

VALID_VECTORS_SQL = """SELECT DISTINCT post_id, embedding FROM social_posts
    WHERE len(embedding) = 16 AND len([x FOR x IN embedding IF isfinite(x)]) = 16
      AND len([x FOR x IN embedding IF x != 0]) > 0 ORDER BY post_id"""


def test_active_user_estimates_are_within_tolerance(spark):
    # Ten days with 20,000 users each, a quarter of whom are new that day.
    actions = spark.range(200_000).selectExpr(
        "timestamp_seconds(id div 20000 * 86400) AS event_time",
        "id div 20000 * 5000 + id % 20000 AS user_id",
        "string(id % 300) AS session_id",
        "'' AS client_ip",
    )
    daily_rows = sorted_rows(active_users(actions.union(actions)))
    assert len(daily_rows) == 10
    for day_index, (_, *estimates) in enumerate(daily_rows):
        assert estimates == pytest.approx(
            [20_000, 300, 0, 20_000 + 5000 * min(day_index, 6)], rel=0.03
        )


def test_weekly_window_spans_seven_calendar_days(spark, landing):
    landing.add(
        FRONTEND_ACTIONS,
        [{"user_id": day or None, "event_time": at(days=day)} for day in (0, 1, 7, 8)],
    )
    daily_rows = sorted_rows(
        approx_active_users(spark, landing.dir),
        "event_day",
        "active_users",
        "active_users_7d",
    )
    assert [row[1:] for row in daily_rows] == [(0, 0), (1, 1), (1, 2), (1, 2)]


def test_latency_percentiles_are_within_tolerance(spark):
    spans = spark.range(-5, 100_000).selectExpr(
        "'t' AS trace_id",
        "string(id) AS span_id",
        "string(NULL) AS service_name",
        "timestamp_seconds(pmod(id, 2) * 3600) AS start_time",
        "id AS duration_ns",
    )
    rows = sorted_rows(sketched_latencies(spans.union(spans)))
    assert [(row[1], row[3]) for row in rows] == [
        ("day", 100_000),
        ("hour", 50_000),
        ("hour", 50_000),
    ]
    assert {row[0] for row in rows} == {""}
    for row in rows:
        assert row[4:] == pytest.approx((50_000, 95_000, 99_000), abs=200)


def test_finds_frequent_values_in_high_cardinality_attributes(spark):
    logs = spark.range(300_000).selectExpr(
        """map('client', CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'too rare'
                              ELSE string(id) END,
               'zone', if(id % 2 = 0, 'a', NULL)) AS log_attributes"""
    )
    assert sorted_rows(find_frequent_attribute_values(logs)) == [
        ("client", "one percent", pytest.approx(3000, abs=750), 300_000),
        ("zone", "a", 150_000, 150_000),
    ]


def test_stratified_sample_is_exact_size_unbiased_and_deterministic(
    spark, spark_at_scale
):
    posts = SOCIAL_POSTS.read(spark, data_dir("sf0.01"))
    sample = stratified_sample(posts).toArrow()
    population = {
        row[0]: (row[1] or "", *row[2:])
        for row in sorted_rows(posts, *sample.column_names[:4])
    }
    stratum_sizes = Counter(token for token, *_ in population.values())
    sample_rows = sorted_rows(sample)
    assert Counter(row[1] for row in sample_rows) == {
        token: math.ceil(size / 10) for token, size in stratum_sizes.items()
    }
    for post_id, token, source, time, weight in sample_rows:
        assert (token, source, time) == population[post_id]
        assert weight == stratum_sizes[token] / math.ceil(stratum_sizes[token] / 10)

    median_time = sorted(time for *_, time in population.values())[len(population) // 2]
    fraction_before_median = sum(
        row[4] for row in sample_rows if row[3] < median_time
    ) / len(population)
    assert fraction_before_median == pytest.approx(
        0.5, abs=3 / math.sqrt(len(sample_rows))
    )

    reloaded_posts = SOCIAL_POSTS.read(spark_at_scale, data_dir("sf0.01"))
    assert_same_rows(
        stratified_sample(reloaded_posts.union(reloaded_posts).repartition(5)), sample
    )


def measure_neighbor_precision(result, ids: list[int], vectors: np.ndarray) -> float:
    """Validate the neighbor lists and return precision@5 against exact cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarity, -2)
    k = min(5, len(ids) - 1)
    thresholds = np.sort(similarity, axis=1)[:, -k] - 1e-5
    index_by_id = {id_: index for index, id_ in enumerate(ids)}

    neighbors_by_id = defaultdict(list)
    for id_, *entry in sorted_rows(result):
        neighbors_by_id[id_].append(entry)
    assert sorted(neighbors_by_id) == sorted(ids)
    hits = 0
    for id_, entries in neighbors_by_id.items():
        ranks, neighbors, scores = zip(
            *sorted(entries, key=lambda entry: (-entry[2], entry[1]))
        )
        assert ranks == tuple(range(1, k + 1)) and len(set(neighbors)) == k
        true_scores = similarity[
            index_by_id[id_], [index_by_id[neighbor] for neighbor in neighbors]
        ]
        assert np.abs(true_scores - scores).max() < 1e-6
        hits += (true_scores >= thresholds[index_by_id[id_]]).sum()
    return hits / (k * len(ids))


@pytest.mark.parametrize("use_sample", [True, False])
def test_similar_posts_precision(spark, awkward_dir, use_sample):
    input_dir = data_dir("sf0.01") if use_sample else awkward_dir
    ids, vectors = run_sql(VALID_VECTORS_SQL, input_dir).to_pydict().values()
    assert (
        measure_neighbor_precision(
            similar_posts(spark, input_dir), ids, np.array(vectors)
        )
        > 0.99
    )


def test_multilevel_search_handles_duplicate_and_near_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(4500, 16))
    vectors[:1500] = vectors[0]
    vectors[1500:2500] = vectors[1500] + 1e-6 * vectors[1500:2500]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    assert (
        measure_neighbor_precision(
            nearest_neighbors(df, 5, cell_size=16), list(range(len(vectors))), vectors
        )
        > 0.9
    )


def make_random_vectors(spark, count: int):
    vectors = np.random.default_rng(0).normal(size=(count, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )


def test_vectors_are_not_shuffled_once_per_probed_cell(spark, monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    neighbors = nearest_neighbors(
        make_random_vectors(spark, 2000), 5, cell_size=16, probes=24
    )
    assert 2000 < count_shuffled_rows(neighbors) < 2000 * 24


def test_neighbors_are_independent_of_search_partitioning(spark, monkeypatch):
    df = make_random_vectors(spark, 1000)
    expected = sorted_rows(nearest_neighbors(df, 5, cell_size=8))
    monkeypatch.setattr("tickwarden.operators.neighbors.SHELF_VALUES", 100)
    monkeypatch.setattr("tickwarden.operators.neighbors.VISITOR_VALUES", 600)
    assert sorted_rows(nearest_neighbors(df, 5, cell_size=8)) == expected


def test_cell_size_grows_to_respect_max_cells_per_level(spark, monkeypatch):
    monkeypatch.setattr("tickwarden.operators.cell_tree.MAX_CELLS_PER_LEVEL", 10)
    tree = CellTree.of(
        make_random_vectors(spark, 1000).withColumnRenamed("id", "point"), cell_size=8
    )
    assert len(tree.sizes) == 10 and sum(tree.sizes.values()) == 1000


def test_returns_all_other_posts_when_fewer_than_k(spark, landing):
    vectors = np.eye(16)[:3] + 1
    landing.add(
        SOCIAL_POSTS, [{"embedding": vector} for vector in [*vectors.tolist(), None]]
    )
    assert (
        measure_neighbor_precision(
            similar_posts(spark, landing.dir), [1, 2, 3], vectors
        )
        == 1
    )

"""Tests for ML models: quality on held-out data, label leakage and degenerate training sets."""

import json
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, column_values, data_dir, sorted_rows
from tickwarden.plans.risk.models import (
    fit_fraud_model,
    train_user_risk_model,
    rank_anomalous_days,
    user_anomaly_scores,
)
from tickwarden.plans.social.classifier import fit_sentiment_classifier
from tickwarden.plans.social.embeddings import (
    assign_topics,
    cluster_post_topics,
    fit_topics,
    unit_vectors,
)
from tickwarden.sources.feeds import SOCIAL_POSTS


def read_quality_report(model_dir: Path) -> dict:
    (path,) = (model_dir / "quality").glob("*.json")
    return json.loads(path.read_text())


def test_topic_clusters_are_compact_and_deterministic(spark, tmp_path):
    posts = SOCIAL_POSTS.read(spark, data_dir("sf0.1"))
    result = fit_topics(posts, str(tmp_path / "centres")).toArrow()
    _, topics, distances = map(np.array, zip(*sorted_rows(result)))
    vectors = np.array(column_values(unit_vectors(posts), "vector", "id"))
    assert list(dict.fromkeys(topics)) == list(range(8))

    centroids = np.array([vectors[topics == topic].mean(axis=0) for topic in range(8)])
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.allclose(distances, centroid_distances[np.arange(len(topics)), topics])
    assert (centroid_distances.argmin(axis=1) == topics).mean() > 0.99
    assert (distances**2).sum() < 0.5 * ((vectors - vectors.mean(axis=0)) ** 2).sum()

    assignments = assign_topics(posts, str(tmp_path / "centres"))
    assert column_values(assignments, "topic_no", "post_id") == list(
        centroid_distances.argmin(axis=1)
    )
    assert_same_rows(
        fit_topics(posts.union(posts).repartition(5), str(tmp_path / "again")), result
    )


def test_topic_count_is_capped_by_distinct_unit_vectors(spark, landing):
    landing.add(
        SOCIAL_POSTS,
        [{"embedding": [value] * 16} for value in (1.0, -1.0, 2.0, 0.0, 3.0)],
    )
    assert sorted_rows(cluster_post_topics(spark, landing.dir)) == [
        (1, 0, 0.0),
        (2, 1, 0.0),
        (3, 0, 0.0),
        (5, 0, 0.0),
    ]


def test_sentiment_classifier_is_accurate_without_label_leakage(spark, tmp_path):
    posts = SOCIAL_POSTS.read(spark, data_dir("sf0.01"))
    predictions = fit_sentiment_classifier(posts, str(tmp_path / "a"))
    test_rows = sorted_rows(
        predictions.filter("data_split = 'test'"), "known_label", "predicted_label"
    )
    accuracy = np.mean([label == prediction for label, prediction in test_rows])
    assert accuracy >= 0.75 and read_quality_report(tmp_path / "a")[
        "accuracy"
    ] == pytest.approx(accuracy)
    assert sum(
        cell["posts"] for cell in read_quality_report(tmp_path / "a")["confusion"]
    ) == len(test_rows)

    masked_posts = posts.withColumn(
        "sentiment_label", F.expr("if(post_id % 5 = 0, 'NEG', sentiment_label)")
    )
    masked_predictions = fit_sentiment_classifier(masked_posts, str(tmp_path / "b"))
    assert_same_rows(
        masked_predictions.drop("data_split", "known_label"),
        predictions.drop("data_split", "known_label"),
    )


@pytest.mark.parametrize(("label", "expected"), [("positive", "POS"), (None, "NEU")])
def test_sentiment_classifier_with_single_class_or_no_labels(
    spark, landing, tmp_path, label, expected
):
    source = landing.add(
        SOCIAL_POSTS, [{"text": "up", "sentiment_label": label}, {"text": None}]
    )
    predictions = fit_sentiment_classifier(
        SOCIAL_POSTS.load(spark, source), str(tmp_path / "model")
    )
    assert (
        column_values(
            predictions.filter("confidence BETWEEN 0 AND 1"), "predicted_label"
        )
        == [expected] * 2
    )


def test_fraud_model_meets_auc_threshold_on_held_out_users(spark):
    scored_rows = sorted_rows(train_user_risk_model(spark, data_dir("sf0.1")))
    assert all(0 <= probability <= 1 for *_, probability in scored_rows)
    non_fraud_scores, fraud_scores = (
        np.array([row[3] for row in scored_rows if row[1:3] == ("test", label)])
        for label in (0, 1)
    )
    assert (np.sign(fraud_scores[:, None] - non_fraud_scores).mean() + 1) / 2 >= 0.7


@pytest.mark.parametrize(("split", "expected"), [("train", 0.0), ("unlabeled", 0.5)])
def test_fraud_model_without_positive_training_examples(
    spark, tmp_path, split, expected
):
    features = spark.createDataFrame(
        [(1, split, 0, 1.0), (2, split, 0, 2.0), (4, "test", 1, 9.0)],
        "user_id bigint, data_split string, fraud_label int, log_fills double",
    )
    assert (
        column_values(fit_fraud_model(features, str(tmp_path)), "fraud_probability")
        == [expected] * 3
    )
    assert read_quality_report(tmp_path)["frauds"] == 1


def test_multivariate_outlier_ranks_first(spark):
    inliers = [
        (user_id, date(2026, 3, 1), user_id % 20, user_id % 20, 0)
        for user_id in range(1, 300)
    ]
    profiles = spark.createDataFrame(
        [*inliers, (0, date(2026, 3, 1), 1, 19, 0)],
        "user_id long, event_day date, logins long, withdrawals long, fills long",
    )
    assert (
        column_values(rank_anomalous_days(profiles), "user_id", "anomaly_rank")[0] == 0
    )


def test_every_user_day_gets_an_anomaly_rank(spark, awkward_dir):
    ranks, scores = zip(
        *sorted_rows(
            user_anomaly_scores(spark, awkward_dir), "anomaly_rank", "anomaly_score"
        )
    )
    assert ranks == tuple(range(1, len(ranks) + 1))
    assert np.isfinite(scores).all() and list(scores) == sorted(scores, reverse=True)

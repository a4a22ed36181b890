"""Tests for the inputs sent to scorers and hosted models and how responses are handled. All posts are synthetic."""

import io
import json
import time
import urllib.error
import urllib.request
from types import SimpleNamespace

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    at,
    column_values,
    data_dir,
    run_reference_query,
    sorted_rows,
    count_shuffled_rows,
)
from tickwarden.plans.social.annotation import annotate_posts, score_posts_hosted_model
from tickwarden.plans.social.hosted_model import (
    API_KEY_ENV_VAR,
    Annotation,
    HttpModelClient,
    RecordedModel,
    ServiceModel,
)
from tickwarden.plans.social.lexicon import lexicon_scorer
from tickwarden.plans.social.scoring import score_posts, score_social_posts
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import SOCIAL_POSTS


def test_lexicon_scorer():
    scores = {
        "": 0,
        "flat": 0,
        "RALLY!": 0.5,
        "not good": -0.5,
        "crash, scam and fraud": -0.75,
        "good bad": 0,
    }
    assert lexicon_scorer(list(scores)) == list(scores.values())


def test_scores_correlate_with_external_model(spark):
    input_dir = data_dir("sf0.01")
    scored = score_social_posts(spark, input_dir)
    columns = ["post_id", "clean_text", "tokens_count"]
    assert_same_rows(
        scored.select(columns),
        run_reference_query("redact_social_posts", input_dir).select(columns),
    )
    reference = (
        SOCIAL_POSTS.read(spark, input_dir)
        .selectExpr("post_id", "sentiment_score AS given")
        .filter("abs(given) <= 1")
    )
    assert scored.join(reference, "post_id").corr("sentiment_score", "given") > 0.5
    for score, label in sorted_rows(scored, "sentiment_score", "sentiment_label"):
        assert label == (
            "negative" if score < -0.05 else "positive" if score > 0.05 else "neutral"
        )


def test_scorer_receives_bounded_batches_of_redacted_text(either_spark, landing):
    def score_by_batch_size(texts):
        return [len(texts) / 1000 if text == "ask <email>" else -1 for text in texts]

    rows = [{}] * 1100 + [{"token_symbol": "BBB"}, {"event_time": at(60)}]
    source = landing.add(
        SOCIAL_POSTS, rows, text="ask  a@b.example", token_symbol="AAA"
    )
    posts = SOCIAL_POSTS.load(either_spark, source)
    scores = column_values(
        score_posts(posts, score_by_batch_size), "sentiment_score", "post_id"
    )
    assert scores == [0.5] * 1000 + [0.1] * 100 + [0.001] * 2


def test_out_of_range_scores_are_rejected(spark, landing):
    posts = SOCIAL_POSTS.load(spark, landing.add(SOCIAL_POSTS, [{"text": "x"}]))
    with pytest.raises(Exception, match="one score from -1 to 1"):
        score_posts(posts, lambda texts: [2.0]).collect()


def test_budget_prioritizes_texts_by_engagement_and_scores_each_once(
    spark, landing, tmp_path
):
    def run(score: float):
        model = ServiceModel(
            lambda texts: [Annotation(score, len(text), [1.0]) for text in texts]
        )
        return score_posts_hosted_model(
            spark, landing.dir, model, str(tmp_path / "t"), budget=3
        )

    posts = (
        ("a b", 1),
        ("ask a@b.example", 9),
        ("e f", 5),
        (None, 7),
        ("ask  c@d.example", 0),
    )
    landing.add(
        SOCIAL_POSTS,
        [{"text": text, "engagement": engagement} for text, engagement in posts],
    )
    assert column_values(run(0.25), "status", "post_id") == [
        "pending",
        "scored",
        "pending",
        "empty",
        "scored",
    ]
    results = [
        row[1:]
        for row in sorted_rows(
            run(0.5), "post_id", "run_no", "sentiment_score", "tokens_count"
        )
    ]
    first_run_result = 1, 0.25, len("ask <email>")
    assert results == [
        (None,) * 3,
        first_run_result,
        (2, 0.5, 3),
        (None,) * 3,
        first_run_result,
    ]


def test_requests_are_batched_rate_limited_retried_and_logged(spark, landing, tmp_path):
    calls = []

    def annotate_with_call_time(texts):
        calls.append(texts)
        if len(calls) == 2:
            raise TimeoutError
        return [Annotation(len(texts) / 10, int(time.monotonic() * 1000), [])] * len(
            texts
        )

    posts = SOCIAL_POSTS.load(
        spark, landing.add(SOCIAL_POSTS, [{"text": str(i)} for i in range(8)])
    )
    model = ServiceModel(annotate_with_call_time, retry_seconds=0)
    annotated = annotate_posts(
        posts, str(tmp_path), model, budget=8, requests_per_minute=600, batch_size=2
    )
    assert (
        column_values(annotated, "sentiment_score") == [0.2] * 8
        and column_values(annotated, "attempts") == [1] * 6 + [2] * 2
    )
    assert np.diff(column_values(annotated, "tokens_count")[::2]).min() >= 95
    failures = (
        Table(spark, tmp_path / "tries")
        .read()
        .filter("error IS NOT NULL AND latency_ms >= 0")
    )
    assert column_values(failures, "error") == ["no answer"] * 2


def test_rejected_api_key_aborts_run_without_consuming_an_attempt(
    spark, landing, tmp_path
):
    def raise_unauthorized(texts):
        raise urllib.error.HTTPError(
            "https://model.example/annotate", 401, "", {}, None
        )

    posts = SOCIAL_POSTS.load(spark, landing.add(SOCIAL_POSTS, [{"text": "x"}]))
    with pytest.raises(Exception, match="refused the key"):
        annotate_posts(posts, str(tmp_path), ServiceModel(raise_unauthorized), budget=1)
    assert not Table.is_at(spark, tmp_path / "tries")


def test_recorded_model_shuffles_only_responses_for_requested_texts(spark_at_scale):
    recorded = spark_at_scale.range(20_000).selectExpr(
        "id AS reply_id", "sha2(string(id div 2), 256) AS text_hash"
    )
    requests = spark_at_scale.createDataFrame(
        [(1, ["3", "x"]), (2, ["5"])], "attempt int, texts array<string>"
    )
    responses = RecordedModel(
        recorded.selectExpr("*", "reply_id AS latency_ms")
    ).answer(requests, 60)
    assert 0 < count_shuffled_rows(responses) < 50
    assert sorted_rows(responses, "attempt", "latency_ms") == [(1, 6), (2, 11)]


def test_interrupted_run_resumes_from_last_attempt_per_text(spark, landing, tmp_path):
    def succeed_on_attempt_in_text(requests, _):
        return requests.selectExpr("attempt", "explode(texts) AS text").selectExpr(
            "sha2(text, 256) AS text_hash",
            "attempt",
            "if(attempt = int(text), 200, 500) AS http_status",
            "0.5D AS sentiment_score",
            "1L AS tokens_count",
            "array(1F) AS embedding",
        )

    def interrupt_on_retry(requests, rate_limit):
        if requests.first().attempt > 1:
            raise InterruptedError
        return succeed_on_attempt_in_text(requests, rate_limit)

    def run(answer_fn, max_attempts):
        annotated = annotate_posts(
            posts,
            str(tmp_path),
            SimpleNamespace(answer=answer_fn),
            3,
            max_attempts=max_attempts,
        )
        return sorted_rows(annotated, "post_id", "status", "attempts")

    posts = SOCIAL_POSTS.load(
        spark, landing.add(SOCIAL_POSTS, [{"text": text} for text in "134"])
    )
    with pytest.raises(InterruptedError):
        run(interrupt_on_retry, 3)
    for max_attempts in 3, 1:
        assert run(succeed_on_attempt_in_text, max_attempts) == [
            (1, "scored", 1),
            (2, "scored", 3),
            (3, "failed", 3),
        ]
    assert column_values(Table(spark, tmp_path / "tries").read(), "attempt") == [
        1,
        1,
        1,
        2,
        2,
        3,
        3,
    ]


def test_http_client_sends_authenticated_request_and_parses_response(monkeypatch):
    def fake_urlopen(request, timeout):
        assert json.loads(request.data) == {"texts": ["hello"]}
        assert request.get_header("Authorization") == "Bearer not-a-key"
        return io.BytesIO(
            b'{"results": [{"sentiment_score": 0.5, "tokens_count": 3, "embedding": [1.0]}]}'
        )

    # Dummy API key, not a real credential.
    monkeypatch.setenv(API_KEY_ENV_VAR, "not-a-key")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert HttpModelClient("https://model.example/annotate")(["hello"]) == [
        Annotation(0.5, 3, [1.0])
    ]

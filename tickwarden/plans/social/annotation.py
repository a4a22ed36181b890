"""Incremental language model annotation (sentiment, token counts, embeddings) with a token budget and rate limit."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import first_failed_check, mapped, sql_columns
from tickwarden.operators.joins import bloom_prefilter, null_safe_join
from tickwarden.operators.ordered import OrderedFrame, running_sum
from tickwarden.operators.selection import latest_per_key
from tickwarden.plans.social.hosted_model import (
    HTTP_OK,
    HttpModelClient,
    Model,
    RecordedModel,
    ServiceModel,
)
from tickwarden.plans.social.labels import LONG_LABELS, label_from_score
from tickwarden.plans.social.redaction import redact_posts
from tickwarden.plans.social.selection import DEFAULT_BATCH_SIZE
from tickwarden.sinks.layout import PartitionLayout, by_month
from tickwarden.sinks.merge import replace_rows
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import MODEL_REPLIES, SOCIAL_POSTS
from tickwarden.workspace import materialize, new_scratch_path

REQUESTS_PER_MINUTE = 3000.0
ATTEMPTS_LAYOUT = PartitionLayout("run", "string(run_no)", ("text_hash",))
ANNOTATIONS_LAYOUT = by_month("event_time", "event_time")
# The hash is larger than a typical compressed post, so it is computed on demand instead of kept as a column.
TEXT_HASH = "sha2(clean_text, 256)"
DIGEST = "unhex(text_hash) AS digest"
DIGEST_JOIN_CONDITION = f"unhex({TEXT_HASH}) = digest"


def annotate_posts(
    posts: DataFrame,
    target: str,
    model: Model,
    budget: float,
    requests_per_minute: float = REQUESTS_PER_MINUTE,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_attempts: int = 3,
) -> DataFrame:
    """Annotate redacted texts with `model`, spending at most `budget` tokens in this run; return all annotations.

    Texts are deduplicated across posts and prioritized by highest engagement, then lowest cost. Each is retried
    until it succeeds or reaches `max_attempts`; retries do not count against the budget. Every attempt is logged
    to `target/tries` with its latency and error, so a later or restarted run never resends a finished text.
    A post's status in `target/annotations` is `scored`, `failed`, `empty`, or `pending` (left for a later run).
    """
    attempts = Table(posts.sparkSession, f"{target}/tries", ATTEMPTS_LAYOUT)
    annotations = Table(posts.sparkSession, f"{target}/annotations", ANNOTATIONS_LAYOUT)
    run_no = annotations.version + 1
    redacted = redact_posts(
        posts.select("post_id", "event_time", "engagement", "author", "text").distinct()
    )
    redacted = materialize(
        redacted.select(
            "post_id", "event_time", "engagement", "clean_text", "tokens_count"
        )
    )
    is_finished = F.expr(f"error IS NULL OR attempt >= {max_attempts}")
    finished_in_prior_run = is_finished & (F.col("run_no") < run_no)

    pending = redacted.filter("clean_text != ''")
    if attempts.exists:
        pending = pending.join(
            attempts.read().filter(finished_in_prior_run).selectExpr(DIGEST),
            F.expr(DIGEST_JOIN_CONDITION),
            "left_anti",
        )
    queue = OrderedFrame.of(
        _distinct_texts(pending), [], [F.desc("engagement"), "cost", "post_id"]
    )
    within_budget = queue.running(
        spent=running_sum("cost"), place=running_sum("1L")
    ).rows.filter(F.col("spent") <= budget)

    to_send = within_budget.selectExpr("clean_text", "place", "1 AS attempt")
    if attempts.exists:
        history = attempts.read().filter(~finished_in_prior_run).groupBy(F.expr(DIGEST))
        history = history.agg(
            F.max("attempt").alias("last"), F.bool_or(is_finished).alias("done")
        )
        to_send = within_budget.join(
            history, F.expr(DIGEST_JOIN_CONDITION), "left"
        ).filter("done IS NOT TRUE")
        to_send = to_send.selectExpr(
            "clean_text", "place", "nvl(last, 0) + 1 AS attempt"
        )
    for _ in range(max_attempts):
        batches = materialize(_batches(to_send, batch_size))
        attempts.append(
            _attempt_annotation(batches, model, requests_per_minute).withColumn(
                "run_no", F.lit(run_no)
            )
        )
        to_send = _build_retries(
            batches, attempts.read().filter(~is_finished & (F.col("run_no") == run_no))
        )

    updates = _join_annotations(
        redacted, _final_attempts(attempts.read(), max_attempts)
    )
    if annotations.exists:
        replace_rows(
            annotations,
            annotations.read().join(redacted, "post_id", "left_semi"),
            updates,
        )
    else:
        annotations.append(updates)
    return annotations.read()


def _distinct_texts(redacted: DataFrame) -> DataFrame:
    by_text = redacted.groupBy("clean_text", F.col("tokens_count").alias("cost"))
    return by_text.agg(
        *sql_columns("max(nvl(engagement, 0)) AS engagement", "min(post_id) AS post_id")
    )


def _batches(texts: DataFrame, batch_size: int) -> DataFrame:
    batches = texts.groupBy(
        "attempt", F.expr(f"(place - 1) div {batch_size} AS batch_no")
    )
    return batches.agg(F.expr("collect_list(struct(clean_text, place)) AS batch"))


def _explode_batches(batches: DataFrame) -> DataFrame:
    return batches.selectExpr("attempt", "inline(batch)").withColumn(
        "text_hash", F.expr(TEXT_HASH)
    )


def _attempt_annotation(
    batches: DataFrame, model: Model, requests_per_minute: float
) -> DataFrame:
    """Send each text in `batches` once and validate the responses, setting `error` on failed attempts."""
    requests = batches.selectExpr("attempt", "batch_no", "batch.clean_text AS texts")
    # Model calls are billed, so materialize the responses before a downstream failure can trigger recomputation.
    responses = materialize(model.answer(requests, requests_per_minute))
    checks = {
        "no answer": F.expr("http_status IS NOT NULL"),
        "request failed": F.col("http_status") == HTTP_OK,
        "score is not from -1 to 1": F.expr("sentiment_score BETWEEN -1 AND 1"),
        "token count is missing or negative": F.expr("tokens_count >= 0"),
    }
    request_keys, response_keys = (
        df.selectExpr(DIGEST, "attempt")
        for df in (_explode_batches(batches), responses)
    )
    unanswered = request_keys.join(response_keys, ["digest", "attempt"], "left_anti")
    unanswered = unanswered.selectExpr("lower(hex(digest)) AS text_hash", "attempt")
    return unanswered.unionByName(responses, allowMissingColumns=True).withColumn(
        "error", first_failed_check(checks)
    )


def _build_retries(batches: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the texts in `batches` whose attempt is in `failures`, with the attempt number incremented."""
    join_keys = ["text_hash", "attempt"]
    failed = bloom_prefilter(_explode_batches(batches), failures, join_keys).join(
        failures, join_keys, "left_semi"
    )
    return failed.selectExpr("clean_text", "place", "attempt + 1 AS attempt")


def _final_attempts(attempts: DataFrame, max_attempts: int) -> DataFrame:
    """Return the last attempt of each finished text.

    A success is never retried, so only attempts at or above the limit need deduplication.
    """
    succeeded = attempts.filter(f"error IS NULL AND attempt < {max_attempts}")
    return succeeded.unionByName(
        latest_per_key(
            attempts.filter(f"attempt >= {max_attempts}"), ["text_hash"], ["attempt"]
        )
    )


def _join_annotations(redacted: DataFrame, final_attempts: DataFrame) -> DataFrame:
    posts = redacted.selectExpr(
        "post_id",
        "event_time",
        f"unhex({TEXT_HASH}) AS digest",
        "clean_text = '' AS is_empty",
    )
    score = "if(error IS NULL, sentiment_score, NULL)"
    return null_safe_join(
        posts, final_attempts.selectExpr("*", DIGEST), ["digest"]
    ).select(
        "post_id",
        "event_time",
        F.expr(
            "if(is_empty, 'empty', nvl2(attempt, nvl2(error, 'failed', 'scored'), 'pending')) AS status"
        ),
        "run_no",
        F.expr("nvl(attempt, 0) AS attempts"),
        F.expr(f"{score} AS sentiment_score"),
        mapped(label_from_score(score), LONG_LABELS).alias("sentiment_label"),
        F.expr("if(error IS NULL, tokens_count, NULL) AS tokens_count"),
        F.expr("coalesce(if(error IS NULL, embedding, NULL), array()) AS embedding"),
    )


def build_annotations(
    spark: SparkSession,
    data_dir: str,
    target: str,
    budget: float,
    endpoint: str | None = None,
    requests_per_minute: float = REQUESTS_PER_MINUTE,
) -> DataFrame:
    """Annotate posts pending under `target` within `budget` tokens, using `endpoint` or else recorded responses."""
    model = (
        ServiceModel(HttpModelClient(endpoint))
        if endpoint
        else RecordedModel(MODEL_REPLIES.read(spark, data_dir))
    )
    return annotate_posts(
        SOCIAL_POSTS.read(spark, data_dir), target, model, budget, requests_per_minute
    )


def score_posts_hosted_model(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    target: str | None = None,
    budget: float = math.inf,
) -> DataFrame:
    """Annotate all posts with a hosted `model`, or replay recorded responses if no model is given."""
    model = model or RecordedModel(MODEL_REPLIES.read(spark, data_dir))
    return annotate_posts(
        SOCIAL_POSTS.read(spark, data_dir),
        target or new_scratch_path(spark, "annotations"),
        model,
        budget,
    )


def annotate_posts_within_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate posts in two runs: the first is capped at half the total token cost, and the second covers the rest."""
    texts = (
        redact_posts(SOCIAL_POSTS.read(spark, data_dir))
        .select("clean_text", "tokens_count")
        .distinct()
    )
    total_cost = texts.agg(F.sum("tokens_count")).first()[0] or 0
    target = new_scratch_path(spark, "annotations")
    build_annotations(spark, data_dir, target, budget=total_cost / 2)
    return build_annotations(spark, data_dir, target, budget=total_cost).drop(
        "event_time"
    )

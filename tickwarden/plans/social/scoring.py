"""Redact crawled posts, score their sentiment in batches and write them to the month-partitioned buzz table."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import mapped, null_to_empty
from tickwarden.plans.social.labels import LONG_LABELS, label_from_score
from tickwarden.plans.social.lexicon import lexicon_scorer
from tickwarden.plans.social.redaction import redact_posts
from tickwarden.plans.social.selection import DEFAULT_BATCH_SIZE, batch_posts
from tickwarden.sinks.layout import by_month
from tickwarden.sinks.merge import filter_new_rows
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.feeds import SOCIAL_POSTS, Source
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once, run_stream

# Takes the redacted texts of one batch and returns a score from -1 to 1 for each. Runs on executors.
Scorer = Callable[[Sequence[str]], Sequence[float]]

BUZZ_LAYOUT = by_month("event_time", "token_symbol", "event_time")


def score_posts(
    posts: DataFrame,
    scorer: Scorer = lexicon_scorer,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Redact and score already deduplicated posts, batched by token and minute with one `scorer` call per batch."""

    def score_texts(texts: list[str]) -> list[float]:
        scores = [float(score) for score in scorer(texts)]
        if len(scores) != len(texts) or not all(-1 <= score <= 1 for score in scores):
            raise ValueError("a scorer must return one score from -1 to 1 per text")
        return scores

    def score_batches(batches: pa.Array) -> pa.Array:
        return pa.array(map(score_texts, batches.to_pylist()), pa.list_(pa.float64()))

    redacted_posts = redact_posts(posts).select(
        "post_id",
        "event_time",
        "token_symbol",
        "source",
        null_to_empty("language"),
        "clean_text",
        "tokens_count",
    )
    scored_posts = (
        batch_posts(redacted_posts, batch_size)
        .withColumn(
            "sentiment_score",
            F.arrow_udf(score_batches, "array<double>")("batch.clean_text"),
        )
        .select("token_symbol", F.inline(F.arrays_zip("batch", "sentiment_score")))
        .select("token_symbol", "batch.*", "sentiment_score")
    )
    label = mapped(label_from_score(), LONG_LABELS).alias("sentiment_label")
    return scored_posts.select(*redacted_posts.columns, "sentiment_score", label)


def stream_post_scoring(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    scorer: Scorer = lexicon_scorer,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Append scored posts to `target/buzz` and return the table. Duplicates are dropped before scoring."""
    buzz_table = Table(spark, f"{target}/buzz", BUZZ_LAYOUT)

    def process_batch(posts: DataFrame, batch: Batch) -> None:
        buzz_table.append(
            score_posts(
                filter_new_rows(buzz_table, posts, SOCIAL_POSTS.identity),
                scorer,
                batch_size,
            ),
            batch,
        )

    posts = SOCIAL_POSTS.stream(spark, source).drop(
        "sentiment_score", "sentiment_label", "embedding"
    )
    run_stream(posts, process_batch, checkpoint, pace)
    return buzz_table.read()


def score_social_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact all posts and score them with the built-in sentiment lexicon."""
    return run_once(stream_post_scoring, spark, SOCIAL_POSTS.location(data_dir))

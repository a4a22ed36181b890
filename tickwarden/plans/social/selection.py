"""Reduce scoring cost by batching, prioritizing and sampling posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.text import count_tokens
from tickwarden.functions.times import MINUTE, window_start
from tickwarden.functions.values import null_to_empty
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.ordered import OrderedFrame
from tickwarden.operators.selection import top_n_per_key
from tickwarden.sources.feeds import SOCIAL_POSTS

TOKEN_MINUTE_KEYS = ("token_symbol", "window_start")
DEFAULT_BATCH_SIZE = 500


def batch_posts(posts: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Group deduplicated posts by token and minute into time-ordered `batch` arrays of at most `batch_size`.

    Posts are numbered before aggregation, so a burst of posts is never collected into a single group.
    """
    order_cols = ["event_time", "post_id"]
    windowed_posts = posts.fillna("", ["token_symbol"]).select(
        "*", window_start("event_time", MINUTE)
    )
    numbered_posts = (
        OrderedFrame.of(windowed_posts, TOKEN_MINUTE_KEYS, order_cols)
        .numbered("post_no")
        .rows
    )
    post_struct = F.struct(
        *order_cols, *posts.drop("token_symbol", *order_cols).columns
    )
    batches = numbered_posts.groupBy(
        *TOKEN_MINUTE_KEYS, F.expr(f"(post_no - 1) div {batch_size} AS batch_no")
    )
    return batches.agg(F.sort_array(F.collect_list(post_struct)).alias("batch"))


def scoring_requests(
    posts: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the bulk requests needed to score all non-empty posts, with their post and character counts."""
    text_lengths = posts.filter("text != ''").selectExpr(
        "post_id", "token_symbol", "event_time", "length(text) AS chars"
    )
    return batch_posts(text_lengths.distinct(), batch_size).selectExpr(
        *TOKEN_MINUTE_KEYS,
        "batch_no",
        "bigint(size(batch)) AS posts",
        "aggregate(batch.chars, 0L, (sum, chars) -> sum + chars) AS text_chars",
        "batch.post_id AS post_ids",
    )


def priority_posts(posts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top posts by engagement per token and minute. Ties go to shorter posts, which cost less to score."""
    post_metrics = posts.select(
        "post_id",
        null_to_empty("token_symbol"),
        window_start("event_time", MINUTE),
        F.expr("nvl(engagement, 0) AS engagement"),
        count_tokens("text").alias("tokens_count"),
    )
    candidates = post_metrics.filter("tokens_count > 0").distinct()
    top_posts = top_n_per_key(
        candidates,
        TOKEN_MINUTE_KEYS,
        [F.desc("engagement"), "tokens_count", "post_id"],
        top_n,
        "priority",
    )
    candidate_counts = candidates.groupBy(*TOKEN_MINUTE_KEYS).agg(
        F.count("*").alias("candidates")
    )
    return top_posts.join(candidate_counts, list(TOKEN_MINUTE_KEYS)).select(
        "post_id",
        *TOKEN_MINUTE_KEYS,
        "priority",
        "engagement",
        "tokens_count",
        "candidates",
    )


def stratified_sample(
    posts: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly one in `downsample_factor` of each token's posts, rounded up, and add a sampling `weight`.

    Posts are selected by a hash of the post id, so the sample is deterministic.
    """
    distinct_posts = posts.select(
        "post_id", null_to_empty("token_symbol"), "source", "event_time"
    ).distinct()
    strata = (
        distinct_posts.groupBy("token_symbol")
        .count()
        .selectExpr(
            "*", f"(count + {downsample_factor - 1}) div {downsample_factor} AS quota"
        )
    )
    hash_ordered = OrderedFrame.of(
        distinct_posts,
        ["token_symbol"],
        [F.xxhash64("post_id", F.lit(seed)), "post_id"],
    )
    sampled_posts = null_safe_join(
        hash_ordered.numbered("draw_no").rows, strata, ["token_symbol"]
    ).filter("draw_no <= quota")
    return sampled_posts.selectExpr(*distinct_posts.columns, "count / quota AS weight")


def batch_posts_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bulk scoring requests of at most 500 posts each, grouped by token and minute."""
    return scoring_requests(SOCIAL_POSTS.read(spark, data_dir))


def prioritize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-priority posts to score per token and minute."""
    return priority_posts(SOCIAL_POSTS.read(spark, data_dir))


def sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 10% sample of each token's posts."""
    return stratified_sample(SOCIAL_POSTS.read(spark, data_dir))

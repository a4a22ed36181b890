"""Post volume per token, negative sentiment spikes, and the correlation of sentiment with price returns."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden.functions.times import MINUTE, to_micros, window_start
from tickwarden.functions.values import sql_columns
from tickwarden.plans.ingest.social_sentiment import parse_scored_posts
from tickwarden.plans.market.trades import TOKEN_SYMBOL_EXPR, taker_trades
from tickwarden.plans.social.labels import harmonize_labels
from tickwarden.sources.feeds import RAW_MESSAGES, SOCIAL_POSTS, TRADES, Source
from tickwarden.sources.messages import read_message_stream
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once
from tickwarden.streaming.views import WindowedView

DEFAULT_WIDTH = 30 * MINUTE


def buzz_view(width: timedelta = DEFAULT_WIDTH) -> WindowedView:
    """Build a view of the scored social topic: post and source counts, buzz and mean scores per token, label and window."""
    keys = ["token_symbol", "sentiment_label"]

    def aggregate_volume(posts: DataFrame) -> DataFrame:
        return posts.groupBy(*keys, window_start("event_time", width)).agg(
            *sql_columns(
                "count(*) AS posts",
                "count(DISTINCT source) AS sources",
                "sum(buzz) AS total_buzz",
                "avg(double(sentiment_score)) AS mean_score",
                """sum(double(sentiment_score) * buzz) FILTER (WHERE buzz > 0)
                   / sum(buzz) FILTER (WHERE buzz > 0) AS weighted_score""",
            )
        )

    return WindowedView(
        select=lambda messages: parse_scored_posts(messages).drop("text", "label_code"),
        identity=RAW_MESSAGES.identity,
        summarize=aggregate_volume,
        keys=keys,
        block=width,
    )


def negative_spikes_view(
    min_increase_pct: float = 200.0, width: timedelta = DEFAULT_WIDTH
) -> WindowedView:
    """Build a view of the windows in which a token's negative post count rises by more than `min_increase_pct`.

    The previous window must contain at least one negative post.
    """

    def select_negative_posts(posts: DataFrame) -> DataFrame:
        negative = harmonize_labels(posts).filter(
            "label = 'NEG' AND token_symbol != ''"
        )
        return negative.select("post_id", "token_symbol", "event_time")

    def detect_spikes(posts: DataFrame) -> DataFrame:
        windows = posts.groupBy("token_symbol", window_start("event_time", width))
        counts = windows.agg(F.count("*").alias("negative_posts"))
        by_time = Window.partitionBy("token_symbol").orderBy(
            F.unix_micros("window_start")
        )
        previous_window = by_time.rangeBetween(-to_micros(width), -1)
        with_previous = counts.withColumn(
            "previous_posts", F.sum("negative_posts").over(previous_window)
        )
        increase_pct = F.expr(
            "100 * (negative_posts - previous_posts) / previous_posts"
        )
        return with_previous.withColumn("increase_pct", increase_pct).filter(
            F.col("increase_pct") > min_increase_pct
        )

    return WindowedView(
        select=select_negative_posts,
        identity=SOCIAL_POSTS.identity,
        summarize=detect_spikes,
        keys=["token_symbol"],
        block=width,
        blocks_back=1,
    )


def stream_buzz_volume(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    width: timedelta = DEFAULT_WIDTH,
) -> DataFrame:
    """Incrementally update `buzz_view` under `target` and return its contents."""
    return buzz_view(width).run(
        read_message_stream(spark, source), target, checkpoint, pace
    )


def stream_negative_spikes(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    **limits,
) -> DataFrame:
    """Incrementally update `negative_spikes_view(**limits)` under `target` and return its contents."""
    return negative_spikes_view(**limits).run(
        SOCIAL_POSTS.stream(spark, source), target, checkpoint, pace
    )


def sentiment_vs_returns(
    posts: DataFrame, trades: DataFrame, lags: Sequence[int] = (0, 1)
) -> DataFrame:
    """Compute the Pearson correlation of daily sentiment with the return `lag_days` later, per symbol and lag."""
    day = F.expr("unix_date(to_date(event_time)) AS day")
    last_price = F.expr("max_by(price, struct(event_time, event_id)) AS close")
    closes = taker_trades(trades).groupBy("symbol", day).agg(last_price)
    previous_day = Window.partitionBy("symbol").orderBy("day").rangeBetween(-1, -1)
    returns = (
        closes.withColumn(
            "price_return", F.col("close") / F.max("close").over(previous_day) - 1
        )
        .withColumn("lag_days", F.explode(F.lit(list(lags))))
        .selectExpr(
            "symbol",
            "lag_days",
            "price_return",
            f"{TOKEN_SYMBOL_EXPR} AS token_symbol",
            "day - lag_days AS day",
        )
    )
    scored = posts.filter("sentiment_score BETWEEN -1 AND 1").select(
        "post_id", "token_symbol", day, "sentiment_score"
    )
    daily_sentiment = (
        scored.distinct()
        .groupBy("token_symbol", "day")
        .agg(F.avg("sentiment_score").alias("sentiment"))
    )
    pairs = returns.join(daily_sentiment, ["token_symbol", "day"], "left").selectExpr(
        "symbol",
        "lag_days",
        "nvl2(price_return, sentiment, NULL) AS x",
        "nvl2(sentiment, price_return, NULL) AS y",
    )
    return pairs.groupBy("symbol", "lag_days").agg(
        *sql_columns(
            "count(x) AS paired_days",
            """CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y)
                    THEN try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) END AS correlation""",
        )
    )


def buzz_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buzz per token, sentiment label and 30-minute window."""
    return run_once(stream_buzz_volume, spark, RAW_MESSAGES.location(data_dir))


def negative_buzz_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 30-minute windows in which a token's negative post count more than triples from the previous window."""
    return run_once(stream_negative_spikes, spark, SOCIAL_POSTS.location(data_dir))


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each symbol's daily sentiment with its same-day and next-day returns."""
    return sentiment_vs_returns(
        SOCIAL_POSTS.read(spark, data_dir), TRADES.read(spark, data_dir)
    )

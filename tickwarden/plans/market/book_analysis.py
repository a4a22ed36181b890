"""Depth, spread and slippage metrics computed from the order book feed."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden.functions.times import MINUTE, SECOND, interval_sql, window_start
from tickwarden.functions.values import sql_columns
from tickwarden.operators.changes import keep_changes
from tickwarden.operators.ordered import running_max
from tickwarden.operators.selection import latest_per_key
from tickwarden.operators.temporal import asof_join
from tickwarden.plans.market.book_replay import (
    LEVEL_SORT_KEY,
    DEFAULT_DEPTH,
    UPDATE_SORT_KEY,
    closing_quotes,
    level_changes,
    quotes_after_updates,
    snapshots_and_deltas,
)
from tickwarden.plans.market.trades import taker_trades
from tickwarden.sources.feeds import BOOK_UPDATES, TRADES

MID_PRICE = "((best_bid + best_ask) / 2)"


def snapshot_depth(updates: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Return the top `depth` levels per side of each full snapshot, one row per level, with cumulative quantity."""
    # Deduplication partitions by update_id. Later steps reuse that partitioning, so exploded levels are never shuffled.
    snapshots = snapshots_and_deltas(
        updates.filter("update_type = 'snapshot'")
    ).dropDuplicates(["update_id"])
    level_window = Window.partitionBy("update_id", "side").orderBy("sort_key")
    return (
        level_changes(snapshots)
        .groupBy(
            "update_id",
            "side",
            "symbol",
            "event_time",
            "price",
            F.expr(LEVEL_SORT_KEY).alias("sort_key"),
        )
        .agg(F.max_by("qty", "list_no").alias("qty"))
        .filter("qty > 0")
        .withColumns(
            {
                "level_no": F.row_number().over(level_window),
                "cumulative_qty": F.sum("qty").over(level_window),
            }
        )
        .filter(F.col("level_no") <= depth)
        .select(
            "update_id",
            "side",
            "level_no",
            "symbol",
            "event_time",
            "price",
            "qty",
            "cumulative_qty",
        )
    )


def notable_book_states(
    updates: DataFrame, threshold: float = 0.25, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return book states with a new best price or a relative volume change above `threshold` since the last one emitted."""

    def has_changed(last_emitted: tuple, current: tuple) -> bool:
        return (
            last_emitted[:2] != current[:2]
            or abs(current[2] - last_emitted[2]) > threshold * last_emitted[2]
        )

    quotes = quotes_after_updates(updates, depth)
    tracked_columns = ["best_bid", "best_ask", "volume"]
    quotes = replace(
        quotes,
        sliced=quotes.sliced.withColumn("volume", F.expr("bid_volume + ask_volume")),
    )
    return keep_changes(quotes, tracked_columns, has_changed).select(
        "update_id", "symbol", "event_time", *tracked_columns
    )


def sampled_books(
    updates: DataFrame,
    interval: timedelta = 5 * SECOND,
    max_age: timedelta = 30 * SECOND,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Resample each book's quotes at a fixed `interval`, forward-filling while the last update is under `max_age` old."""
    step_sql = interval_sql(interval)
    max_age_sql = interval_sql(max_age)
    next_sample_time = window_start(
        f"event_time + {step_sql} - INTERVAL 1 MICROSECOND", interval
    )
    candidates = (
        closing_quotes(updates, next_sample_time, depth)
        .selectExpr(
            "*",
            f"explode(sequence(period, period + {max_age_sql}, {step_sql})) AS sample_time",
        )
        .filter(f"sample_time < event_time + {max_age_sql}")
    )
    return latest_per_key(candidates, ["symbol", "sample_time"], ["period"]).selectExpr(
        "symbol",
        "sample_time",
        "update_id AS last_update_id",
        "best_bid",
        "best_ask",
        "best_ask - best_bid AS spread",
        "bid_volume",
        "ask_volume",
    )


def slippage(
    trades: DataFrame, updates: DataFrame, max_age: timedelta = MINUTE
) -> DataFrame:
    """Compute each trade's slippage from the prevailing mid price in basis points; positive is worse for the taker."""
    quotes = quotes_after_updates(updates, depth=1).rows.drop(
        "bid_volume", "ask_volume"
    )
    trades_with_quotes = asof_join(
        taker_trades(trades).distinct(),
        quotes,
        ["symbol"],
        at="event_time",
        order=["event_time", "update_id"],
        name="book",
        within=max_age,
    )
    return trades_with_quotes.selectExpr(
        "event_id",
        "symbol",
        "event_time",
        "price",
        "book.update_id AS book_update_id",
        "book.best_bid AS best_bid",
        "book.best_ask AS best_ask",
        f"if(side = 'BUY', 1e4, -1e4) * (price - {MID_PRICE}) / {MID_PRICE} AS slippage_bps",
    )


def crossed_periods(updates: DataFrame) -> DataFrame:
    """Find the periods in which a book's best bid was at or above its best ask; `ended_at` is null if ongoing.

    Such orders would have matched, so a crossed book means that the feed dropped or corrupted an update.
    """
    is_crossed = "nvl(best_bid >= best_ask, false)"
    # Gaps and islands: a crossed period and the uncrossed state that ends it share the same previous uncrossed state.
    quotes = (
        quotes_after_updates(updates, depth=1)
        .before(last_sound=running_max(f"if({is_crossed}, NULL, {UPDATE_SORT_KEY})"))
        .rows
    )
    periods = quotes.groupBy("symbol", "last_sound.update_id").agg(
        *sql_columns(
            f"min_by(update_id, {UPDATE_SORT_KEY}) AS first_update_id",
            "min(event_time) AS started_at",
            f"max(event_time) FILTER (WHERE NOT {is_crossed}) AS ended_at",
            f"count_if({is_crossed}) AS updates",
            f"max(1e4 * (best_bid - best_ask) / {MID_PRICE}) AS max_overlap_bps",
        )
    )
    return periods.filter("updates > 0").drop("update_id")


def book_top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten levels per side of every snapshot, with cumulative depth."""
    return snapshot_depth(BOOK_UPDATES.read(spark, data_dir))


def book_changes_beyond_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book states with a new best price or a volume change of more than 25%."""
    return notable_book_states(BOOK_UPDATES.read(spark, data_dir))


def sample_book_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the spread and depth of each active book every five seconds."""
    return sampled_books(BOOK_UPDATES.read(spark, data_dir))


def trade_price_vs_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's slippage against the order book as of the trade time."""
    return slippage(TRADES.read(spark, data_dir), BOOK_UPDATES.read(spark, data_dir))


def crossed_book_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which the feed showed a crossed or locked order book."""
    return crossed_periods(BOOK_UPDATES.read(spark, data_dir))

"""Streaming jobs that build compact tables from the raw order book feed, which is too large to query directly."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import window_start
from tickwarden.functions.values import sql_columns
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.ordered import OrderedFrame
from tickwarden.operators.selection import latest_per_key
from tickwarden.plans.market.book_replay import (
    LEVEL_SORT_KEY,
    DEFAULT_DEPTH,
    UPDATE_SORT_KEY,
    level_changes,
    snapshots_and_deltas,
)
from tickwarden.plans.market.book_stream import BookStream
from tickwarden.sinks.layout import (
    by_day,
    partition_by_hash,
    partition_by_month_and_day,
)
from tickwarden.sinks.merge import merge_and_overwrite_partitions
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.feeds import BOOK_UPDATES, Source
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once, run_stream
from tickwarden.streaming.views import WindowedView

DEFAULT_WIDTH = timedelta(milliseconds=100)
TOP_OF_BOOK_LAYOUT = partition_by_month_and_day(
    "window_start", "symbol", "window_start"
)
BOOK_LAYOUT = partition_by_hash("symbol", "symbol", "side", "price")


def net_deltas_view(width: timedelta = DEFAULT_WIDTH) -> WindowedView:
    """Build a view of the latest quantity set by deltas per price level and window; 0 marks a removal."""

    def aggregate_net_changes(deltas: DataFrame) -> DataFrame:
        grouped_levels = level_changes(deltas).groupBy(
            "symbol", window_start("event_time", width), "side", "price"
        )
        return grouped_levels.agg(
            *sql_columns(
                "max_by(qty, struct(event_time, update_id, list_no)) AS qty",
                "count(*) AS changes",
            )
        )

    return WindowedView(
        select=lambda updates: snapshots_and_deltas(
            updates.filter("update_type = 'delta'")
        ),
        identity=BOOK_UPDATES.identity,
        summarize=aggregate_net_changes,
        keys=["symbol"],
        block=width,
        partitioning=by_day,
    )


def _book_entries(updates: DataFrame) -> DataFrame:
    """Return level changes, plus a reset marker (a row with a null `side`) for each snapshot."""
    book_updates = snapshots_and_deltas(updates)
    reset_markers = book_updates.filter("is_snapshot").select(
        "symbol", "event_time", "update_id"
    )
    return level_changes(book_updates.drop("is_snapshot")).unionByName(
        reset_markers, allowMissingColumns=True
    )


def _compact_book_entries(entries: DataFrame) -> DataFrame:
    """Keep each symbol's latest reset marker and the latest change to each level since that reset.

    Removals are kept as tombstones so that an older, late-arriving update cannot restore a deleted level.
    """
    latest_entries = latest_per_key(
        entries, ["symbol", "side", "price"], ["event_time", "update_id", "list_no"]
    )
    latest_resets = (
        entries.filter("side IS NULL")
        .groupBy("symbol")
        .agg(F.expr(f"max({UPDATE_SORT_KEY}) AS cleared_at"))
    )
    return (
        null_safe_join(latest_entries, latest_resets, ["symbol"])
        .filter(f"({UPDATE_SORT_KEY} < cleared_at) IS NOT TRUE")
        .drop("cleared_at")
    )


def current_book(spark: SparkSession, target: str) -> DataFrame:
    """Read the full-depth books that `stream_current_book` maintains under `target`, with levels ranked best first."""
    levels = Table(spark, f"{target}/book", BOOK_LAYOUT).read().filter("qty > 0")
    ranked_levels = (
        OrderedFrame.of(levels, ["symbol", "side"], [F.expr(LEVEL_SORT_KEY)])
        .numbered("level_no")
        .rows
    )
    return ranked_levels.selectExpr(
        "symbol", "side", "int(level_no)", "price", "qty", "event_time AS updated_at"
    )


def stream_top_of_book(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    width: timedelta = DEFAULT_WIDTH,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Keep the hot `target/top_of_book` and the cold `target/archive` current, and return the former.

    It has the best levels of each book at the end of every window in which that was updated.
    """

    def select_top_of_book(closing_books: DataFrame) -> DataFrame:
        update_type_sql = "if(snapshots > 0, 'snapshot', 'delta') AS update_type"
        return closing_books.selectExpr(
            "symbol", "window_start", "bids", "asks", update_type_sql, "updates"
        )

    hot_table = Table(spark, f"{target}/top_of_book", TOP_OF_BOOK_LAYOUT)
    book_stream = BookStream(spark, target, hot_table, select_top_of_book, width, depth)
    run_stream(BOOK_UPDATES.stream(spark, source), book_stream.absorb, checkpoint, pace)
    return hot_table.read()


def stream_net_deltas(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    width: timedelta = DEFAULT_WIDTH,
) -> DataFrame:
    """Incrementally maintain `net_deltas_view` under `target`, and return its rows."""
    return net_deltas_view(width).run(
        BOOK_UPDATES.stream(spark, source), target, checkpoint, pace
    )


def stream_current_book(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Merge each micro-batch into the order books stored in `target/book`, and return the final books."""
    book_table = Table(spark, f"{target}/book", BOOK_LAYOUT)

    def merge_batch(updates: DataFrame, batch: Batch) -> None:
        merge_and_overwrite_partitions(
            book_table, _book_entries(updates), _compact_book_entries, batch
        )

    run_stream(BOOK_UPDATES.stream(spark, source), merge_batch, checkpoint, pace)
    return current_book(spark, target)


def compress_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample order books to their top 10 levels per 100 ms window, and archive the raw feed."""
    return run_once(stream_top_of_book, spark, BOOK_UPDATES.location(data_dir))


def book_deltas_100ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net change to each price level per 100 ms window."""
    return run_once(stream_net_deltas, spark, BOOK_UPDATES.location(data_dir))


def rebuild_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current full-depth order book for every symbol."""
    return run_once(stream_current_book, spark, BOOK_UPDATES.location(data_dir))

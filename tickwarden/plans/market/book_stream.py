"""Incrementally maintain results derived from the order book state at the end of each window.

Deduplicated updates are written to a cold archive, and a full snapshot of each symbol's book is saved every
few minutes. A micro-batch replays a symbol only from the last snapshot saved before its earliest new update,
however late that update arrives and whether or not the feed ever sends snapshots of its own.
"""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import MINUTE, get_time_bounds, window_start
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.selection import latest_per_key
from tickwarden.plans.market.book_replay import closing_levels
from tickwarden.sinks.layout import by_day, by_month
from tickwarden.sinks.merge import insert_new, replace_rows, read_matching_keys
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.feeds import BOOK_UPDATES
from tickwarden.workspace import materialize, run_concurrently

SNAPSHOT_INTERVAL = 5 * MINUTE


class BookStream:
    """Maintains `archive` and `saved_books` under `target`, and `results` as `summarize` applied to all closing books.

    A closing book has `symbol`, `window_start`, the window's last `update_id`, its `updates` and `snapshots`
    counts, and the top `depth` `bids` and `asks`. A result may also depend on the previous closing book.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        results: Table,
        summarize: Callable[[DataFrame], DataFrame],
        width: timedelta,
        depth: int,
    ):
        self._archive = Table(
            spark, f"{target}/archive", by_day("event_time", "symbol", "event_time")
        )
        self._saved = Table(
            spark, f"{target}/saved_books", by_month("event_time", "event_time")
        )
        self._results = results
        self._summarize = summarize
        self._window = window_start("event_time", width)
        self._stretch = window_start(
            "event_time", math.ceil(SNAPSHOT_INTERVAL / width) * width
        )
        self._depth = depth

    def absorb(self, updates: DataFrame, batch: Batch) -> None:
        """Process one micro-batch of updates idempotently, tolerating duplicate rows and replayed batches."""
        insert_new(self._archive, updates, BOOK_UPDATES.identity, batch)
        if not (self._results.exists and self._saved.exists):
            snapshots, results = self._replay(self._archive.read())
            writes = [
                lambda: self._saved.append(snapshots, batch),
                lambda: self._results.append(results, batch),
            ]
            run_concurrently(updates.sparkSession, writes)
        elif not self._results.holds(batch):
            self._refresh(self._archive.added_by(batch), batch)

    def _refresh(self, new_updates: DataFrame, batch: Batch) -> None:
        replay_starts = materialize(
            new_updates.groupBy("symbol").agg(F.min(self._stretch).alias("_start"))
        )
        if replay_starts.isEmpty():
            self._results.append(self._results.read([]), batch)
            return
        min_start, _ = get_time_bounds(replay_starts, "_start")

        def filter_to_replay_range(df: DataFrame, time_column: str) -> DataFrame:
            return (
                null_safe_join(df, replay_starts, ["symbol"], "inner")
                .filter(f"{time_column} >= _start")
                .drop("_start")
            )

        prior_snapshots = null_safe_join(
            self._saved.read(), replay_starts, ["symbol"], "inner"
        ).filter("event_time < _start")
        latest_snapshot_keys = materialize(
            prior_snapshots.groupBy("symbol").agg(
                F.max("event_time").alias("event_time")
            )
        )
        base_snapshots = read_matching_keys(
            self._saved, latest_snapshot_keys, ["symbol", "event_time"]
        )
        replay_updates = filter_to_replay_range(
            self._archive.read_between(min_start), "event_time"
        ).select(*base_snapshots.columns)

        snapshots, results = self._replay(base_snapshots.union(replay_updates))
        for table, df in ((self._saved, snapshots), (self._results, results)):
            time_column = table.layout.time
            replace_rows(
                table,
                filter_to_replay_range(table.read_between(min_start), time_column),
                filter_to_replay_range(df, time_column),
                batch,
            )

    def _replay(self, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the snapshots to save and the results. Each snapshot takes the ID and time of its period's last update."""
        closing_books = materialize(
            closing_levels(updates, self._window, self._depth, self._stretch)
        )
        snapshots = latest_per_key(
            closing_books.withColumn("stretch", self._stretch),
            ["symbol", "stretch"],
            ["period"],
        )
        top_levels = closing_books.withColumns(
            {side: F.slice(side, 1, self._depth) for side in ("bids", "asks")}
        )
        return (
            snapshots.selectExpr(
                "update_id",
                "event_time",
                "symbol",
                "bids",
                "asks",
                "'snapshot' AS update_type",
            ),
            self._summarize(top_levels.withColumnRenamed("period", "window_start")),
        )

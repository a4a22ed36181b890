"""Replay order book snapshots and deltas to reconstruct the top of each book over time.

The feed is sliced by symbol and time, so a skewed symbol is distributed across many tasks even if it never
sends a snapshot. Each slice's initial book state is computed with ordinary aggregations. A task then
replays its slice in a single pass, keeping only the current book as state. Between two outputs it applies
only the latest change to each level, and it loads snapshots in bulk.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickwarden.functions.values import is_non_negative, is_positive, sql_columns
from tickwarden.operators.ordered import SLICE, OrderedFrame
from tickwarden.operators.projection import union_by_name

DEFAULT_DEPTH = 10
UPDATE_SORT_KEY = "struct(event_time, update_id)"
# Sorts the best level first on either side: highest bid, lowest ask.
LEVEL_SORT_KEY = "if(side = 'bid', -price, price)"

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
UPDATE_FIELDS = pa.schema(
    {
        SLICE: pa.int32(),
        "symbol": pa.string(),
        "period": TIMESTAMP_TYPE,
        "event_time": TIMESTAMP_TYPE,
        "update_id": pa.int64(),
    }
)
COUNT_FIELDS = pa.schema(dict.fromkeys(["updates", "snapshots"], pa.int64()))
QUOTE_FIELDS = pa.schema(
    dict.fromkeys(["best_bid", "best_ask", "bid_volume", "ask_volume"], pa.float64())
)
LEVEL_FIELDS = pa.schema(
    dict.fromkeys(
        ["bid_prices", "bid_qtys", "ask_prices", "ask_qtys"], pa.list_(pa.float64())
    )
)


def snapshots_and_deltas(updates: DataFrame) -> DataFrame:
    """Select snapshot and delta updates, without deduplicating."""
    return updates.where("update_type IN ('snapshot', 'delta')").selectExpr(
        "symbol",
        "event_time",
        "update_id",
        "update_type = 'snapshot' AS is_snapshot",
        "bids",
        "asks",
    )


def level_changes(updates: DataFrame) -> DataFrame:
    """Explode updates into one row per level with a valid price and quantity, adding `side` and array index `list_no`."""
    return (
        updates.selectExpr(
            "* EXCEPT (bids, asks)",
            "stack(2, 'bid', bids, 'ask', asks) AS (side, levels)",
        )
        .selectExpr("* EXCEPT (levels)", "posexplode(levels) AS (list_no, level)")
        .selectExpr("* EXCEPT (level)", "level.price", "level.qty")
        .where(is_positive("price") & is_non_negative("qty"))
    )


def quotes_after_updates(
    updates: DataFrame, depth: int = DEFAULT_DEPTH
) -> OrderedFrame:
    """Return `best_bid`, `best_ask`, `bid_volume` and `ask_volume` after every update.

    Volumes cover the top `depth` levels. Rows are ordered by `event_time` and `update_id` within each `symbol`.
    """
    feed = _ordered_feed(updates)
    quotes = _replay(
        feed, None, _BookExtractor(partial(_extract_quotes, depth), QUOTE_FIELDS)
    )
    return feed.derived(quotes.drop("period", *COUNT_FIELDS.names))


def closing_quotes(
    updates: DataFrame, period: Column, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return the last `quotes_after_updates` row per symbol and period, with `updates` and `snapshots` counts.

    `period` must be a timestamp that is non-decreasing in `event_time`.
    """
    return _closing_books(
        updates, period, _BookExtractor(partial(_extract_quotes, depth), QUOTE_FIELDS)
    )


def closing_levels(
    updates: DataFrame, period: Column, depth: int, snapshot_period: Column
) -> DataFrame:
    """Like `closing_quotes`, but return the price levels as `bids` and `asks`, best first.

    Rows have at least the top `depth` levels, and the full book at the end of each `snapshot_period`,
    which is a group of consecutive periods.
    """
    books = _closing_books(
        updates,
        period,
        _BookExtractor(partial(_extract_levels, depth), LEVEL_FIELDS),
        snapshot_period,
    )
    levels_type = "array<struct<price:double,qty:double>>"
    side_columns = {
        f"{side}s": F.arrays_zip(f"{side}_prices", f"{side}_qtys").cast(levels_type)
        for side in ("bid", "ask")
    }
    return books.withColumns(side_columns).drop(*LEVEL_FIELDS.names)


class _BookSide:
    """One side of an order book, stored as parallel lists sorted by ascending price."""

    def __init__(self) -> None:
        self.prices: list[float] = []
        self.qtys: list[float] = []

    def follow(
        self, levels: pa.ListArray, step_ids: np.ndarray, step_resets: np.ndarray
    ) -> Iterator[None]:
        """Apply a batch of updates to this side in steps, yielding after each step.

        `step_ids` holds each update's step index, or -1 to skip it. `step_resets` flags steps that clear the side first.
        """
        prices, qtys = self.prices, self.qtys
        new_prices, new_qtys, offsets = _net_changes(levels, step_ids, step_resets)
        for is_reset, (start, end) in zip(step_resets.tolist(), pairwise(offsets)):
            if is_reset:
                prices[:], qtys[:] = new_prices[start:end], new_qtys[start:end]
                start = end
            for price, qty in zip(new_prices[start:end], new_qtys[start:end]):
                index = bisect_left(prices, price)
                if index < len(prices) and prices[index] == price:
                    if qty:
                        qtys[index] = qty
                    else:
                        del prices[index], qtys[index]
                elif qty:
                    prices.insert(index, price)
                    qtys.insert(index, qty)
            yield


def _net_changes(
    levels: pa.ListArray, step_ids: np.ndarray, step_resets: np.ndarray
) -> tuple[list, list, list]:
    """Return prices and their latest valid quantities per step, sorted by step and price, plus the step offsets."""
    prices, qtys = (
        values.to_numpy(zero_copy_only=False) for values in levels.flatten().flatten()
    )
    level_steps = np.repeat(step_ids, levels.value_lengths().fill_null(0))
    indices = np.flatnonzero(
        (level_steps >= 0)
        & np.isfinite(prices)
        & np.isfinite(qtys)
        & (prices > 0)
        & (qtys >= 0)
    )
    indices = indices[np.lexsort((prices[indices], level_steps[indices]))]
    indices = indices[
        _run_end_mask(level_steps[indices]) | _run_end_mask(prices[indices])
    ]
    indices = indices[(qtys[indices] > 0) | ~step_resets[level_steps[indices]]]
    offsets = np.searchsorted(level_steps[indices], np.arange(len(step_resets) + 1))
    return prices[indices].tolist(), qtys[indices].tolist(), offsets.tolist()


def _run_end_mask(values: np.ndarray) -> np.ndarray:
    return np.append(values[1:] != values[:-1], True)[: len(values)]


class _BookExtractor(NamedTuple):
    """A function that extracts values from a book, given whether a snapshot period ends there, and its output schema."""

    read: Callable[[_BookSide, _BookSide, bool], tuple]
    fields: pa.Schema


def _extract_quotes(depth: int, bids: _BookSide, asks: _BookSide, _: bool) -> tuple:
    best_bid = bids.prices[-1] if bids.prices else None
    best_ask = asks.prices[0] if asks.prices else None
    return best_bid, best_ask, sum(bids.qtys[-depth:]), sum(asks.qtys[:depth])


def _extract_levels(
    depth: int, bids: _BookSide, asks: _BookSide, is_whole: bool
) -> tuple:
    depth = len(bids.prices) + len(asks.prices) if is_whole else depth
    top_bids = slice(None, -depth - 1, -1)
    return (
        bids.prices[top_bids],
        bids.qtys[top_bids],
        asks.prices[:depth],
        asks.qtys[:depth],
    )


def _ordered_feed(updates: DataFrame) -> OrderedFrame:
    """Order updates per symbol. Duplicates end up adjacent and are skipped during replay, avoiding an extra shuffle."""
    return OrderedFrame.of(
        snapshots_and_deltas(updates), ["symbol"], ["event_time", "update_id"]
    )


def _closing_books(
    updates: DataFrame,
    period: Column,
    reading: _BookExtractor,
    snapshot_period: Column | None = None,
) -> DataFrame:
    # A period that spans multiple batches or slices produces one partial result from each.
    partial_results = _replay(_ordered_feed(updates), period, reading, snapshot_period)
    last_state_sql = f"max_by(struct(event_time, update_id, {', '.join(reading.fields.names)}), {UPDATE_SORT_KEY}) AS last"
    merged = partial_results.groupBy("symbol", "period").agg(
        *sql_columns(
            last_state_sql, "sum(updates) AS updates", "sum(snapshots) AS snapshots"
        )
    )
    return merged.select("symbol", "period", *COUNT_FIELDS.names, "last.*")


def _replay(
    feed: OrderedFrame,
    period: Column | None,
    reading: _BookExtractor,
    snapshot_period: Column | None = None,
) -> DataFrame:
    """Emit the book state at the end of each period, or after every update if `period` is None."""
    # Opening levels are deltas with a null event_time, so they sort before the slice's own updates.
    updates = feed.in_parts(union_by_name([feed.sliced, _opening_levels(feed)]))
    updates = updates.withColumn(
        "period", F.col("event_time") if period is None else period
    )
    updates = updates.withColumn(
        "stretch", F.col("period") if snapshot_period is None else snapshot_period
    )
    schema = pa.unify_schemas([UPDATE_FIELDS, COUNT_FIELDS, reading.fields])
    return updates.mapInArrow(
        partial(_walk, reading, schema, period is None), from_arrow_schema(schema)
    )


def _opening_levels(feed: OrderedFrame) -> DataFrame:
    """Compute the active levels at the start of each slice, for symbols that span multiple slices.

    A level's last change in a slice carries forward until the next slice that changes it or contains a snapshot.
    """
    updates = feed.border_rows()
    later_slices_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_reset_slice = F.min(
        F.when(F.col("cleared_at").isNotNull(), F.col(SLICE))
    ).over(later_slices_window)
    slice_bounds = (
        updates.groupBy(*feed.part)
        .agg(F.expr(f"max({UPDATE_SORT_KEY}) FILTER (WHERE is_snapshot) AS cleared_at"))
        .withColumn(
            "horizon",
            F.coalesce(next_reset_slice, F.max(SLICE).over(later_slices_window)),
        )
    )
    net_changes = (
        level_changes(
            updates.join(F.broadcast(slice_bounds), feed.part).where(
                f"({UPDATE_SORT_KEY} < cleared_at) IS NOT TRUE"
            )
        )
        .groupBy(*feed.part, "horizon", "side", "price")
        .agg(F.expr("max_by(qty, struct(event_time, update_id, list_no)) AS qty"))
    )
    next_change_slice = F.lead(SLICE).over(
        Window.partitionBy("symbol", "side", "price").orderBy(SLICE)
    )
    active_levels = net_changes.withColumn(
        "until", F.least(next_change_slice, "horizon")
    ).where(f"qty > 0 AND until > {SLICE}")
    return active_levels.selectExpr(
        f"explode(sequence({SLICE} + 1, until)) AS {SLICE}",
        "symbol",
        "false AS is_snapshot",
        *(
            f"if(side = '{side}', array(struct(price, qty)), array()) AS {side}s"
            for side in ("bid", "ask")
        ),
    )


def _walk(
    reading: _BookExtractor,
    schema: pa.Schema,
    every_update: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bids = _BookSide()
    asks = _BookSide()
    last_group_key = None
    for batch in filter(len, _deduplicate_updates(batches)):
        slices, symbols, periods, snapshot_periods, is_snapshot = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in (SLICE, "symbol", "period", "stretch", "is_snapshot")
        )
        is_group_end = _run_end_mask(slices) | _run_end_mask(symbols)
        is_reset = is_snapshot | np.append(
            (slices[0], symbols[0]) != last_group_key, is_group_end[:-1]
        )
        last_group_key = slices[-1], symbols[-1]
        is_update = batch["update_id"].is_valid().to_numpy(zero_copy_only=False)
        is_step_end = every_update | is_group_end | _run_end_mask(periods)
        should_emit = is_update & is_step_end

        # Within a step, skip updates before the last reset, since it overwrites them.
        step_ids = np.cumsum(is_step_end) - is_step_end
        reset_counts = np.cumsum(is_reset)
        step_ids = np.where(
            reset_counts == reset_counts[is_step_end][step_ids], step_ids, -1
        )
        step_resets = np.diff(reset_counts[is_step_end], prepend=0) > 0
        side_iterators = bids.follow(batch["bids"], step_ids, step_resets), asks.follow(
            batch["asks"], step_ids, step_resets
        )
        steps = zip(
            (is_group_end | _run_end_mask(snapshot_periods))[is_step_end].tolist(),
            *side_iterators,
        )
        book_states = [
            reading.read(bids, asks, step[0])
            for step in compress(steps, is_update[is_step_end].tolist())
        ]
        if book_states:
            counts = [
                np.diff(np.cumsum(flags)[should_emit], prepend=0)
                for flags in (is_update, is_snapshot)
            ]
            values = [
                pa.array(column, field.type)
                for column, field in zip(zip(*book_states), reading.fields)
            ]
            updates = batch.select(UPDATE_FIELDS.names).filter(should_emit)
            yield pa.record_batch([*updates.columns, *counts, *values], schema=schema)


def _deduplicate_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_id = pa.nulls(1, pa.int64())
    for batch in filter(len, batches):
        ids = batch["update_id"]
        yield batch.filter(
            pc.not_equal(ids, pa.concat_arrays([last_id, ids[:-1]])).fill_null(True)
        )
        last_id = ids[-1:]

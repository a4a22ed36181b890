"""Single-account wash trade detection: quickly reversed fills that add volume without changing the position."""

import math
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import MINUTE, to_micros
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.ordered import SLICE, OrderedFrame
from tickwarden.operators.selection import earliest_per_key
from tickwarden.operators.sweeps import Rows, map_partition_rows
from tickwarden.plans.risk.orders import read_user_fills
from tickwarden.workspace import materialize

OPPOSITE_SIDE = {"BUY": "SELL", "SELL": "BUY"}
CELL_KEYS = ("user_id", "symbol", "time_cell", "quantity_cell", "price_cell")
# Cell width as a multiple of the tolerance, wide enough that few fills are replicated to adjacent cells.
TOLERANCES_PER_CELL = 8
PARTITION_KEYS = (SLICE, *CELL_KEYS)
FILL_COLUMNS = ("side", "price", "quantity", "event_time", "event_id", "trade_id")


def detect_round_trips(
    fills: DataFrame,
    within: timedelta = MINUTE,
    quantity_tolerance: float = 0.01,
    price_tolerance: float = 0.005,
) -> DataFrame:
    """Match fills to their earliest reversal by the same user, within the time, quantity and price tolerances.

    Fills are bucketed into a grid by time, quantity and price, and replicated to adjacent cells whose fills
    they could reverse. Cells are sliced by time to avoid skew, such as from a bot trading a single size.
    One pass over each slice resolves most fills; those still open are carried over to their cell's later slices.
    """
    event_micros = F.unix_micros("event_time")
    cell_micros = TOLERANCES_PER_CELL * max(to_micros(within), 1)
    time_cell = F.floor(event_micros / cell_micros)
    cell_ranges = {
        "time_cell": (
            time_cell,
            F.floor((event_micros - to_micros(within)) / cell_micros),
            time_cell,
        ),
        "quantity_cell": _log_grid_cells("quantity", quantity_tolerance),
        "price_cell": _log_grid_cells("price", price_tolerance),
    }
    bucketed = fills.withColumn("is_home", F.lit(True))
    for col_name, (home_cell, first_cell, last_cell) in cell_ranges.items():
        bucketed = bucketed.withColumn(
            col_name, F.explode(F.sequence(first_cell, last_cell))
        )
        bucketed = bucketed.withColumn(
            "is_home", F.col("is_home") & (F.col(col_name) == home_cell)
        )

    cell_sides = bucketed.groupBy(*CELL_KEYS).agg(
        F.expr("count_if(side = 'BUY') NOT IN (0, count(*)) AS has_both")
    )
    bucketed = null_safe_join(
        bucketed.select(*CELL_KEYS, *FILL_COLUMNS, "is_home"),
        cell_sides.filter("has_both"),
        CELL_KEYS,
        "left_semi",
    )
    cells = OrderedFrame.of(bucketed, CELL_KEYS, ["event_time", "event_id"])

    def match_slices(rows: DataFrame) -> DataFrame:
        match_fn = partial(
            _match_reversals, to_micros(within), quantity_tolerance, price_tolerance
        )
        output_template = rows.selectExpr(
            *PARTITION_KEYS,
            *FILL_COLUMNS,
            "bigint(NULL) AS reversal_event_id",
            "double(NULL) AS gap_seconds",
        )
        return map_partition_rows(
            cells.in_parts(rows).select(*PARTITION_KEYS, "is_home", *FILL_COLUMNS),
            match_fn,
            output_template.schema,
        )

    first_pass = materialize(match_slices(cells.sliced))
    slice_boundaries = F.broadcast(cells.borders.withColumnRenamed(SLICE, "later"))
    carryover = null_safe_join(
        first_pass.filter("reversal_event_id IS NULL"),
        slice_boundaries,
        CELL_KEYS,
        "inner",
    ).filter(f"later > {SLICE}")
    carryover = carryover.selectExpr(
        f"later AS {SLICE}", *CELL_KEYS, *FILL_COLUMNS, "true AS is_home"
    )
    second_pass = match_slices(
        carryover.unionByName(cells.border_rows().withColumn("is_home", F.lit(False)))
    )
    matches = first_pass.union(second_pass).filter("reversal_event_id IS NOT NULL")
    return earliest_per_key(
        matches, ["event_id"], ["gap_seconds", "reversal_event_id"]
    ).select(
        "event_id",
        "reversal_event_id",
        "user_id",
        "symbol",
        "side",
        "quantity",
        "event_time",
        "gap_seconds",
    )


def _log_grid_cells(col_name: str, tolerance: float) -> tuple[Column, Column, Column]:
    """Return a value's cell on a log-scale grid, and the first and last cells that could contain a match."""
    if not 0 <= tolerance < 0.5:
        raise ValueError(
            f"the {col_name} tolerance must be at least 0 and below 0.5, not {tolerance}"
        )
    ratios = _ratio_bounds(tolerance)
    width = TOLERANCES_PER_CELL * math.log(ratios[0])
    home_cell, first_cell, last_cell = (
        F.floor((F.log(col_name) - math.log(ratio)) / width) for ratio in (1.0, *ratios)
    )
    return home_cell, first_cell, last_cell


def _ratio_bounds(tolerance: float) -> tuple[float, float]:
    """Return the maximum and minimum ratio of a reversal's value to the original, padded for rounding error."""
    return 1 + tolerance + 1e-9, 1 - tolerance - 1e-9


class _Fill(NamedTuple):
    price: float
    quantity: float
    time: int
    event_id: int
    trade_id: int


class _OpenFills:
    """Unmatched fills for one side, sorted by price and quantity so that lookups skip out-of-range fills."""

    def __init__(self, quantity_tolerance: float, price_tolerance: float):
        self._quantity_tolerance = quantity_tolerance
        self._price_tolerance = price_tolerance
        self._by_terms: list[_Fill] = []
        self._by_time: deque[_Fill] = deque()

    def __iter__(self) -> Iterator[_Fill]:
        return iter(self._by_terms)

    def add(self, fill: _Fill) -> None:
        insort(self._by_terms, fill)
        self._by_time.append(fill)

    def forget_before(self, cutoff: int) -> None:
        while self._by_time and self._by_time[0].time < cutoff:
            fill = self._by_time.popleft()
            del self._by_terms[
                bisect_left(self._by_terms, fill) : bisect_right(self._by_terms, fill)
            ]

    def take_undone_by(self, reversal: _Fill) -> list[_Fill]:
        fills, matched = self._by_terms, []
        min_price, max_price = (
            reversal.price / ratio for ratio in _ratio_bounds(self._price_tolerance)
        )
        quantity_bounds = [
            reversal.quantity / ratio
            for ratio in _ratio_bounds(self._quantity_tolerance)
        ]
        index = bisect_left(fills, (min_price,))
        while index < len(fills) and (price := fills[index].price) <= max_price:
            candidate_range = slice(
                *(bisect_left(fills, (price, quantity)) for quantity in quantity_bounds)
            )
            unmatched = []
            for fill in fills[candidate_range]:
                (matched if self._undoes(reversal, fill) else unmatched).append(fill)
            fills[candidate_range] = unmatched
            index = bisect_left(fills, (price, math.inf))
        return matched

    def _undoes(self, reversal: _Fill, fill: _Fill) -> bool:
        return (
            reversal.trade_id != fill.trade_id
            and abs(reversal.quantity - fill.quantity)
            <= self._quantity_tolerance * fill.quantity
            and abs(reversal.price - fill.price) <= self._price_tolerance * fill.price
        )


def _match_reversals(
    max_gap: int, quantity_tolerance: float, price_tolerance: float, rows: Rows
) -> Rows:
    """For each cell slice, yield reversed `is_home` fills, then those still open with null reversal fields."""
    for partition_key, group in groupby(rows, itemgetter(slice(len(PARTITION_KEYS)))):
        open_fills = {
            side: _OpenFills(quantity_tolerance, price_tolerance)
            for side in OPPOSITE_SIDE
        }
        for row in group:
            is_home, side, *fill_values = row[len(PARTITION_KEYS) :]
            current = _Fill(*fill_values)
            opposite_side = OPPOSITE_SIDE[side]
            open_fills[opposite_side].forget_before(current.time - max_gap)
            for original in open_fills[opposite_side].take_undone_by(current):
                yield *partition_key, opposite_side, *original, current.event_id, (
                    current.time - original.time
                ) / 1e6
            if is_home:
                open_fills[side].add(current)
        for side, unmatched in open_fills.items():
            unmatched.forget_before(current.time - max_gap)
            yield from ((*partition_key, side, *fill, None, None) for fill in unmatched)


def wash_trade_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fills reversed within a minute, within 1% of the quantity and 0.5% of the price."""
    return detect_round_trips(read_user_fills(spark, data_dir))

"""Skew-tolerant running aggregates and row numbers.

A window function sorts all rows of a key in one task. `OrderedFrame` instead range-partitions the rows by
key and sort order into slices of roughly equal size, so a hot key spans many slices. Each slice is processed
independently, and a table with at most two rows per slice carries over the totals of the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwarden.operators.joins import null_safe_join
from tickwarden.workspace import materialize

SLICE = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate of `value` that ignores nulls, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(expr: str) -> RunningAggregate:
    return RunningAggregate(
        F.expr(expr), F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(expr: str) -> RunningAggregate:
    return RunningAggregate(F.expr(expr), F.max, F.greatest)


def running_min(expr: str) -> RunningAggregate:
    return RunningAggregate(F.expr(expr), F.min, F.least)


@dataclass(frozen=True)
class OrderedFrame:
    """A DataFrame ordered within each key and range-partitioned into slices.

    `sliced` holds the rows with their slice id in the `SLICE` column. `borders` lists each slice's first
    and last key, the only keys that can span slices. A "part" is the rows of one key within one slice.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    borders: DataFrame
    slices: int
    is_in_parts: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Self:
        """Range-partition `df` into slices. Rows that tie on `keys` and `order_by` share a slice."""
        # Range boundaries are sampled, so materialize the slices to keep them stable.
        partitioned_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        df = materialize(partitioned_df.withColumn(SLICE, F.spark_partition_id()))
        part_key = F.struct(SLICE, *keys)
        bounds_df = df.groupBy(SLICE).agg(
            F.array(F.min(part_key), F.max(part_key)).alias("ends")
        )
        boundary_keys_df = bounds_df.select(F.inline(F.array_distinct("ends")))
        return cls(
            df,
            tuple(keys),
            tuple(order_by),
            boundary_keys_df,
            slices=len(df.inputFiles()) or 1,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    @property
    def part(self) -> list[str]:
        """The columns that identify a part: the slice id and the keys."""
        return [SLICE, *self.keys]

    def numbered(self, output_col: str) -> Self:
        """Add a 1-based row number within each key."""
        return self.running(**{output_col: running_sum("1L")})

    def running(self, **aggregates: RunningAggregate) -> Self:
        """Add aggregates over the key's rows up to and including the current row."""
        return self._accumulate(
            self._window().rowsBetween(Window.unboundedPreceding, 0), aggregates
        )

    def running_with_ties(self, **aggregates: RunningAggregate) -> Self:
        """Like `running`, but the window frame includes all rows that tie with the current row."""
        return self._accumulate(
            self._window().rangeBetween(Window.unboundedPreceding, 0), aggregates
        )

    def before(self, **aggregates: RunningAggregate) -> Self:
        """Add aggregates over the key's preceding rows; they are null for its first row."""
        return self._accumulate(
            self._window().rowsBetween(Window.unboundedPreceding, -1), aggregates
        )

    def after(self, **aggregates: RunningAggregate) -> Self:
        """Add aggregates over the key's following rows, reusing the slices. `order` must contain only column names."""
        window = Window.partitionBy(*self.part).orderBy(*map(F.desc, self.order))
        return self._accumulate(
            window.rowsBetween(Window.unboundedPreceding, -1), aggregates, F.desc
        )

    def border_rows(self) -> DataFrame:
        """Return the rows of the parts listed in `borders` (at most two parts per slice)."""
        return null_safe_join(
            self.sliced, F.broadcast(self.borders), self.part, "left_semi"
        )

    def derived(self, sliced_df: DataFrame) -> Self:
        """Reuse the slices for a row-wise transformation of `sliced`, materializing it to avoid recomputation."""
        return replace(self, sliced=materialize(sliced_df), is_in_parts=False)

    def in_parts(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition the sliced rows, or rows derived from them, so each part is sorted within a single task."""
        # Slices are already balanced. Hash partitioning would give some tasks several slices and others none.
        return sliced_df.repartitionById(self.slices, SLICE).sortWithinPartitions(
            *self.part, *self.order
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.part).orderBy(*self.order)

    def _accumulate(
        self,
        window: WindowSpec,
        aggregates: dict[str, RunningAggregate],
        direction: Callable = F.asc,
    ) -> Self:
        local_aggs = {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
        carry_cols = {name: f"_carried_{name}" for name in aggregates}
        part_totals = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_totals = [
            agg.aggregate(F.col(name)).over(preceding_window).alias(carry_cols[name])
            for name, agg in aggregates.items()
        ]
        carry_df = (
            self.border_rows()
            .groupBy(*self.part)
            .agg(*part_totals)
            .select(*self.part, *preceding_totals)
        )
        local_df = (
            self.sliced if self.is_in_parts else self.in_parts(self.sliced)
        ).withColumns(local_aggs)
        merged_df = null_safe_join(
            local_df, F.broadcast(carry_df), self.part
        ).withColumns(
            {
                name: agg.merge(F.col(carry_cols[name]), F.col(name))
                for name, agg in aggregates.items()
            }
        )
        return replace(
            self, sliced=merged_df.drop(*carry_cols.values()), is_in_parts=True
        )

"""Materialized views, maintained incrementally from a stream to match the equivalent batch query.

A watermark would drop late rows and evict old ids, and without one Spark's state grows unbounded.
Instead, a view stores its deduplicated input facts in a narrow, day-partitioned table that a retention
policy can prune. Each micro-batch inserts its new facts there, recomputes only the affected results,
and writes only those that changed.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import (
    MICROSECOND,
    interval_sql,
    get_time_bounds,
    window_start,
)
from tickwarden.operators.joins import (
    null_safe_join,
    rename_join_keys,
    null_safe_join_condition,
)
from tickwarden.sinks.layout import PartitionLayout, by_day, by_month
from tickwarden.sinks.merge import insert_new, replace_rows, read_matching_partitions
from tickwarden.sinks.table import Batch, Table
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_stream
from tickwarden.workspace import cached


@dataclass(frozen=True, kw_only=True)
class View(ABC):
    """Base materialized view: `select` maps input rows to facts; `summarize` computes results from distinct facts.

    Facts and results both contain the `keys` columns, and each key's results depend only on that key's facts.
    """

    select: Callable[[DataFrame], DataFrame] = lambda df: df
    identity: Sequence[str]
    summarize: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    fact_time: str = "event_time"
    result_time: str = "window_start"
    partitioning: Callable[..., PartitionLayout] = by_month
    facts_name: str = "facts"
    results_name: str = "results"

    def compute(self, df: DataFrame) -> DataFrame:
        """Compute the results for a batch DataFrame without storing anything."""
        return self.summarize(self.select(df).distinct())

    def open(self, spark: SparkSession, target: str) -> "StoredView":
        """Return a handle to the facts and results tables under `target`, which may not exist yet."""
        facts_layout = by_day(self.fact_time, *self.keys, self.fact_time)
        results_layout = self.partitioning(
            self.result_time, *self.keys, self.result_time
        )
        return StoredView(
            self,
            facts=Table(spark, f"{target}/{self.facts_name}", facts_layout),
            results=Table(spark, f"{target}/{self.results_name}", results_layout),
        )

    def run(
        self,
        stream: DataFrame,
        target: str,
        checkpoint: str,
        options: Pace = DEFAULT_RUN_OPTIONS,
    ) -> DataFrame:
        """Keep the results under `target` up to date while the stream runs, then return them."""
        stored_view = self.open(stream.sparkSession, target)
        run_stream(self.select(stream), stored_view.absorb, checkpoint, options)
        return stored_view.results.read()

    @abstractmethod
    def refresh(
        self, new_facts_df: DataFrame, facts: Table, results: Table, batch: Batch
    ) -> None:
        """Recompute the results affected by the new facts, which are already stored in `facts`."""


@dataclass(frozen=True)
class StoredView:
    view: View
    facts: Table
    results: Table

    def absorb(self, facts_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch of facts, which may contain duplicates and may be a replay."""
        with cached(facts_df) if self.facts.exists else nullcontext():
            insert_new(self.facts, facts_df, self.view.identity, batch)
        if not self.results.exists:
            self.results.replace(self.view.summarize(self.facts.read()), batch=batch)
        elif not self.results.holds(batch):
            self.view.refresh(
                self.facts.added_by(batch), self.facts, self.results, batch
            )


@dataclass(frozen=True, kw_only=True)
class WindowedView(View):
    """A view whose results depend only on facts within a bounded time range.

    Time is divided into tumbling windows (blocks) of length `block`. A result depends on the facts in
    its own block, the preceding `blocks_back` blocks and the following `blocks_ahead` blocks.
    """

    block: timedelta
    blocks_back: int = 0
    blocks_ahead: int = 0

    def refresh(
        self, new_facts_df: DataFrame, facts: Table, results: Table, batch: Batch
    ) -> None:
        blocks_df = new_facts_df.select(
            *self.keys, window_start(self.fact_time, self.block)
        ).distinct()
        padding = self.blocks_back + self.blocks_ahead
        with cached(rename_join_keys(blocks_df, self.keys)) as updated_blocks_df:
            result_blocks_df = self._widen(
                updated_blocks_df, self.blocks_ahead, self.blocks_back
            )
            input_blocks_df = self._widen(updated_blocks_df, padding, padding)
            fact_condition, result_condition = (
                null_safe_join_condition(self.keys)
                & (window_start(time_col, self.block) == F.col("_block"))
                for time_col in (self.fact_time, self.result_time)
            )
            input_df = self._read_blocks(facts, input_blocks_df).join(
                input_blocks_df, fact_condition, "left_semi"
            )
            recomputed_df = self.summarize(input_df).join(
                result_blocks_df, result_condition, "left_semi"
            )
            replace_rows(
                results,
                self._read_blocks(results, result_blocks_df).join(
                    result_blocks_df, result_condition, "left_semi"
                ),
                recomputed_df,
                batch,
            )

    def _widen(self, blocks_df: DataFrame, preceding: int, following: int) -> DataFrame:
        step = interval_sql(self.block)
        blocks_sql = f"explode(sequence(window_start - {preceding} * {step}, window_start + {following} * {step}, {step}))"
        return blocks_df.withColumn("_block", F.expr(blocks_sql)).drop("window_start")

    def _read_blocks(self, table: Table, blocks_df: DataFrame) -> DataFrame:
        block_end_sql = f"_block + {interval_sql(self.block - MICROSECOND)}"
        timestamps_sql = f"array_append(sequence(_block, {block_end_sql}, INTERVAL 30 MINUTES), {block_end_sql})"
        return read_matching_partitions(
            table,
            blocks_df.selectExpr(f"explode({timestamps_sql}) AS {table.layout.time}"),
        )


@dataclass(frozen=True, kw_only=True)
class ReplayedView(View):
    """A view that splits each key's facts into consecutive runs, where one fact can affect all later runs.

    A run starts at the time in its `run_start` column and cannot include facts more than `reach` after
    its `result_time`. Each key is recomputed from the run that contains its earliest new fact.
    """

    run_start: str
    reach: timedelta

    def refresh(
        self, new_facts_df: DataFrame, facts: Table, results: Table, batch: Batch
    ) -> None:
        if new_facts_df.isEmpty():
            return
        affected_keys_df = new_facts_df.groupBy(*self.keys).agg(
            F.min(self.fact_time).alias("_fresh_at")
        )
        recent_runs_df = results.read_between(
            get_time_bounds(new_facts_df, self.fact_time)[0] - self.reach
        )
        prior_runs_df = null_safe_join(
            recent_runs_df, affected_keys_df, self.keys, "inner"
        ).filter(f"{self.run_start} <= _fresh_at")
        replay_starts = prior_runs_df.unionByName(
            affected_keys_df, allowMissingColumns=True
        ).groupBy(*self.keys)
        replay_starts = replay_starts.agg(
            F.expr(f"coalesce(max({self.run_start}), min(_fresh_at)) AS _start")
        )
        with cached(rename_join_keys(replay_starts, self.keys)) as replay_scope_df:
            min_start, _ = get_time_bounds(replay_scope_df, "_start")
            fact_condition = null_safe_join_condition(self.keys) & F.expr(
                f"{self.fact_time} >= _start"
            )
            result_condition = null_safe_join_condition(self.keys) & F.expr(
                f"{self.run_start} >= _start"
            )
            recomputed_df = self.summarize(
                facts.read_between(min_start).join(
                    replay_scope_df, fact_condition, "left_semi"
                )
            )
            replace_rows(
                results,
                results.read_between(min_start).join(
                    replay_scope_df, result_condition, "left_semi"
                ),
                recomputed_df,
                batch,
            )

"""Shared ingest pipeline: validate rows, deduplicate and store the valid ones, and quarantine the rest."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.sinks.layout import PartitionLayout, by_month
from tickwarden.sinks.merge import insert_new
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.feeds import UNREADABLE, Feed, Source
from tickwarden.sources.messages import rebalance_messages
from tickwarden.streaming.runner import Pace, run_stream
from tickwarden.workspace import cached, run_concurrently

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Route:
    """An output table of an ingest job. `pick` selects its rows, and `identity` is its deduplication key."""

    name: str
    layout: PartitionLayout
    identity: Sequence[str]
    pick: Transform

    def table(self, spark: SparkSession, target: str) -> Table:
        return Table(spark, f"{target}/{self.name}", self.layout)


def select_accepted(*columns: str) -> Transform:
    """Return a transform that selects the given columns or SQL expressions from valid rows (null `reason`)."""
    return lambda checked_df: checked_df.filter("reason IS NULL").selectExpr(*columns)


def build_quarantine_route(
    time_column: str, identity: Sequence[str], *columns: str
) -> Route:
    """Build the route for rejected rows (non-null `reason`).

    All columns are kept by default. If `columns` are given, only those and the key, time and `reason` are kept.
    """
    output_columns = [*identity, time_column, *columns, "reason"] if columns else ["*"]
    return Route(
        "quarantine",
        by_month(time_column),
        identity,
        lambda df: df.filter("reason IS NOT NULL").select(*output_columns),
    )


@dataclass(frozen=True)
class IngestJob:
    """A job that reads `feed`, optionally filtered to `topics`, validates it with `check` and writes to `routes`."""

    feed: Feed
    check: Transform
    routes: Sequence[Route]
    topics: Sequence[str] = ()

    def run(
        self,
        spark: SparkSession,
        source: Source | str,
        target: str,
        checkpoint: str,
        run_options: Pace,
        after_batch: Callable[[list[Table], Batch], None] | None = None,
    ) -> list[Table]:
        """Append each route's new rows to its table under `target`, and return the tables.

        Malformed JSON messages are written with their raw text to the dead-letter table `target/unreadable`.
        `after_batch` is called with the tables after each batch is committed.
        """
        tables = [route.table(spark, target) for route in self.routes]

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            if UNREADABLE in batch_df.columns:
                malformed_df = batch_df.dropna(subset=[UNREADABLE]).selectExpr(
                    f"{UNREADABLE}.*", "now() AS received_at"
                )
                Table(spark, f"{target}/{UNREADABLE}", by_month("received_at")).append(
                    malformed_df, batch
                )
                batch_df = batch_df.filter(f"{UNREADABLE} IS NULL").drop(UNREADABLE)
            with cached(
                self.check(rebalance_messages(batch_df) if self.topics else batch_df)
            ) as checked_df:
                writes = [
                    partial(
                        insert_new, table, route.pick(checked_df), route.identity, batch
                    )
                    for route, table in zip(self.routes, tables)
                ]
                run_concurrently(spark, writes)
            if after_batch:
                after_batch(tables, batch)

        stream = self.feed.stream(
            spark, run_options.applied_to(source), keep_unreadable=True
        )
        if self.topics:
            is_unreadable = (
                F.col(UNREADABLE).isNotNull()
                if UNREADABLE in stream.columns
                else F.lit(False)
            )
            stream = stream.filter(F.col("topic").isin(*self.topics) | is_unreadable)
        run_stream(stream, process_batch, checkpoint, run_options)
        return tables

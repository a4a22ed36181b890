"""Low-latency path for urgent alerts: counts held in Spark's state store, bounded by a watermark.

The materialized views count every row no matter how late it arrives, at the cost of reading tables in
each micro-batch. These rules read only the micro-batch and fire as soon as a count exceeds its threshold.
The trade-off is that late rows are dropped once event time has advanced `lateness` past their window.
The stream journal records how many rows were dropped.
"""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import MINUTE
from tickwarden.plans.alerts.recording import AlertRecorder
from tickwarden.sinks.table import Batch
from tickwarden.sources.feeds import USER_ORDERS, Feed, Source
from tickwarden.streaming.journal import Journal
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once, run_stream
from tickwarden.workspace import cached


@dataclass(frozen=True)
class BurstRule:
    """Fires when more than `max_events` rows of a feed match `filter` for one `entity` in a tumbling window."""

    feed: Feed
    filter: str
    entity: str
    width: timedelta
    max_events: int
    lateness: timedelta = 10 * MINUTE

    def bursts(self, stream: DataFrame) -> DataFrame:
        """Return a stream of windows over the threshold with their current counts, for update output mode."""
        time_col = self.feed.time
        return (
            stream.filter(self.filter)
            .select(*self.feed.identity, self.entity, time_col)
            .withWatermark(time_col, f"{self.lateness.total_seconds()} seconds")
            # Duplicates have the same event time, so the watermark can evict the deduplication state.
            .dropDuplicates()
            .groupBy(
                self.entity, F.window(time_col, f"{self.width.total_seconds()} seconds")
            )
            .agg(F.count("*").alias("events"))
            .filter(F.col("events") > self.max_events)
            .select(self.entity, F.col("window.start").alias("window_start"), "events")
        )


ORDER_BURSTS = BurstRule(
    USER_ORDERS, "status = 'NEW'", "user_id", MINUTE, max_events=10
)


def stream_bursts(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    rule: BurstRule = ORDER_BURSTS,
) -> DataFrame:
    """Record a rule's bursts under `target`, publishing each when it first exceeds the threshold.

    The journal defaults to `target/journal` unless `pace` specifies one.
    """
    pace = replace(pace, journal=pace.journal or Journal(f"{target}/journal", "bursts"))
    recorder = AlertRecorder(spark, target, [rule.entity, "window_start"])

    def process_batch(bursts: DataFrame, _: Batch) -> None:
        with cached(bursts):
            if bursts.count() or not recorder.has_run:
                recorder.record(bursts)

    run_stream(
        rule.bursts(rule.feed.stream(spark, source)), process_batch, checkpoint, pace
    )
    return recorder.alerts()


def live_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes in which a user placed more than ten orders, detected on the low-latency path."""
    return run_once(stream_bursts, spark, USER_ORDERS.location(data_dir))

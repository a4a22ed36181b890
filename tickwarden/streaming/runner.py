"""Run a stream through a batch handler, with trigger settings, retries, journaling and graceful shutdown."""

import logging
import threading
import time
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwarden.functions.times import EPOCH, MICROSECOND
from tickwarden.sinks.folder import Folder
from tickwarden.sinks.table import Batch
from tickwarden.sources.feeds import Source
from tickwarden.streaming.journal import Journal
from tickwarden.workspace import cached, new_scratch_path, scratch_space

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Batch], None]

STOP_POLL_SECONDS = 0.2
# Spark retains progress for the last 100 batches, which take longer to run than this many polls.
POLLS_PER_REPORT = 100
IDLE_BATCH = Batch("idle", 0)


@dataclass(frozen=True)
class Pace:
    """Trigger, termination, retry and journal settings for a stream.

    By default the stream processes the available data and stops. With `follow` it runs until `stop` is set.
    In that mode, Kafka records are flushed once `flush_rows` are pending or `flush_seconds` have elapsed.
    Files are already batched by their producer, so they are processed as soon as they arrive.

    Each batch is attempted up to `attempts` times in total, with exponential backoff.
    """

    follow: bool = False
    flush_rows: int = 1000
    flush_seconds: float = 2.0
    attempts: int = 3
    retry_seconds: float = 1.0
    stop: threading.Event = field(default_factory=threading.Event)
    journal: Journal | None = None

    def applied_to(self, source: Source | str) -> Source:
        """Apply the flush thresholds as Kafka trigger options, since only the source can see the backlog."""
        source = Source.of(source)
        if not self.follow or source.format != "kafka":
            return source
        limits = {
            "minOffsetsPerTrigger": str(self.flush_rows),
            "maxTriggerDelay": f"{self.flush_seconds * 1000:.0f}ms",
        }
        return replace(source, options={**limits, **source.options})


DEFAULT_RUN_OPTIONS = Pace()


def run_stream(
    stream: DataFrame,
    flush: BatchHandler,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> None:
    """Call `flush` for each micro-batch, resuming from `checkpoint`, and block until the stream terminates.

    A failed batch is replayed, so `flush` must pass the batch to its writes to keep them idempotent.
    """
    spark = stream.sparkSession
    processor = _BatchProcessor(flush, pace, Folder(spark, checkpoint))
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(processor)
        .option("checkpointLocation", str(checkpoint))
    )
    query = writer.start() if pace.follow else writer.trigger(availableNow=True).start()
    try:
        for poll_count in count(1):
            should_stop = (
                query.awaitTermination(STOP_POLL_SECONDS) or pace.stop.is_set()
            )
            if pace.journal and (should_stop or poll_count % POLLS_PER_REPORT == 0):
                _report_late_rows(spark, query, pace.journal)
            if should_stop:
                break
    except StreamingQueryException as error:
        if pace.journal and not processor.has_given_up:
            pace.journal.record_failure(spark, error)
        raise
    finally:
        with processor.busy:
            processor.is_closed = True
        query.stop()
    if not processor.has_flushed:
        # Process an empty batch so that a stream with no input still creates its tables.
        with scratch_space(spark):
            flush(spark.createDataFrame([], stream.schema).limit(0), IDLE_BATCH)


class _BatchProcessor:
    def __init__(self, flush: BatchHandler, pace: Pace, checkpoint: Folder):
        self._flush = flush
        self._pace = pace
        self._checkpoint = checkpoint
        self.busy = threading.Lock()
        self.is_closed = self.has_flushed = self.has_given_up = False

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.busy:
            if self.is_closed:
                raise InterruptedError(
                    "the stream is stopping; this batch is left for the next start"
                )
            spark = batch_df.sparkSession
            journal = self._pace.journal
            start_time = time.monotonic()
            batch = Batch(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            )
            with scratch_space(spark), cached(batch_df) if journal else nullcontext():
                metrics = journal and self._measure(batch_df, batch)
                self._flush_with_retries(batch_df, batch)
            self.has_flushed = True
            if journal:
                journal.record_batch(
                    spark,
                    batch,
                    duration_ms=round(1000 * (time.monotonic() - start_time)),
                    **metrics,
                )

    def _flush_with_retries(self, batch_df: DataFrame, batch: Batch) -> None:
        for attempt in range(1, self._pace.attempts + 1):
            try:
                self._flush(batch_df, batch)
                return
            except Exception as error:
                if self._pace.journal:
                    self._pace.journal.record_failure(
                        batch_df.sparkSession, error, batch
                    )
                self.has_given_up = attempt == self._pace.attempts
                if self.has_given_up:
                    raise
                logger.warning(
                    "flush of batch %d failed and will be retried",
                    batch.number,
                    exc_info=True,
                )
                time.sleep(self._pace.retry_seconds * 2 ** (attempt - 1))

    def _measure(self, batch_df: DataFrame, batch: Batch) -> dict:
        """Compute batch metrics for the journal.

        Spark's own progress metrics count a row each time the handler reads it, and are lost if the
        stream fails before they are recorded.
        """
        received_expr = (
            "unix_micros(received_at)"
            if "received_at" in batch_df.columns
            else "bigint(NULL)"
        )
        rows_read, last_received_micros = batch_df.selectExpr(
            "count(*)", f"max({received_expr})"
        ).first()
        return {
            # A batch's offset file has a version line and a metadata line, then one line per source.
            "source_position": " ".join(
                self._checkpoint.read_text(f"offsets/{batch.number}").splitlines()[2:]
            ),
            "rows_read": rows_read,
            "last_received_at": (
                None
                if last_received_micros is None
                else EPOCH + last_received_micros * MICROSECOND
            ),
        }


def _report_late_rows(
    spark: SparkSession, query: StreamingQuery, journal: Journal
) -> None:
    last_progress = query.lastProgress
    for progress in (
        query.recentProgress if last_progress and last_progress.stateOperators else ()
    ):
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            journal.record_late_rows(
                spark, Batch(str(progress.id), progress.batchId), dropped_count
            )


def run_once(
    job: Callable[..., DataFrame], spark: SparkSession, *inputs: str, **job_kwargs
) -> DataFrame:
    """Run a streaming job over all available input, writing to a new target in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, job.__name__)
    return job(
        spark,
        *inputs,
        f"{scratch_dir}/tables",
        f"{scratch_dir}/checkpoint",
        **job_kwargs,
    )

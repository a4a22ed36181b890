"""Run several streams concurrently, restart those that fail, and report metrics from each one's stored output."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import sql_columns
from tickwarden.operators.projection import union_by_name
from tickwarden.plans.ingest.frontend_actions import stream_frontend_actions
from tickwarden.plans.ingest.fund_transfers import stream_fund_transfers
from tickwarden.plans.ingest.market_ticks import stream_market_ticks
from tickwarden.plans.ingest.order_events import stream_order_events
from tickwarden.plans.ingest.social_sentiment import stream_social_sentiment
from tickwarden.plans.ingest.trading import stream_trades, stream_user_orders
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import (
    FRONTEND_ACTIONS,
    FUND_TRANSFERS,
    RAW_MESSAGES,
    TRADES,
    USER_ORDERS,
    Feed,
    Source,
)
from tickwarden.streaming.journal import Journal, read_errors, read_progress
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once
from tickwarden.workspace import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestStream:
    """A streaming `job`, its source `feed`, and the name of the `table` that stores its accepted rows."""

    name: str
    job: Callable[..., DataFrame]
    feed: Feed
    table: str


BUSINESS_STREAMS = (
    IngestStream("ingest_order_events", stream_order_events, RAW_MESSAGES, "orders"),
    IngestStream("ingest_market_ticks", stream_market_ticks, RAW_MESSAGES, "ticks"),
    IngestStream(
        "ingest_social_sentiment", stream_social_sentiment, RAW_MESSAGES, "sentiment"
    ),
    IngestStream("ingest_trades", stream_trades, TRADES, "trades"),
    IngestStream("ingest_user_orders", stream_user_orders, USER_ORDERS, "user_orders"),
    IngestStream(
        "ingest_frontend_actions", stream_frontend_actions, FRONTEND_ACTIONS, "actions"
    ),
    IngestStream(
        "ingest_fund_transfers", stream_fund_transfers, FUND_TRANSFERS, "transfers"
    ),
)


def stream_business_feeds(
    spark: SparkSession,
    sources: Mapping[str, Source | str] | Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    streams: Sequence[IngestStream] = BUSINESS_STREAMS,
    restarts: int = 3,
) -> DataFrame:
    """Run ingest streams concurrently and return the report from `build_stream_report`.

    `sources` maps stream names to sources, or is a directory of landed feeds. Each stream uses subdirectories
    of `target` and `checkpoint` named after it, and all log to `target/journal`. A failed stream is restarted
    up to `restarts` times while the others keep running, after which its error appears in the report.
    """

    def resolve_source(stream: IngestStream) -> Source | str:
        if isinstance(sources, Mapping):
            return sources[stream.name]
        return replace(
            Source.of(sources),
            location=stream.feed.location(Source.of(sources).location),
        )

    def run_with_retries(stream: IngestStream) -> None:
        stream_paths = f"{target}/{stream.name}", f"{checkpoint}/{stream.name}"
        run_options = replace(pace, journal=Journal(f"{target}/journal", stream.name))
        for attempt in range(restarts + 1):
            try:
                stream.job(spark, resolve_source(stream), *stream_paths, run_options)
                return
            except StreamingQueryException:
                logger.exception("stream %s failed", stream.name)
            except AnalysisException as error:
                logger.exception("stream %s could not start", stream.name)
                run_options.journal.record_failure(spark, error)
            if pace.stop.wait(pace.retry_seconds * 2**attempt):
                return

    run_concurrently(spark, [partial(run_with_retries, stream) for stream in streams])
    return build_stream_report(spark, target, streams)


def build_stream_report(
    spark: SparkSession, target: str, streams: Sequence[IngestStream] = BUSINESS_STREAMS
) -> DataFrame:
    """Report each stream's read, stored and rejected row counts, batch count, processing time and failures."""
    stream_names = [stream.name for stream in streams]
    failures = read_errors(spark, f"{target}/journal").filter("rows_lost IS NULL")
    metric_dfs = [
        spark.sql("SELECT 0L AS stored, 0L AS rejected").withColumn(
            "stream_name", F.explode(F.lit(stream_names))
        ),
        read_progress(spark, f"{target}/journal"),
        failures.selectExpr("stream_name", "struct(recorded_at, message) AS failure"),
    ]
    for stream in streams:
        for table_name, metric_name in (
            (stream.table, "stored"),
            ("quarantine", "rejected"),
            ("unreadable", "rejected"),
        ):
            if Table.is_at(spark, path := f"{target}/{stream.name}/{table_name}"):
                count_df = (
                    Table(spark, path).read().agg(F.count("*").alias(metric_name))
                )
                metric_dfs.append(
                    count_df.withColumn("stream_name", F.lit(stream.name))
                )
    agg_exprs = sql_columns(
        "nvl(sum(rows_read), 0) AS rows_read",
        "sum(stored) AS rows_stored",
        "sum(rejected) AS rows_rejected",
        "max(last_received_at) AS last_received_at",
        "count(batch_no) AS batches",
        "nvl(sum(duration_ms), 0) AS busy_ms",
        "count(failure) AS failures",
        "max(failure).message AS last_error",
    )
    return (
        union_by_name(metric_dfs)
        .filter(F.col("stream_name").isin(stream_names))
        .groupBy("stream_name")
        .agg(*agg_exprs)
    )


def monitor_ingest_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven business streams over all available data and report their progress, row counts and errors."""
    return run_once(stream_business_feeds, spark, data_dir)

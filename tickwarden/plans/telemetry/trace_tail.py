"""Live tail of the traces that match a property search, updated incrementally as their spans arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import in_range
from tickwarden.functions.values import sql_columns
from tickwarden.operators.ordered import OrderedFrame
from tickwarden.plans.telemetry.search import SPAN_FIELDS, matches_properties
from tickwarden.plans.telemetry.spans import ROUNDED_LATENCY_MS
from tickwarden.sinks.layout import by_day, partition_by_hash
from tickwarden.sinks.merge import insert_new, upsert
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.feeds import TRACE_SPANS, Source
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once, run_stream

DEFAULT_TRACE_SEARCH = "status:err build:canary -deployment.environment:staging"


def stream_trace_tail(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    search: str = DEFAULT_TRACE_SEARCH,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Maintain the traces that have a span matching `search` in `target/tail`, and return them newest first.

    A matching span must start in `[since, until)`. Any trace may match later, so `target/traces` stores
    a compact summary of every trace, and each micro-batch upserts its new spans into those summaries.
    """
    is_match = matches_properties(search, SPAN_FIELDS) & in_range(
        "start_time", since, until
    )
    spans_table = Table(spark, f"{target}/spans", by_day("start_time", "start_time"))
    traces_table = Table(
        spark, f"{target}/traces", partition_by_hash("trace_id", "trace_id")
    )
    tail_table = Table(spark, f"{target}/tail", by_day("newest.start_time"))

    def process_batch(spans: DataFrame, batch: Batch) -> None:
        insert_new(spans_table, spans, TRACE_SPANS.identity, batch)
        new_spans = spans_table.added_by(batch).selectExpr(
            "*", "nvl2(newest, 1L, 0L) AS matches", "1L AS spans"
        )
        upsert(traces_table, new_spans, ["trace_id"], _merge_summaries, batch)
        tail_table.amend(
            traces_table.added_by(batch).filter("matches > 0"),
            traces_table.removed_by(batch).filter("matches > 0"),
            batch,
        )

    span_details = F.expr(
        f"struct(start_time, span_id, service_name, status_code, {ROUNDED_LATENCY_MS} AS duration_ms, span_name)"
    )
    annotated_spans = TRACE_SPANS.stream(spark, source).select(
        *TRACE_SPANS.identity,
        "start_time",
        F.when(is_match, span_details).alias("newest"),
        F.expr(
            "if(nvl(parent_span_id, '') = '', struct(start_time, span_id, span_name), NULL) AS root"
        ),
    )
    run_stream(annotated_spans, process_batch, checkpoint, pace)
    ranked_traces = (
        OrderedFrame.of(
            tail_table.read(), [], [F.desc("newest.start_time"), "trace_id"]
        )
        .numbered("recency")
        .rows
    )
    span_fields = (
        "span_id",
        "start_time",
        "service_name",
        "status_code",
        "duration_ms",
        "span_name",
    )
    return ranked_traces.selectExpr(
        "trace_id",
        "recency",
        *(f"newest.{name}" for name in span_fields),
        "root.span_name AS root_name",
        "matches",
        "spans",
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("trace_id").agg(
        *sql_columns(
            "max(newest) AS newest",
            "min(root) AS root",
            "sum(matches) AS matches",
            "sum(spans) AS spans",
        )
    )


def live_trace_search(
    spark: SparkSession,
    data_dir: str,
    search: str = DEFAULT_TRACE_SEARCH,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the traces that have a span matching a property search, newest first, with root name and span count."""
    return run_once(
        stream_trace_tail,
        spark,
        TRACE_SPANS.location(data_dir),
        search=search,
        since=since,
        until=until,
    )

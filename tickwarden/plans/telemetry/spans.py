"""Shared SQL expressions and helpers for span analysis."""

from pyspark.sql import Column, DataFrame

from tickwarden.sources.feeds import TRACE_SPANS

HAS_FAILED = "status_code <=> 'Error'"
HAS_VALID_DURATION = "duration_ns >= 0"
LATENCY_MS = f"if({HAS_VALID_DURATION}, duration_ns / 1e6, NULL)"
ROUNDED_LATENCY_MS = (
    f"if({HAS_VALID_DURATION}, bigint(bround(duration_ns * 0.000001BD)), NULL)"
)
SLOW_SPAN_THRESHOLD_NS = 100_000_000


def deduplicate_spans(spans: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate spans, selecting only their ids and `columns` first to reduce shuffle size."""
    return spans.select(*TRACE_SPANS.identity, *columns).distinct()

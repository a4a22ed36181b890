"""Ingest trace spans and metric points into tables partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import first_failed_check, is_finite, null_to_empty
from tickwarden.sinks.layout import by_day
from tickwarden.sources.feeds import METRIC_POINTS, TRACE_SPANS, Source
from tickwarden.streaming.ingest import (
    IngestJob,
    Route,
    select_accepted,
    build_quarantine_route,
)
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once


def _sorted_entries(column_name: str) -> str:
    entries = f"map_entries(transform_values(coalesce({column_name}, map()), (key, value) -> coalesce(value, '')))"
    return f"sort_array({entries}) AS {column_name}"


TRACES = Route(
    "traces",
    by_day("start_time", "service_name", "span_name", "start_time"),
    TRACE_SPANS.identity,
    select_accepted(
        "trace_id",
        "span_id",
        "coalesce(parent_span_id, '') AS parent_span_id",
        "start_time",
        "duration_ns",
        "coalesce(service_name, '') AS service_name",
        "span_name",
        "coalesce(span_kind, '') AS span_kind",
        "coalesce(status_code, 'Unset') AS status_code",
        "coalesce(status_message, '') AS status_message",
        _sorted_entries("resource_attributes"),
        _sorted_entries("span_attributes"),
    ),
)
SPAN_QUARANTINE = build_quarantine_route("start_time", TRACE_SPANS.identity)

METRIC_KINDS = ("gauge", "sum", "histogram")
SERIES_KEYS = ("metric_name", "host_name", "series_labels")
# Metric points have no ID, so they are deduplicated on all columns.
POINT_KEYS = (
    "metric_kind",
    *SERIES_KEYS,
    "point_time",
    "reading",
    "bucket_counts",
    "explicit_bounds",
)


def _metric_route(kind: str) -> Route:
    def select_valid_points(checked_points: DataFrame) -> DataFrame:
        return checked_points.filter(
            f"reason IS NULL AND metric_kind = '{kind}'"
        ).select(*POINT_KEYS)

    return Route(
        f"metrics_{kind}",
        by_day("point_time", *SERIES_KEYS, "point_time"),
        POINT_KEYS,
        select_valid_points,
    )


METRICS = {kind: _metric_route(kind) for kind in METRIC_KINDS}
POINT_QUARANTINE = build_quarantine_route("point_time", POINT_KEYS)


def check_spans(spans: DataFrame) -> DataFrame:
    """Validate spans and add a rejection `reason` (null if valid)."""
    return spans.withColumn(
        "reason",
        first_failed_check(
            {"duration is missing or negative": F.expr("duration_ns >= 0")}
        ),
    )


def check_points(points: DataFrame) -> DataFrame:
    """Add a rejection `reason` and, for valid points, null out the columns their metric kind does not use."""
    is_histogram = F.col("metric_kind") == "histogram"
    has_valid_bounds = F.expr(
        """size(explicit_bounds) > 0
        AND forall(explicit_bounds, bound -> abs(bound) < double('inf'))
        AND forall(sequence(1, size(explicit_bounds)),
                   i -> (get(explicit_bounds, i) > get(explicit_bounds, i - 1)) IS NOT FALSE)"""
    )
    has_valid_counts = F.expr(
        "size(bucket_counts) = size(explicit_bounds) + 1 AND forall(bucket_counts, n -> n >= 0)"
    )
    checks = {
        "metric kind is unknown": F.col("metric_kind").isin(*METRIC_KINDS),
        "reading is not finite": is_histogram | is_finite("reading"),
        "bounds are not finite and rising": ~is_histogram | has_valid_bounds,
        "bucket counts do not fit the bounds": ~is_histogram | has_valid_counts,
    }
    is_rejected = F.col("reason").isNotNull()
    return points.withColumn("reason", first_failed_check(checks)).withColumns(
        {
            "series_labels": null_to_empty("series_labels"),
            "reading": F.when(is_rejected | ~is_histogram, F.col("reading")),
            "bucket_counts": F.when(is_rejected | is_histogram, F.col("bucket_counts")),
            "explicit_bounds": F.when(
                is_rejected | is_histogram, F.col("explicit_bounds")
            ),
        }
    )


def stream_trace_spans(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream spans into `target/traces` and `target/quarantine`, and return the stored spans."""
    traces_table, _ = IngestJob(
        TRACE_SPANS, check_spans, [TRACES, SPAN_QUARANTINE]
    ).run(spark, source, target, checkpoint, pace)
    return traces_table.read()


def stream_metric_points(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream points into one table per metric kind and a quarantine under `target`, and return all stored points."""
    job = IngestJob(METRIC_POINTS, check_points, [*METRICS.values(), POINT_QUARANTINE])
    gauge_table, sum_table, histogram_table, _ = job.run(
        spark, source, target, checkpoint, pace
    )
    return (
        gauge_table.read()
        .unionByName(sum_table.read())
        .unionByName(histogram_table.read())
    )


def ingest_trace_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate spans with a valid duration, filling missing values with defaults."""
    return run_once(stream_trace_spans, spark, TRACE_SPANS.location(data_dir))


def ingest_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate valid gauge, sum and histogram points."""
    return run_once(stream_metric_points, spark, METRIC_POINTS.location(data_dir))

"""Trace structure analysis, and correlation of traces with logs and host metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import MINUTE
from tickwarden.functions.values import is_finite, null_to_empty, sql_columns
from tickwarden.operators.forests import resolve_roots
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.ordered import OrderedFrame, running_max
from tickwarden.operators.projection import union_by_name
from tickwarden.operators.temporal import asof_join
from tickwarden.plans.telemetry.severity import IS_ERROR
from tickwarden.plans.telemetry.spans import (
    HAS_FAILED,
    HAS_VALID_DURATION,
    LATENCY_MS,
    SLOW_SPAN_THRESHOLD_NS,
    deduplicate_spans,
)
from tickwarden.sources.feeds import LOG_RECORDS, METRIC_POINTS, TRACE_SPANS


def build_call_trees(spans: DataFrame) -> DataFrame:
    """Resolve each span's position in its trace's call tree.

    `attachment` is `rooted` if the parent chain ends at a true root, `orphaned` if it ends at a span
    whose parent is missing, and `cyclic` if it enters a cycle.
    """
    nodes = deduplicate_spans(spans, "parent_span_id").selectExpr(
        "trace_id",
        "span_id AS node",
        "nullif(parent_span_id, '') AS parent",
        "1L AS weight",
    )
    return resolve_roots(nodes, ["trace_id"]).selectExpr(
        "trace_id",
        "node AS span_id",
        "CASE WHEN top IS NULL THEN 'cyclic' WHEN is_orphaned THEN 'orphaned' ELSE 'rooted' END AS attachment",
        "top AS top_span_id",
        "int(depth) AS depth",
        "subtree_weight - 1 AS descendants",
    )


def build_service_map(spans: DataFrame) -> DataFrame:
    """Aggregate call metrics per caller and callee, from spans whose parent belongs to another service."""
    distinct_spans = deduplicate_spans(
        spans,
        "parent_span_id",
        null_to_empty("service_name"),
        "status_code",
        "duration_ns",
    )
    parents = distinct_spans.selectExpr(
        "trace_id", "span_id AS parent_span_id", "service_name AS caller"
    )
    calls = null_safe_join(
        distinct_spans.filter("parent_span_id != ''"),
        parents,
        ["trace_id", "parent_span_id"],
        "inner",
    )
    return (
        calls.filter("caller != service_name")
        .groupBy("caller", F.col("service_name").alias("callee"))
        .agg(
            *sql_columns(
                "count(*) AS calls",
                "count(DISTINCT trace_id) AS traces",
                f"count_if({HAS_FAILED}) AS errors",
                f"avg({LATENCY_MS}) AS mean_ms",
                f"max({LATENCY_MS}) AS max_ms",
            )
        )
    )


def compute_self_time(spans: DataFrame) -> DataFrame:
    """Compute each operation's total duration and self time (time not spent waiting for child spans).

    Child spans may overlap, so each contributes only the time not already covered by earlier siblings.
    """
    parent_keys = ["trace_id", "parent_span_id"]
    span_intervals = deduplicate_spans(
        spans.filter(HAS_VALID_DURATION),
        "parent_span_id",
        null_to_empty("service_name"),
        "span_name",
        "start_time",
        "duration_ns",
    ).selectExpr(
        "*",
        "unix_micros(start_time) AS began",
        "unix_micros(start_time) + duration_ns div 1000 AS ended",
    )
    parents = span_intervals.selectExpr(
        "trace_id",
        "span_id AS parent_span_id",
        "struct(service_name, span_name, began, ended) AS parent",
    )
    child_intervals = null_safe_join(
        span_intervals.filter("parent_span_id NOT IN ('', span_id)"),
        parents,
        parent_keys,
        "inner",
    ).selectExpr(
        *parent_keys,
        "parent.service_name",
        "parent.span_name",
        "greatest(began, parent.began) AS began",
        "least(ended, parent.ended) AS ended",
    )
    child_coverage = (
        OrderedFrame.of(child_intervals, parent_keys, ["began", "ended"])
        .before(covered_until=running_max("ended"))
        .rows
    )
    durations = union_by_name(
        [
            span_intervals.selectExpr(
                "service_name", "span_name", "ended - began AS taken"
            ),
            child_coverage.selectExpr(
                "service_name",
                "span_name",
                "ended - greatest(began, covered_until) AS waited",
            ),
        ]
    )
    return durations.groupBy("service_name", "span_name").agg(
        *sql_columns(
            "count(taken) AS spans",
            "sum(taken) / 1e3 AS total_ms",
            "(sum(taken) - sum(greatest(waited, 0))) / 1e3 AS own_ms",
        )
    )


def link_logs_to_spans(logs: DataFrame, spans: DataFrame) -> DataFrame:
    """Count logs per span id and join the span details. `link` shows whether the span, only its trace, or neither matched."""
    log_counts = (
        logs.filter("trace_id != ''")
        .groupBy("trace_id", null_to_empty("span_id"))
        .agg(
            *sql_columns(
                "count(*) AS logs",
                f"count_if({IS_ERROR}) AS error_logs",
                "min(time_unix_nano) AS first_log_nano",
            )
        )
    )
    detail_cols = ["service_name", "span_name", "status_code", "duration_ns"]
    distinct_spans = deduplicate_spans(spans, *detail_cols).withColumn(
        "span_found", F.lit(True)
    )
    trace_statuses = spans.groupBy("trace_id").agg(
        F.expr(f"bool_or({HAS_FAILED}) AS failed")
    )
    return null_safe_join(
        log_counts.join(distinct_spans, ["trace_id", "span_id"], "left"),
        trace_statuses,
        ["trace_id"],
    ).selectExpr(
        *log_counts.columns,
        "CASE WHEN span_found THEN 'span' WHEN failed IS NOT NULL THEN 'trace' ELSE 'none' END AS link",
        *detail_cols,
        "coalesce(failed, false) AS trace_failed",
    )


def join_host_load_to_slow_spans(
    spans: DataFrame,
    metric_points: DataFrame,
    threshold_ns: int = SLOW_SPAN_THRESHOLD_NS,
    max_age: timedelta = MINUTE,
) -> DataFrame:
    """As-of join each slow span to its host's latest CPU utilization, to distinguish busy hosts from slow code."""
    slow_spans = deduplicate_spans(
        spans.filter(F.col("duration_ns") > threshold_ns),
        "start_time",
        "duration_ns",
        F.col("resource_attributes")["host.name"].alias("host_name"),
    )
    cpu_readings = (
        metric_points.filter(
            "metric_kind = 'gauge' AND metric_name = 'cpu.utilization'"
        )
        .filter(is_finite("reading"))
        .select("host_name", "point_time", "reading")
    )
    joined = asof_join(
        slow_spans,
        cpu_readings,
        ["host_name"],
        at="start_time",
        order=["point_time", "reading"],
        name="load",
        within=max_age,
    )
    return joined.selectExpr(
        *slow_spans.columns,
        "load.point_time AS measured_at",
        "load.reading AS cpu_utilization",
    )


def span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the depth, topmost ancestor and descendant count of every span."""
    return build_call_trees(TRACE_SPANS.read(spark, data_dir))


def service_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls, errors and latency between each pair of services."""
    return build_service_map(TRACE_SPANS.read(spark, data_dir))


def operation_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operation's self time: its duration excluding time spent in child spans."""
    return compute_self_time(TRACE_SPANS.read(spark, data_dir))


def correlate_logs_with_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logs written in each span, including logs whose span or trace is missing."""
    return link_logs_to_spans(
        LOG_RECORDS.read(spark, data_dir), TRACE_SPANS.read(spark, data_dir)
    )


def slow_spans_host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spans longer than 100 ms, with their host's CPU utilization as of the span start."""
    return join_host_load_to_slow_spans(
        TRACE_SPANS.read(spark, data_dir), METRIC_POINTS.read(spark, data_dir)
    )

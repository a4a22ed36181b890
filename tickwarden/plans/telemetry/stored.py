"""Time-range searches and dashboards over the telemetry tables written by the ingest streams."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    as_utc,
    interval_sql,
    window_start,
)
from tickwarden.operators.percentiles import exact_percentiles
from tickwarden.operators.projection import union_by_name
from tickwarden.plans.ingest.logs import IDENTITY, stream_logs
from tickwarden.plans.ingest.telemetry import stream_metric_points, stream_trace_spans
from tickwarden.plans.telemetry.search import matches_properties
from tickwarden.plans.telemetry.severity import IS_ERROR
from tickwarden.plans.telemetry.spans import LATENCY_MS
from tickwarden.plans.upkeep.exports import format_csv_line, write_lines
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import METRIC_POINTS, RAW_MESSAGES, TRACE_SPANS
from tickwarden.workspace import materialize, new_scratch_path, run_concurrently

DEFAULT_START_TIME = datetime(2026, 3, 17, 6, tzinfo=UTC)
DEFAULT_END_TIME = datetime(2026, 3, 19, 18, tzinfo=UTC)
DEFAULT_LOG_SEARCH = "http.status:50 -level:debug"

# The ingest job and source feed of each signal, keyed by its target subdirectory in the telemetry directory.
SIGNALS = {
    "logs": (stream_logs, RAW_MESSAGES),
    "spans": (stream_trace_spans, TRACE_SPANS),
    "metrics": (stream_metric_points, METRIC_POINTS),
}
LOGS = "logs/logs"
SPANS = "spans/traces"
GAUGES = "metrics/metrics_gauge"
SERIES_WINDOW_KEYS = ("series_name", "window_start")

# Aggregates rows by `SERIES_WINDOW_KEYS`, returning `samples` and `observed` for each group.
Measure = Callable[[DataFrame], DataFrame]


def aggregate(agg_expr: str) -> Measure:
    return lambda df: df.groupBy(*SERIES_WINDOW_KEYS).agg(
        F.count("*").alias("samples"), F.expr(f"double({agg_expr}) AS observed")
    )


def percentile(value_expr: str, quantile: float) -> Measure:
    return lambda df: exact_percentiles(
        df,
        SERIES_WINDOW_KEYS,
        value_expr,
        {"observed": quantile},
        sums={"samples": "1L"},
    )


@dataclass(frozen=True)
class Panel:
    """A dashboard panel that applies `measure` to the `source` table rows matching `filter`, one series per `group` value.

    `filter` and `group` are SQL expressions. Empty windows are filled with `when_empty`.
    """

    name: str
    source: str
    filter: str
    measure: Measure
    group: str
    when_empty: float | None = None


PANELS = (
    Panel(
        "error_logs",
        LOGS,
        IS_ERROR,
        aggregate("count(*)"),
        "service_name",
        when_empty=0.0,
    ),
    Panel(
        "p95_latency",
        SPANS,
        "span_kind = 'Server'",
        percentile(LATENCY_MS, 0.95),
        "service_name",
    ),
    Panel(
        "cpu_load",
        GAUGES,
        "metric_name = 'cpu.utilization'",
        aggregate("avg(reading)"),
        "host_name",
    ),
)


def read_telemetry_table(
    spark: SparkSession,
    table: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read a stored telemetry table over `[since, until)`, scanning only the daily partitions in that range.

    Attributes are converted to maps, as in the landed feeds, so the result works with every search, chart and export.
    """
    df = Table(spark, table).read_between(since, until)
    return df.withColumns(
        {
            name: F.map_from_entries(name)
            for name in df.columns
            if name.endswith("_attributes")
        }
    )


def export_log_search(
    spark: SparkSession,
    table: str,
    target: str,
    search: str = DEFAULT_LOG_SEARCH,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Search a stored logs table by `field:value` terms and write the matches as CSV to the new directory `target`."""
    matched_logs = read_telemetry_table(spark, table, since, until).filter(
        matches_properties(search)
    )
    lines = matched_logs.select(
        "time_unix_nano",
        *IDENTITY,
        "event_time",
        "service_name",
        format_csv_line().alias("csv_line"),
    )
    return write_lines(lines, ["time_unix_nano", *IDENTITY], target).drop(
        "time_unix_nano"
    )


def build_dashboard(
    spark: SparkSession,
    tables: str,
    target: str,
    since: datetime,
    until: datetime,
    grain: timedelta = HOUR,
    panels: Sequence[Panel] = PANELS,
) -> DataFrame:
    """Compute each panel's gap-filled time series from the tables under `tables` and write them to the new path `target`."""
    since, until = as_utc(since), as_utc(until)
    if since >= until or grain <= timedelta(0):
        raise ValueError("the range and the grain must be longer than nothing")
    window_starts = F.sequence(
        F.lit(since - (since - EPOCH) % grain),
        F.lit(until - MICROSECOND),
        F.expr(interval_sql(grain)),
    )

    def compute_panel(panel: Panel) -> DataFrame:
        path = f"{tables}/{panel.source}"
        key_cols = {"series_name": F.expr(f"nvl(string({panel.group}), '')")}
        key_cols["window_start"] = window_start(Table(spark, path).layout.time, grain)
        df = (
            read_telemetry_table(spark, path, since, until)
            .filter(panel.filter)
            .withColumns(key_cols)
        )
        points = materialize(panel.measure(df))
        time_spine = (
            points.select("series_name")
            .distinct()
            .withColumn("window_start", F.explode(window_starts))
        )
        return time_spine.join(points, list(SERIES_WINDOW_KEYS), "left").select(
            F.lit(panel.name).alias("panel"),
            *SERIES_WINDOW_KEYS,
            F.expr("nvl(samples, 0) AS samples"),
            F.nvl2("samples", "observed", F.lit(panel.when_empty)).alias("observed"),
        )

    return materialize(
        union_by_name(
            run_concurrently(spark, [partial(compute_panel, panel) for panel in panels])
        ),
        target,
    )


def _ingest_signals(spark: SparkSession, data_dir: str, signals: Sequence[str]) -> str:
    """Ingest `signals` from `data_dir` into a new telemetry directory and return its path."""
    telemetry_dir = new_scratch_path(spark, "telemetry")

    def ingest_signal(signal: str) -> None:
        job, feed = SIGNALS[signal]
        job(
            spark,
            feed.location(data_dir),
            f"{telemetry_dir}/{signal}",
            f"{telemetry_dir}/checkpoints/{signal}",
        )

    run_concurrently(spark, [partial(ingest_signal, signal) for signal in signals])
    return telemetry_dir


def query_stored_logs(
    spark: SparkSession,
    data_dir: str,
    search: str = DEFAULT_LOG_SEARCH,
    since: datetime = DEFAULT_START_TIME,
    until: datetime = DEFAULT_END_TIME,
) -> DataFrame:
    """Ingest the log requests, then return the stored logs that match a search and time range as CSV lines."""
    telemetry_dir = _ingest_signals(spark, data_dir, ["logs"])
    return export_log_search(
        spark, f"{telemetry_dir}/{LOGS}", f"{telemetry_dir}/csv", search, since, until
    )


def chart_stored_telemetry(
    spark: SparkSession,
    data_dir: str,
    since: datetime = DEFAULT_START_TIME,
    until: datetime = DEFAULT_END_TIME,
    grain: timedelta = HOUR,
) -> DataFrame:
    """Ingest logs, spans and metrics, then chart error logs, latency and CPU utilization from the stored tables."""
    telemetry_dir = _ingest_signals(spark, data_dir, list(SIGNALS))
    return build_dashboard(
        spark, telemetry_dir, f"{telemetry_dir}/dashboard", since, until, grain
    )

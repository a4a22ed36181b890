"""Time series charts grouped by a high-cardinality attribute."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import HOUR, window_start
from tickwarden.plans.telemetry.severity import IS_ERROR
from tickwarden.plans.telemetry.spans import HAS_FAILED, LATENCY_MS, deduplicate_spans
from tickwarden.sources.feeds import LOG_RECORDS, TRACE_SPANS

OTHER_SERIES = "(other)"
LOG_MEASURES = {
    "logs": "count(*)",
    "error_logs": f"count_if({IS_ERROR})",
    "services": "count(DISTINCT service_name)",
}
SPAN_COUNTS = {
    "spans": "count(*)",
    "errors": f"count_if({HAS_FAILED})",
    "traces": "count(DISTINCT trace_id)",
}
SPAN_LATENCIES = {
    "min_ms": f"min({LATENCY_MS})",
    "mean_ms": f"avg({LATENCY_MS})",
    "max_ms": f"max({LATENCY_MS})",
}


def build_chart_series(
    df: DataFrame,
    time_col: str,
    group_col: Column,
    measures: Mapping[str, str],
    grain: timedelta,
    top_n: int,
) -> DataFrame:
    """Compute SQL aggregates per window for the `top_n` most frequent values of `group_col`, with the rest as series 0.

    Rows with a null group value are dropped. Every series has a point in each window that contains data;
    its measures are null where it has no rows.
    """
    keyed_df = df.withColumn("_value", group_col).filter("_value IS NOT NULL")
    top_counts = (
        keyed_df.groupBy("_value")
        .count()
        .orderBy(F.desc("count"), "_value")
        .take(top_n + 1)
    )
    top_values = [value for value, _ in top_counts[:top_n]]
    all_series = F.sequence(
        F.lit(0 if len(top_counts) > top_n else 1), F.lit(len(top_values))
    )

    series_no = F.array_position(
        F.lit(top_values).cast("array<string>"), F.col("_value")
    ).cast("int")
    point = F.struct(
        *(F.expr(measure).alias(name) for name, measure in measures.items())
    )
    return (
        keyed_df.groupBy(series_no.alias("series_no"), window_start(time_col, grain))
        .agg(point.alias("point"))
        .groupBy("window_start")
        .agg(
            F.expr("map_from_entries(collect_list(struct(series_no, point))) AS points")
        )
        .withColumn("series_no", F.explode(all_series))
        .withColumn(
            "series_name", F.get(F.lit([OTHER_SERIES, *top_values]), "series_no")
        )
        .withColumn("point", F.expr("points[series_no]"))
        .select("series_no", "window_start", "series_name", "point.*")
    )


def chart_logs(
    logs: DataFrame,
    attribute: str = "client.id",
    grain: timedelta = HOUR,
    top_n: int = 10,
) -> DataFrame:
    """Build chart series of log, error and service counts, grouped by a log attribute."""
    return build_chart_series(
        logs,
        LOG_RECORDS.time,
        F.col("log_attributes")[attribute],
        LOG_MEASURES,
        grain,
        top_n,
    ).fillna(0)


def chart_spans(
    spans: DataFrame,
    attribute: str = "http.route",
    grain: timedelta = HOUR,
    top_n: int = 5,
) -> DataFrame:
    """Build chart series of call counts, error counts and latency, grouped by a span attribute."""
    attribute_value = F.col("span_attributes")[attribute]
    distinct_spans = deduplicate_spans(
        spans.filter(attribute_value.isNotNull()),
        attribute_value.alias("value"),
        "start_time",
        "status_code",
        "duration_ns",
    )
    points = build_chart_series(
        distinct_spans,
        "start_time",
        F.col("value"),
        SPAN_COUNTS | SPAN_LATENCIES,
        grain,
        top_n,
    )
    return points.fillna(0, list(SPAN_COUNTS))


def chart_top_groups(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    until: datetime | None = None,
    attribute: str = "client.id",
    grain: timedelta = HOUR,
) -> DataFrame:
    """Return hourly log volume for the ten busiest clients and for all others combined."""
    return chart_logs(LOG_RECORDS.read(spark, data_dir, since, until), attribute, grain)


def chart_route_latency(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    until: datetime | None = None,
    attribute: str = "http.route",
    grain: timedelta = HOUR,
) -> DataFrame:
    """Return hourly calls, errors and latency for the five busiest HTTP routes and for all others combined."""
    return chart_spans(
        TRACE_SPANS.read(spark, data_dir, since, until), attribute, grain
    )

"""Metric aggregations: gauge downsampling, counter rates and histogram percentiles."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden.functions.times import HOUR, MINUTE, seconds_between, window_start
from tickwarden.functions.values import (
    is_finite,
    is_non_negative,
    null_to_empty,
    sql_columns,
)
from tickwarden.operators.ordered import OrderedFrame, running_max
from tickwarden.plans.ingest.telemetry import METRICS, SERIES_KEYS, check_points
from tickwarden.plans.telemetry.latency import PERCENTILES
from tickwarden.sources.feeds import METRIC_POINTS, Source
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once
from tickwarden.streaming.views import WindowedView

DEFAULT_WINDOW_SIZE = 5 * MINUTE


def _select_valid_readings(points: DataFrame, metric_kind: str) -> DataFrame:
    valid_points = points.filter(
        (F.col("metric_kind") == metric_kind) & is_finite("reading")
    )
    return valid_points.select(
        "metric_name",
        "host_name",
        null_to_empty("series_labels"),
        "point_time",
        "reading",
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*SERIES_KEYS, "point_time").agg(
        F.max("reading").alias("reading")
    )


def build_gauge_view(width: timedelta = DEFAULT_WINDOW_SIZE) -> WindowedView:
    """Build a view of the last, minimum, maximum and mean reading per gauge series and window."""

    def downsample(readings: DataFrame) -> DataFrame:
        grouped_readings = _deduplicate_readings(readings).groupBy(
            *SERIES_KEYS, window_start("point_time", width)
        )
        return grouped_readings.agg(
            *sql_columns(
                "max_by(reading, point_time) AS last_reading",
                "min(reading) AS min_reading",
                "max(reading) AS max_reading",
                "avg(reading) AS mean_reading",
                "count(*) AS points",
            )
        )

    return WindowedView(
        select=lambda points: _select_valid_readings(points, "gauge"),
        identity=(*SERIES_KEYS, "point_time", "reading"),
        summarize=downsample,
        keys=SERIES_KEYS,
        fact_time="point_time",
        block=width,
    )


def stream_gauges(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    width: timedelta = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Incrementally update the gauge view under `target` and return its contents."""
    return build_gauge_view(width).run(
        METRIC_POINTS.stream(spark, source), target, checkpoint, pace
    )


def compute_counter_increases(
    points: DataFrame, width: timedelta = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute the increase and rate of each cumulative counter per window. A decrease is treated as a reset to 0."""
    readings = _deduplicate_readings(
        _select_valid_readings(points.filter(is_non_negative("reading")), "sum")
    )
    ordered_readings = OrderedFrame.of(readings, SERIES_KEYS, ["point_time"])
    reading_pairs = ordered_readings.before(
        previous=running_max("struct(point_time, reading)")
    ).rows.filter("previous IS NOT NULL")
    increase = F.expr(
        "sum(if(reading < previous.reading, reading, reading - previous.reading))"
    )
    return reading_pairs.groupBy(*SERIES_KEYS, window_start("point_time", width)).agg(
        increase.alias("increase"),
        F.expr("count_if(reading < previous.reading) AS resets"),
        (increase / F.sum(seconds_between("previous.point_time", "point_time"))).alias(
            "rate_per_second"
        ),
    )


def merge_histograms(points: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Merge histograms with identical bucket bounds across hosts per window, and estimate their percentiles."""
    group_keys = ["metric_name", "series_labels", "explicit_bounds", "window_start"]
    buckets = (
        METRICS["histogram"]
        .pick(check_points(points))
        .distinct()
        .select(
            *group_keys[:-1],
            window_start("point_time", width),
            F.posexplode("bucket_counts").alias("bucket", "n"),
        )
        .groupBy(*group_keys, "bucket")
        .agg(F.sum("n").alias("n"))
    )
    histogram_window = Window.partitionBy(*group_keys)
    cumulative_buckets = buckets.withColumns(
        {
            "through": F.sum("n").over(histogram_window.orderBy("bucket")),
            "total": F.sum("n").over(histogram_window),
        }
    )
    return cumulative_buckets.groupBy(*group_keys).agg(
        *sql_columns(
            "sort_array(collect_list(struct(bucket, n))).n AS bucket_counts",
            "sum(n) AS observations",
            *(
                f"{_build_percentile_sql(quantile)} AS {name}"
                for name, quantile in PERCENTILES.items()
            ),
        )
    )


def _build_percentile_sql(quantile: float) -> str:
    """Build SQL that interpolates within the target rank's bucket. The unbounded last bucket yields its lower bound."""
    target_rank = f"{quantile}BD * total"
    lower_bound = (
        "coalesce(get(explicit_bounds, bucket - 1), least(0D, explicit_bounds[0]))"
    )
    upper_bound = f"coalesce(get(explicit_bounds, bucket), {lower_bound})"
    fraction = f"try_divide(double({target_rank} - (through - n)), n)"
    contains_rank = f"{target_rank} > through - n AND {target_rank} <= through"
    return f"max({lower_bound} + {fraction} * ({upper_bound} - {lower_bound})) FILTER (WHERE {contains_rank})"


def gauge_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gauges downsampled to five-minute windows."""
    return run_once(stream_gauges, spark, METRIC_POINTS.location(data_dir))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counter increases and rates per five-minute window."""
    return compute_counter_increases(METRIC_POINTS.read(spark, data_dir))


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly percentiles for each histogram metric across all hosts."""
    return merge_histograms(METRIC_POINTS.read(spark, data_dir))

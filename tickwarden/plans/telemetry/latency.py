"""Service latency, error rates and outlier analysis from trace spans."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden.functions.text import ascii_lower
from tickwarden.functions.times import DAY, HOUR, MINUTE, window_start
from tickwarden.functions.values import null_to_empty, sql_columns
from tickwarden.operators.ordered import OrderedFrame
from tickwarden.operators.percentiles import exact_percentiles
from tickwarden.operators.selection import top_n_distinct_per_key
from tickwarden.plans.telemetry.spans import (
    HAS_FAILED,
    HAS_VALID_DURATION,
    LATENCY_MS,
    SLOW_SPAN_THRESHOLD_NS,
    ROUNDED_LATENCY_MS,
    deduplicate_spans,
)
from tickwarden.sources.feeds import TRACE_SPANS

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Regex replacements that normalize a database statement, applied in order: strings, numbers, whitespace, lists.
STATEMENT_REWRITES = (
    (r"(?:'[^']*+')++", "?"),
    (r"(?<!\w)\d++(?:\.\d++)?(?!\w)", "?"),
    (r"\s+", " "),
    (r"\( ?\?(?: ?, ?\?)*+ ?\)", "(?)"),
)


def slowest_spans(spans: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each service's slowest spans with the columns of the default trace view."""
    valid_spans = spans.filter(HAS_VALID_DURATION).select(
        *TRACE_SPANS.identity,
        null_to_empty("service_name"),
        "start_time",
        "status_code",
        "duration_ns",
        "span_name",
    )
    slowest = top_n_distinct_per_key(
        valid_spans,
        ["service_name"],
        [F.desc("duration_ns"), "trace_id", "span_id"],
        top_n,
        "slow_rank",
    )
    return slowest.selectExpr(
        "service_name",
        "slow_rank",
        "trace_id",
        "span_id",
        "start_time",
        "status_code",
        f"{ROUNDED_LATENCY_MS} AS duration_ms",
        "span_name",
    )


def operation_performance(spans: DataFrame, width: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute request rate, error rate and exact latency percentiles per service, operation and window."""
    group_keys = ["service_name", "span_name", "window_start"]
    distinct_spans = deduplicate_spans(
        spans,
        null_to_empty("service_name"),
        "span_name",
        window_start("start_time", width),
        "status_code",
        "duration_ns",
    )
    sum_exprs = {
        "requests": "1L",
        "errors": f"int({HAS_FAILED})",
        "timed": f"int({HAS_VALID_DURATION})",
        "total_ms": LATENCY_MS,
    }
    quantiles = {f"{name}_ms": quantile for name, quantile in PERCENTILES.items()}
    return exact_percentiles(
        distinct_spans, group_keys, LATENCY_MS, quantiles, sum_exprs
    ).selectExpr(
        *group_keys,
        "requests",
        f"requests / {width.total_seconds()}D AS requests_per_second",
        "errors / requests AS error_share",
        "try_divide(total_ms, timed) AS mean_ms",
        *quantiles,
    )


def sketched_latencies(spans: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate hourly and daily latency percentiles per service using fixed-size, mergeable sketches."""
    windows = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), window_start("start_time", width))
            for grain, width in (("hour", HOUR), ("day", DAY))
        )
    )
    valid_spans = deduplicate_spans(
        spans.filter(HAS_VALID_DURATION),
        null_to_empty("service_name"),
        "start_time",
        "duration_ns",
    )
    estimates = F.percentile_approx(
        "duration_ns", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        valid_spans.select("service_name", F.inline(windows), "duration_ns")
        .groupBy("service_name", "grain", "window_start")
        .agg(F.count("*").alias("spans"), estimates.alias("estimates"))
        .withColumns(
            {
                f"{name}_ns": F.col("estimates")[index]
                for index, name in enumerate(PERCENTILES)
            }
        )
        .drop("estimates")
    )


def normalize_statement(statement: Column) -> Column:
    """Replace a database statement's literals with placeholders so that queries of the same shape share a pattern."""
    for pattern, replacement in STATEMENT_REWRITES:
        statement = F.regexp_replace(statement, pattern, replacement)
    return ascii_lower(F.trim(statement))


def statement_pattern_stats(spans: DataFrame) -> DataFrame:
    """Aggregate calls, errors and duration per statement pattern, ranked by total duration."""
    statement = F.col("span_attributes")["db.statement"]
    db_spans = deduplicate_spans(
        spans.filter(HAS_VALID_DURATION).filter(statement.isNotNull()),
        normalize_statement(statement).alias("query_pattern"),
        "status_code",
        "duration_ns",
    )
    pattern_stats = db_spans.groupBy("query_pattern").agg(
        *sql_columns(
            "count(*) AS calls",
            f"count_if({HAS_FAILED}) AS errors",
            "sum(duration_ns) AS total_ns",
            "max(duration_ns) AS max_ns",
            "avg(duration_ns) / 1e6 AS mean_ms",
        )
    )
    return (
        OrderedFrame.of(pattern_stats, [], [F.desc("total_ns"), "query_pattern"])
        .numbered("time_rank")
        .rows
    )


def rank_outlier_attributes(
    spans: DataFrame, is_outlier: Column | None = None, top_n: int = 50
) -> DataFrame:
    """Return the attribute values whose relative frequency differs most between outliers and all other spans.

    By default, outliers are failed or slow spans. Pass `is_outlier` to use a different condition.
    """
    if is_outlier is None:
        is_outlier = F.expr(f"{HAS_FAILED} OR duration_ns > {SLOW_SPAN_THRESHOLD_NS}")
    flagged_spans = spans.withColumn("is_outlier", F.coalesce(is_outlier, F.lit(False)))
    count_exprs = sql_columns(
        "count_if(is_outlier) AS outlier_spans",
        "count_if(NOT is_outlier) AS baseline_spans",
    )
    outlier_total, baseline_total = (
        max(total, 1)
        for total in deduplicate_spans(flagged_spans, "is_outlier")
        .agg(*count_exprs)
        .first()
    )

    attribute_cols = ["attribute_scope", "attribute_key", "attribute_value"]
    attribute_counts = (
        flagged_spans.dropDuplicates(list(TRACE_SPANS.identity))
        .selectExpr(
            "is_outlier",
            "stack(2, 'span', span_attributes, 'resource', resource_attributes) AS (scope, map)",
        )
        .selectExpr(
            "is_outlier",
            "scope AS attribute_scope",
            "explode(map) AS (attribute_key, attribute_value)",
        )
        .filter("attribute_value IS NOT NULL")
        .groupBy(*attribute_cols)
        .agg(*count_exprs)
    )
    # Cross-multiply as decimals to compare frequency differences without rounding error.
    order_cols = [
        F.expr(
            f"abs(outlier_spans * {baseline_total}BD - baseline_spans * {outlier_total}BD)"
        ).desc(),
        *attribute_cols,
    ]
    return (
        attribute_counts.orderBy(*order_cols)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*order_cols)).alias("delta_rank"),
            "*",
            (F.col("outlier_spans") / outlier_total).alias("outlier_share"),
            (F.col("baseline_spans") / baseline_total).alias("baseline_share"),
        )
    )


def list_slowest_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 slowest spans for each service."""
    return slowest_spans(TRACE_SPANS.read(spark, data_dir))


def service_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request rate, error rate and exact latency percentiles per operation and five-minute window."""
    return operation_performance(TRACE_SPANS.read(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate hourly and daily latency percentiles per service."""
    return sketched_latencies(TRACE_SPANS.read(spark, data_dir))


def db_query_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return database statement patterns ranked by total duration."""
    return statement_pattern_stats(TRACE_SPANS.read(spark, data_dir))


def event_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 attribute values that best distinguish slow or failed spans from the baseline."""
    return rank_outlier_attributes(TRACE_SPANS.read(spark, data_dir))

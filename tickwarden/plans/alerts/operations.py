"""Operational alerts for the venue's services: built-in health warnings and saved-search rules."""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.times import HOUR, MINUTE, interval_sql, window_start
from tickwarden.functions.values import null_to_empty, sql_columns
from tickwarden.operators.projection import union_by_name
from tickwarden.plans.alerts.recording import record_alerts
from tickwarden.plans.telemetry.severity import IS_ERROR, IS_FATAL
from tickwarden.plans.telemetry.spans import HAS_FAILED, LATENCY_MS, deduplicate_spans
from tickwarden.sources.feeds import LOG_RECORDS, TRACE_SPANS
from tickwarden.workspace import new_scratch_path

SERVICE_WINDOW_KEYS = ["service_name", "window_start"]
SEARCH_SOURCES = {"logs": LOG_RECORDS, "spans": TRACE_SPANS}
COMPARISONS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


def service_warnings(
    spans: DataFrame,
    logs: DataFrame,
    min_spans: int = 20,
    max_error_rate: float = 0.05,
    width: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Return windows in which a service has a high span error rate or a fatal log. Both together are critical."""
    span_counts = (
        deduplicate_spans(
            spans,
            null_to_empty("service_name"),
            window_start("start_time", width),
            "status_code",
        )
        .groupBy(*SERVICE_WINDOW_KEYS)
        .agg(
            *sql_columns("count(*) AS spans", f"count_if({HAS_FAILED}) AS failed_spans")
        )
    )
    log_counts = (
        logs.filter(IS_ERROR)
        .groupBy(null_to_empty("service_name"), window_start(LOG_RECORDS.time, width))
        .agg(
            *sql_columns(
                f"count_if(NOT {IS_FATAL}) AS error_logs",
                f"count_if({IS_FATAL}) AS fatal_logs",
            )
        )
    )
    is_failing = F.expr(
        f"spans >= {min_spans} AND failed_spans > {max_error_rate}BD * spans"
    )
    has_fatal = F.col("fatal_logs") > 0
    warnings = (
        span_counts.join(log_counts, SERVICE_WINDOW_KEYS, "full")
        .fillna(0)
        .filter(is_failing | has_fatal)
    )
    return warnings.withColumn(
        "severity", F.when(is_failing & has_fatal, "critical").otherwise("warning")
    )


@dataclass(frozen=True)
class SearchRule:
    """Fires when `measure`, a SQL aggregate over the rows matching `filter`, crosses `threshold`.

    The aggregate is computed per service and `window`. With `watch_silence`, empty windows between a
    service's first and last non-empty windows are filled with 0.
    """

    name: str
    source: str
    filter: str
    measure: str
    window: timedelta
    comparison: str
    threshold: float
    watch_silence: bool = False

    def __post_init__(self) -> None:
        checks = {
            f"the source must be one of {list(SEARCH_SOURCES)}": self.source
            in SEARCH_SOURCES,
            f"the comparison must be one of {list(COMPARISONS)}": self.comparison
            in COMPARISONS,
            "the window must be longer than nothing": self.window > timedelta(0),
            "the threshold must be finite": math.isfinite(self.threshold),
        }
        for message, is_valid in checks.items():
            if not is_valid:
                raise ValueError(f"rule {self.name!r}: {message}")

    def alerts(self, df: DataFrame) -> DataFrame:
        """Return the windows that fire. Raise `ValueError` if `filter` or `measure` is invalid for the source."""
        feed = SEARCH_SOURCES[self.source]
        try:
            filtered = df.filter(self.filter)
            filtered = (
                filtered.dropDuplicates(list(feed.identity))
                if feed.identity
                else filtered
            )
            grouped = filtered.groupBy(
                null_to_empty("service_name"), window_start(feed.time, self.window)
            )
            observed = grouped.agg(
                F.expr(self.measure).cast("double").alias("observed")
            )
        except AnalysisException as error:
            raise ValueError(f"rule {self.name!r}: {error.getMessage()}") from error
        if self.watch_silence:
            observed = self._with_silent_windows(observed)
        return observed.filter(
            COMPARISONS[self.comparison](F.col("observed"), self.threshold)
        ).select(
            F.lit(self.name).alias("rule_name"),
            "*",
            F.lit(float(self.threshold)).alias("threshold"),
        )

    def _with_silent_windows(self, observed: DataFrame) -> DataFrame:
        time_spine = (
            observed.groupBy("service_name")
            .agg(
                *sql_columns("min(window_start) AS first", "max(window_start) AS last")
            )
            .selectExpr(
                "service_name",
                f"explode(sequence(first, last, {interval_sql(self.window)})) AS window_start",
            )
        )
        return time_spine.join(observed, SERVICE_WINDOW_KEYS, "left").fillna(
            0.0, ["observed"]
        )


SEARCH_RULES = (
    SearchRule("error_burst", "logs", IS_ERROR, "count(*)", 5 * MINUTE, ">=", 3),
    SearchRule(
        "slow_calls",
        "spans",
        "span_kind = 'Server'",
        f"avg({LATENCY_MS})",
        5 * MINUTE,
        ">",
        50,
    ),
    SearchRule(
        "silent_service", "logs", "true", "count(*)", HOUR, "<", 1, watch_silence=True
    ),
)


def run_search_rules(
    sources: Mapping[str, DataFrame],
    target: str,
    rules: Sequence[SearchRule] = SEARCH_RULES,
) -> DataFrame:
    """Evaluate the rules on `logs` and `spans`, record their alerts under `target`, and return the active alerts.

    Every rule is validated against its source before any rule runs.
    """
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each its own name")
    alerts = union_by_name(rule.alerts(sources[rule.source]) for rule in rules)
    return record_alerts(
        alerts,
        ["rule_name", *SERVICE_WINDOW_KEYS],
        target,
        [rule.name for rule in rules],
    )


def system_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute windows in which a service failed over 5% of 20 or more spans, or logged a fatal error."""
    return service_warnings(
        TRACE_SPANS.read(spark, data_dir), LOG_RECORDS.read(spark, data_dir)
    )


def saved_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for error bursts, slow calls and gaps in service logs."""
    sources = {
        name: feed.read(spark, data_dir) for name, feed in SEARCH_SOURCES.items()
    }
    return run_search_rules(sources, new_scratch_path(spark, "search_alerts"))

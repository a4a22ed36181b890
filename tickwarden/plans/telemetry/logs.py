"""Views of stored logs: the live tail, message patterns and search facets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.text import normalize_whitespace
from tickwarden.functions.values import null_to_empty, sql_columns
from tickwarden.operators.selection import top_n_per_key
from tickwarden.plans.telemetry.severity import IS_ERROR
from tickwarden.sinks.layout import partition_by_hash
from tickwarden.sinks.merge import merge_and_overwrite_partitions
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.feeds import LOG_RECORDS, Source
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once, run_stream

TAIL_LAYOUT = partition_by_hash("service_name", "service_name", "recency")
VARIABLE_TOKEN_PATTERN = r'"[^"]*+"|(?<!\w)[A-Za-z_]*+\d\w*+'
# This many counters keep the frequent-items sketch's error below 0.1% of the input row count.
FACET_SKETCH_SIZE = 6000


def get_latest_logs(logs: DataFrame, length: int = 200) -> DataFrame:
    """Return each service's latest logs with the columns of the default log view and a 1-based `recency` rank."""
    lines = logs.select(
        null_to_empty("service_name"),
        "time_unix_nano",
        null_to_empty("severity_text"),
        null_to_empty("body"),
    )
    latest_logs = top_n_per_key(
        lines,
        ["service_name"],
        [F.desc("time_unix_nano"), "severity_text", "body"],
        length,
        "recency",
    )
    return latest_logs.selectExpr(
        "service_name",
        "recency",
        "time_unix_nano",
        f"{LOG_RECORDS.time} AS event_time",
        "severity_text",
        "body",
    )


def stream_log_tail(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    length: int = 200,
    cursor: int | None = None,
) -> DataFrame:
    """Maintain each service's latest logs in `target/tail`, skipping any at or before `cursor` (Unix nanoseconds)."""
    tail_table = Table(spark, f"{target}/tail", TAIL_LAYOUT)

    def process_batch(logs: DataFrame, batch: Batch) -> None:
        merge_and_overwrite_partitions(
            tail_table, logs, lambda df: get_latest_logs(df, length), batch
        )

    logs = LOG_RECORDS.stream(spark, source)
    run_stream(
        logs if cursor is None else logs.filter(F.col("time_unix_nano") > cursor),
        process_batch,
        checkpoint,
        pace,
    )
    return tail_table.read()


def summarize_log_patterns(logs: DataFrame) -> DataFrame:
    """Group logs by service and message pattern, with counts and first and last seen times.

    The pattern is the full log body with quoted strings and words containing a digit replaced by `?`.
    """
    pattern = F.regexp_replace(
        normalize_whitespace("body"), VARIABLE_TOKEN_PATTERN, "?"
    ).alias("pattern")
    return logs.groupBy(null_to_empty("service_name"), pattern).agg(
        *sql_columns(
            "count(*) AS logs",
            f"count_if({IS_ERROR}) AS error_logs",
            f"min({LOG_RECORDS.time}) AS first_seen",
            f"max({LOG_RECORDS.time}) AS last_seen",
        )
    )


def find_frequent_attribute_values(
    logs: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Return each attribute's values with a relative frequency of at least `min_support`, and possibly some just below.

    Each task keeps one fixed-size sketch per key, which avoids shuffling millions of rare values.
    """
    entries = logs.selectExpr(
        "explode(log_attributes) AS (attribute_key, value)"
    ).filter("value IS NOT NULL")
    # Set the threshold 25% below the requested support to allow for the sketch's estimation error.
    threshold = 0.75 * min_support
    frequent_items = entries.groupBy("attribute_key").agg(
        *sql_columns(
            "count(*) AS key_total",
            f"approx_top_k(value, {int(2 / threshold)}, {FACET_SKETCH_SIZE}) AS leaders",
        )
    )
    return frequent_items.selectExpr(
        "attribute_key",
        "inline(leaders) AS (attribute_value, estimated_count)",
        "key_total",
    ).filter(F.col("estimated_count") >= threshold * F.col("key_total"))


def live_tail_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 logs for each service."""
    return run_once(stream_log_tail, spark, LOG_RECORDS.location(data_dir))


def log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logs by message pattern to make new error types easy to spot."""
    return summarize_log_patterns(LOG_RECORDS.read(spark, data_dir))


def approx_frequent_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search facets: the values that make up about 1% or more of each log attribute."""
    return find_frequent_attribute_values(LOG_RECORDS.read(spark, data_dir))

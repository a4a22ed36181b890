"""Ingest log export requests into two tables: one for session replay records and one for all other logs."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.plans.telemetry.log_exports import (
    QUARANTINE_ROUTE,
    log_records,
    with_body_attributes,
    with_original_attributes,
)
from tickwarden.plans.telemetry.severity import with_severity
from tickwarden.sinks.layout import by_day
from tickwarden.sources.broker import LOG_TOPIC
from tickwarden.sources.feeds import LOG_RECORDS, RAW_MESSAGES, Source
from tickwarden.streaming.ingest import IngestJob, Route
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once

# Log attribute that the browser session recorder sets on its events.
REPLAY_KEY = "rr-web.event"
IS_REPLAY = f"array_contains(attribute_keys, '{REPLAY_KEY}')"
IDENTITY = ("message_id", "record_no")


def _select_log_records(records: DataFrame) -> DataFrame:
    non_replay_records = records.filter(f"reason IS NULL AND {IS_REPLAY} IS NOT TRUE")
    return with_severity(with_body_attributes(non_replay_records)).selectExpr(
        *IDENTITY,
        "time_unix_nano",
        f"{LOG_RECORDS.time} AS event_time",
        "service_name",
        "severity_text",
        "severity_number",
        "body",
        "trace_id",
        "span_id",
        "resource_attributes",
        "log_attributes",
    )


def _select_replay_records(records: DataFrame) -> DataFrame:
    """Select replay records unmodified, since the replay player depends on their original format."""
    return with_original_attributes(records.filter(IS_REPLAY)).selectExpr(
        *IDENTITY,
        "time_unix_nano",
        "service_name",
        f"map_from_entries(log_attributes)['{REPLAY_KEY}'] AS replay_event",
        "severity_text",
        "severity_number",
        "body",
        "trace_id",
        "span_id",
        "resource_attributes",
        "log_attributes",
    )


LOGS = Route(
    "logs",
    by_day("event_time", "service_name", "time_unix_nano"),
    IDENTITY,
    _select_log_records,
)
SESSIONS = Route(
    "sessions",
    by_day(LOG_RECORDS.time, "service_name", "time_unix_nano"),
    IDENTITY,
    _select_replay_records,
)


def stream_logs(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream records into `logs`, `sessions` and `quarantine` under `target`, and return the stored logs."""
    job = IngestJob(
        RAW_MESSAGES, log_records, [LOGS, SESSIONS, QUARANTINE_ROUTE], [LOG_TOPIC]
    )
    logs_table, _, _ = job.run(spark, source, target, checkpoint, pace)
    return logs_table.read()


def stream_session_replays(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream only replay records into `target/sessions` and return them, for deployments that store logs elsewhere."""
    job = IngestJob(RAW_MESSAGES, log_records, [SESSIONS], [LOG_TOPIC])
    (sessions_table,) = job.run(spark, source, target, checkpoint, pace)
    return sessions_table.read()


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored log records, with JSON bodies parsed into attributes and severity inferred and lowercased."""
    return run_once(stream_logs, spark, RAW_MESSAGES.location(data_dir))


def ingest_session_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified session replay records from the log stream."""
    return run_once(stream_session_replays, spark, RAW_MESSAGES.location(data_dir))

"""Consumers of the alerts topic: webhook delivery, and compaction to the latest alert per rule and entity."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.selection import latest_per_key
from tickwarden.plans.risk.accounts import with_account_asof
from tickwarden.sinks.layout import partition_by_hash, by_month
from tickwarden.sinks.merge import insert_new, upsert
from tickwarden.sinks.outbox import publish
from tickwarden.sinks.table import Batch, Table
from tickwarden.sources.feeds import ALERT_EVENTS, USER_ACCOUNTS, Source
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once, run_stream

SUBJECT_KEYS = ("rule_name", "entity")
ALERT_ORDER = ("emitted_at", "alert_id")
HISTORY_LAYOUT = by_month("emitted_at", *SUBJECT_KEYS, "emitted_at")
LATEST_LAYOUT = partition_by_hash(", ".join(SUBJECT_KEYS), *SUBJECT_KEYS)


def enrich_alerts(alerts: DataFrame, account_changes: DataFrame) -> DataFrame:
    """Enrich each alert with its user's account as of `emitted_at`. No alerts are added or dropped."""
    relevant_changes = null_safe_join(
        account_changes, alerts.select("user_id").distinct(), ["user_id"], "left_semi"
    )
    return with_account_asof(alerts, relevant_changes, "emitted_at").selectExpr(
        *alerts.drop("details", "received_at").columns,
        "account IS NOT NULL AS user_known",
        "account.tier",
        "account.status AS account_status",
        "account.country",
        "alert_state = 'firing' AS queued",
    )


def stream_alert_delivery(
    spark: SparkSession,
    source: Source | str,
    accounts: str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Append enriched alerts to `target/history` and firing alerts to `target/outbox`; return the history.

    Webhooks are not called here, because a call cannot be rolled back when a task is retried.
    """
    history = Table(spark, f"{target}/history", HISTORY_LAYOUT)

    def process_batch(alerts: DataFrame, batch: Batch) -> None:
        enriched = enrich_alerts(
            alerts.drop("details").distinct(), USER_ACCOUNTS.load(spark, accounts)
        )
        insert_new(history, enriched, ALERT_EVENTS.identity, batch)
        queued = history.added_by(batch).filter("queued").drop("queued")
        publish(queued, f"{target}/outbox", batch.label)

    run_stream(ALERT_EVENTS.stream(spark, source), process_batch, checkpoint, pace)
    return history.read()


def stream_alert_compaction(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Upsert the latest alert for each rule and entity into `target/latest`, and return that table."""
    table = Table(spark, f"{target}/latest", LATEST_LAYOUT)

    def process_batch(alerts: DataFrame, batch: Batch) -> None:
        upsert(
            table,
            alerts,
            SUBJECT_KEYS,
            lambda df: latest_per_key(df, SUBJECT_KEYS, ALERT_ORDER),
            batch,
        )

    alerts = ALERT_EVENTS.stream(spark, source).select(
        *SUBJECT_KEYS,
        "alert_id",
        "emitted_at",
        "alert_state",
        "severity",
        "observed",
        "threshold",
        "details",
    )
    run_stream(alerts, process_batch, checkpoint, pace)
    return table.read()


def deliver_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated alerts, each with its user's account and whether it was queued for delivery."""
    return run_once(
        stream_alert_delivery,
        spark,
        ALERT_EVENTS.location(data_dir),
        USER_ACCOUNTS.location(data_dir),
    )


def compact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alert for each rule and entity."""
    return run_once(stream_alert_compaction, spark, ALERT_EVENTS.location(data_dir))

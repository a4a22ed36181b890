"""Ingest browser events into a month-partitioned table, with user IDs and IP addresses hashed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.json_values import is_object, parse_strict_json
from tickwarden.functions.text import DEFAULT_SALT, salted_hash
from tickwarden.functions.values import first_failed_check, null_to_empty
from tickwarden.sinks.layout import partition_by_month_and_day
from tickwarden.sources.feeds import FRONTEND_ACTIONS, Source
from tickwarden.streaming.ingest import (
    IngestJob,
    Route,
    select_accepted,
    build_quarantine_route,
)
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once

ACTIONS = Route(
    "actions",
    partition_by_month_and_day("event_time", "session_id", "event_time"),
    FRONTEND_ACTIONS.identity,
    select_accepted("* EXCEPT (reason)"),
)
QUARANTINE = build_quarantine_route("event_time", FRONTEND_ACTIONS.identity)


def validate_actions(actions: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """Validate actions and hash user IDs and IP addresses before routing, so quarantined rows are hashed too."""
    checks = {
        "session_id is missing": F.expr("session_id != ''"),
        "event_type is missing": F.expr("event_type != ''"),
    }
    return actions.select(
        "event_id",
        "event_time",
        "session_id",
        salted_hash("user_id", salt).alias("user_hash"),
        salted_hash("nullif(client_ip, '')", salt).alias("ip_hash"),
        "event_type",
        null_to_empty("element"),
        null_to_empty("properties"),
        is_object(parse_strict_json("properties")).alias("properties_valid"),
        null_to_empty("metadata"),
        first_failed_check(checks).alias("reason"),
    )


def stream_frontend_actions(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
    salt: str = DEFAULT_SALT,
) -> DataFrame:
    """Stream browser events into `target/actions` and `target/quarantine`, and return the stored actions.

    User IDs and IP addresses are easy to enumerate, so deployments should pass a secret `salt`.
    """
    job = IngestJob(
        FRONTEND_ACTIONS,
        lambda actions: validate_actions(actions, salt),
        [ACTIONS, QUARANTINE],
    )
    actions_table, _ = job.run(spark, source, target, checkpoint, pace)
    return actions_table.read()


def ingest_frontend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated browser events with salted hashes of the user ID and IP address."""
    return run_once(stream_frontend_actions, spark, FRONTEND_ACTIONS.location(data_dir))

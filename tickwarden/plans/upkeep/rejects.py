"""Report why consumers reject messages, so that the responsible producers can be notified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import sql_columns
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.projection import union_by_name
from tickwarden.plans.ingest.market_ticks import check_ticks
from tickwarden.plans.ingest.order_events import check_order_events
from tickwarden.plans.ingest.social_sentiment import check_sentiment
from tickwarden.plans.telemetry.log_exports import check_requests
from tickwarden.sources.feeds import RAW_MESSAGES
from tickwarden.sources.messages import deduplicate_messages
from tickwarden.workspace import materialize

CONSUMER_CHECKS = (check_order_events, check_ticks, check_sentiment, check_requests)


def summarize_rejections(messages: DataFrame) -> DataFrame:
    """Return the rejected row count, rejection rate and an example message id per topic, day and reason.

    Each row is one message, except on the ticker topic, where items are validated individually.
    """
    join_keys = ["topic", "event_day"]
    distinct_messages = deduplicate_messages(messages)
    result_cols = ["message_id", "topic", "produced_at", "reason"]
    validation_results = union_by_name(
        check(distinct_messages).select(*result_cols) for check in CONSUMER_CHECKS
    )
    reason_counts = materialize(
        validation_results.groupBy(
            "topic", F.to_date("produced_at").alias("event_day"), "reason"
        ).agg(
            *sql_columns(
                "count(*) AS rejected", "min(message_id) AS example_message_id"
            )
        )
    )
    daily_totals = reason_counts.groupBy(*join_keys).agg(
        F.sum("rejected").alias("checked")
    )
    return null_safe_join(
        reason_counts.filter("reason IS NOT NULL"), daily_totals, join_keys
    ).selectExpr(
        *join_keys,
        "reason",
        "rejected",
        "rejected / checked AS share",
        "example_message_id"
    )


def rejected_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily rejection counts per topic and reason."""
    return summarize_rejections(RAW_MESSAGES.read(spark, data_dir))

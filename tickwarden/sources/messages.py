"""Prepare raw messages for parsing.

Parsing a payload is far more expensive than shuffling it, and a topic's messages are often concentrated
in a few files or Kafka partitions, so they are rebalanced across all tasks first. Topic filters are
still pushed down to the scan.
"""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.sources.feeds import RAW_MESSAGES, Source


def read_message_stream(spark: SparkSession, source: Source | str) -> DataFrame:
    """Read a stream of raw messages, including duplicates."""
    return rebalance_messages(RAW_MESSAGES.stream(spark, source))


def rebalance_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.hint("rebalance")


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate a batch of messages, keeping only the columns needed for parsing."""
    return messages_df.select(
        "message_id", "topic", "produced_at", "payload"
    ).distinct()

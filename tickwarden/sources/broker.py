"""Convert Kafka records to the input schemas that the jobs expect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_CREATE_TOPIC = "futures.order.create.event"
ORDER_CANCEL_TOPIC = "futures.order.cancel.event"
TICKER_TOPIC = "market_ticker"
SENTIMENT_TOPIC = "social_processed"
LOG_TOPIC = "otlp_logs"

# A topic's position is encoded in its message ids, so new topics must be appended at the end.
TOPICS = (
    ORDER_CREATE_TOPIC,
    ORDER_CANCEL_TOPIC,
    TICKER_TOPIC,
    SENTIMENT_TOPIC,
    LOG_TOPIC,
)
OFFSET_BITS = 44
PARTITION_BITS = 13


def to_raw_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the raw message schema.

    The message id bit-packs the topic, partition and offset, so it is stable across redeliveries and,
    unlike a hash, cannot collide.
    """
    topic_index = F.array_position(F.lit(list(TOPICS)), F.col("topic"))
    unknown_topic_error = F.raise_error(
        F.concat(F.lit("no message ids are defined for topic "), "topic")
    )
    message_id = (
        F.shiftleft(
            F.when(topic_index > 0, topic_index).otherwise(unknown_topic_error),
            OFFSET_BITS + PARTITION_BITS,
        )
        + F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS)
        + F.col("offset")
    )
    return kafka_df.select(
        message_id.alias("message_id"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("message_offset"),
        F.col("timestamp").alias("produced_at"),
        F.col("value").cast("string").alias("payload"),
        F.current_timestamp().alias("received_at"),
    )


def to_json_lines(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records, each holding one JSON row of a typed feed, to `origin` and `text` columns."""
    return kafka_df.selectExpr(
        "concat(topic, '/', partition, '/', offset) AS origin", "string(value) AS text"
    )

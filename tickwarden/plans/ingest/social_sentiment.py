"""Ingest social posts scored upstream into the sentiment table, partitioned by day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    is_absent,
    extract_object_fields,
    parse_strict_json,
)
from tickwarden.functions.times import from_epoch_seconds
from tickwarden.functions.values import first_failed_check, mapped
from tickwarden.operators.projection import with_columns_once
from tickwarden.plans.social.labels import LABEL_CODES
from tickwarden.sinks.layout import by_day
from tickwarden.sources.broker import SENTIMENT_TOPIC
from tickwarden.sources.feeds import RAW_MESSAGES, Source
from tickwarden.streaming.ingest import (
    IngestJob,
    Route,
    select_accepted,
    build_quarantine_route,
)
from tickwarden.streaming.runner import DEFAULT_RUN_OPTIONS, Pace, run_once

MESSAGE_FIELDS = (
    "source",
    "token_symbol",
    "event_time",
    "text",
    "sentiment_score",
    "sentiment_label",
    "buzz",
)

SENTIMENT = Route(
    "sentiment",
    by_day("event_time", "token_symbol", "event_time"),
    RAW_MESSAGES.identity,
    select_accepted("message_id", *MESSAGE_FIELDS[:-1], "label_code", "buzz"),
)
QUARANTINE = build_quarantine_route("produced_at", RAW_MESSAGES.identity, "payload")


def check_sentiment(messages: DataFrame) -> DataFrame:
    """Parse sentiment topic messages into typed columns and add a rejection `reason` (null if valid)."""
    messages = messages.filter(F.col("topic") == SENTIMENT_TOPIC)
    parsed = with_columns_once(
        messages,
        sent=extract_object_fields(parse_strict_json("payload"), MESSAGE_FIELDS),
    )
    score = F.col("sent.sentiment_score")
    buzz = F.col("sent.buzz")
    typed = with_columns_once(
        parsed,
        **{
            name: F.expr(f"coalesce(string(sent.{name}), '')")
            for name in ("source", "token_symbol", "text")
        },
        event_time=_parse_event_time(F.col("sent.event_time")),
        sentiment_score=F.when(is_absent(score), 0.0)
        .otherwise(as_number(score))
        .cast("float"),
        sentiment_label=_parse_label(F.col("sent.sentiment_label")),
        buzz=F.when(is_absent(buzz), 0).otherwise(as_integer(buzz).try_cast("int")),
    )
    checks = {
        "payload is not one JSON object": F.expr("sent IS NOT NULL"),
        "event_time is missing or unreadable": F.expr("event_time IS NOT NULL"),
        "sentiment_label is missing or unknown": F.expr("sentiment_label IS NOT NULL"),
        "sentiment_score is not a number": F.expr("sentiment_score IS NOT NULL"),
        "buzz is not a 32-bit integer": F.expr("buzz IS NOT NULL"),
    }
    label_code = mapped(F.col("sentiment_label"), LABEL_CODES)
    return typed.withColumns(
        {"label_code": label_code, "reason": first_failed_check(checks)}
    ).drop("sent")


def _parse_event_time(value: Column) -> Column:
    """Parse a timestamp from a `yyyy-MM-dd HH:mm:ss` string or epoch seconds."""
    parsed_timestamp = F.regexp_extract(
        as_string(value), r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z", 0
    ).try_cast("timestamp")
    return from_epoch_seconds(
        F.coalesce(F.unix_seconds(parsed_timestamp), as_integer(value))
    )


def _parse_label(value: Column) -> Column:
    """Normalize a label name or numeric code to the label name."""
    code = F.coalesce(
        mapped(as_string(value), LABEL_CODES), as_integer(value).try_cast("int")
    )
    return mapped(code, {code: name for name, code in LABEL_CODES.items()})


def parse_scored_posts(messages: DataFrame) -> DataFrame:
    """Parse valid scored posts from raw messages, without deduplicating."""
    return SENTIMENT.pick(check_sentiment(messages))


def stream_social_sentiment(
    spark: SparkSession,
    source: Source | str,
    target: str,
    checkpoint: str,
    pace: Pace = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream raw messages into `target/sentiment` and `target/quarantine`, and return the stored posts."""
    job = IngestJob(
        RAW_MESSAGES, check_sentiment, [SENTIMENT, QUARANTINE], [SENTIMENT_TOPIC]
    )
    sentiment_table, _ = job.run(spark, source, target, checkpoint, pace)
    return sentiment_table.read()


def ingest_social_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scored social messages as typed, deduplicated rows with one of three sentiment labels."""
    return run_once(stream_social_sentiment, spark, RAW_MESSAGES.location(data_dir))
